from __future__ import annotations

import duckdb
import pytest

from conftest import rows
from tablegraph.plans import declared, discovery
from tablegraph.session import read_table


@pytest.mark.parametrize("data", ["sf_tiny", "odd"])
def test_order_graph_agrees_with_sql(spark, request, data):
    folder = request.getfixturevalue(data)
    con = duckdb.connect()
    for t in declared.ORDER_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    got = declared.load_declared_graph(spark, folder)
    assert rows(got.collect()) == rows(con.execute(declared.LOAD_DECLARED_GRAPH_SQL).fetchall())


def test_references_equal_a_plain_search(spark):
    """Made-up tables: a key, references with gaps, a chance match, repeats and empty texts."""
    tables = {"a": (["id", "boss"], [("1", None), ("2", "1"), ("3", "1"), ("4", "9")]),
              "b": (["x", "y z"], [("1", ""), ("1", "2"), (None, "3"), ("7", "4")]),
              "c": (["id"], [("3",), ("",)])}
    frames = {n: spark.createDataFrame(r, ", ".join(f"`{c}` string" for c in cols)) for n, (cols, r) in tables.items()}
    columns = {(n, c): [r[k] for r in rs] for n, (cols, rs) in tables.items() for k, c in enumerate(cols)}
    expected = []
    for (t, c), values in columns.items():
        full = [v for v in values if v]
        for key, held in columns.items():
            if key != (t, c) and all(held) and len(set(held)) == len(held) and set(full) & set(held):
                expected.append((t, c, *key, len(full), sum(v in held for v in full), len(set(full)), len(set(full) & set(held))))
    frames["d"] = spark.range(3)
    assert sorted(tuple(r) for r in discovery.table_references(frames).collect()) == sorted(expected)
