"""Whole jobs on the small tables: brute-force checks, round trips and laws."""

from __future__ import annotations

import collections
import csv
import datetime as dt
import io
import json
import math

import duckdb
import pytest
from pyspark.sql import functions as F

from conftest import duck
from tablegraph.plans import analytics, graph_jobs


def _files(folder):
    lines = duckdb.sql(f"SELECT file_name, line FROM '{folder}/csv_lines.parquet' ORDER BY file_name, line_no").fetchall()
    files = collections.defaultdict(list)
    for f, line in lines:
        files[f].append(line)
    return {f: list(csv.reader(io.StringIO("\n".join(ls) + "\n"))) for f, ls in files.items()}


def test_endpoint_split_and_degree_laws(spark, odd):
    kept = graph_jobs.require_endpoints(spark, odd)
    refused = graph_jobs.dangling_edges(spark, odd).where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
    table = graph_jobs.transaction_edges(spark, odd)
    assert kept.count() + refused.count() == table.count()
    assert kept.join(refused, ["user_id", "product_id", "txn_id"]).count() == 0
    deg = graph_jobs.vertex_out_degree(spark, odd).agg(F.sum("out_degree")).first()[0]
    assert deg == kept.count()
    assert analytics.category_spend_summary(spark, odd).agg(F.sum("n_edges")).first()[0] == kept.count()


def test_adjacency_lists_hold_every_edge_sorted(spark, odd):
    adj = graph_jobs.adjacency_lists(spark, odd).collect()
    table = graph_jobs.transaction_edges(spark, odd)
    assert sum(r.n_edges for r in adj) == table.count()
    for r in adj:
        keys = [(t.product_id, t.txn_id) for t in r.targets]
        assert keys == sorted(keys) and len(keys) == r.n_edges


def test_sketches_within_bounds(spark, sf_small):
    con = duck(sf_small)
    exact = dict(con.execute(graph_jobs.EDGES_SQL + """
        SELECT coalesce(p.category, '<null>'), count(DISTINCT l.user_id) FROM loaded l
        JOIN products p USING (product_id) GROUP BY 1""").fetchall())
    for r in analytics.approx_buyers_per_category(spark, sf_small).collect():
        true = exact[r.category if r.category is not None else "<null>"]
        assert abs(r.approx_users - true) <= 0.05 * true and r.approx_users >= 1
    amounts = collections.defaultdict(list)
    for cat, a in con.execute(graph_jobs.EDGES_SQL + """
        SELECT p.category, l.amount FROM loaded l JOIN products p USING (product_id)
        WHERE l.amount IS NOT NULL""").fetchall():
        amounts[cat].append(a)
    for r in analytics.approx_amount_percentiles(spark, sf_small).collect():
        vals = sorted(amounts[r.category])
        n = len(vals)
        assert r.n == n and r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(k - target) <= 0.01 * n + 1 for k in ranks)


def test_sample_is_deterministic_and_real(spark, sf_small):
    a = analytics.sample_edges_by_category(spark, sf_small)
    b = analytics.sample_edges_by_category(spark, sf_small)
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
    triplets = graph_jobs.transaction_triplets(spark, sf_small).select("user_id", "product_id", "txn_id", "category",
                                                                      "amount")
    assert a.exceptAll(triplets).count() == 0
    n, m = a.count(), triplets.count()
    assert abs(n - 0.01 * m) <= 4 * math.sqrt(0.01 * m) + 1


@pytest.mark.parametrize("heavy_degree", [1, 5, 1000])
def test_co_purchase_pairs_any_heavy_threshold(spark, sf_tiny, heavy_degree):
    from conftest import assert_same_as_sql
    df = analytics.co_purchase_pairs(spark, sf_tiny, heavy_degree=heavy_degree)
    assert_same_as_sql(df, analytics.CO_PURCHASE_PAIRS_SQL, sf_tiny)


@pytest.mark.parametrize("heavy_degree", [1, 5, 1000])
def test_product_similarity_any_heavy_threshold(spark, sf_tiny, heavy_degree):
    from conftest import assert_same_as_sql
    df = analytics.user_product_similarity(spark, sf_tiny, heavy_degree=heavy_degree)
    assert_same_as_sql(df, analytics.USER_PRODUCT_SIMILARITY_SQL, sf_tiny)
