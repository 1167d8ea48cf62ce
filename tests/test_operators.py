"""Operators on small hand-built rows, including the awkward cases."""

from __future__ import annotations

import datetime as dt
import json
import os
import time

import pytest
from pyspark.sql import functions as F

from tablegraph.functions import coerce as C
from tablegraph.functions import csvtext as X
from tablegraph.operators import algorithms as A
from tablegraph.operators import graph as G
from tablegraph.operators import pairs
from tablegraph.operators.dedup import last_per_key, latest_edge_per_identity
from tablegraph.operators.endpoints import dangling_edges, missing_endpoint_ids, require_endpoints
from tablegraph.operators.merge import multiset_diff_counts, upsert, upsert_outcomes
from tablegraph.plans.commerce import PRODUCT, USER
from tablegraph.model import VertexType
from pyspark.sql import types as T

TS = dt.datetime(2024, 1, 1, 12, 0, 0)
EDGE_SCHEMA = "user_id string, product_id string, txn_id string, amount double, txn_timestamp timestamp"


def edges(spark, rows):
    return spark.createDataFrame(rows, EDGE_SCHEMA)


def test_last_row_wins_whole(spark):
    df = spark.createDataFrame([("u1", 1, "a", None), ("u1", 2, None, "x"), ("u2", 1, "b", "y")],
                               "id string, line int, name string, email string")
    out = {r.id: (r.line, r.name, r.email) for r in last_per_key(df, ["id"], ["line"]).collect()}
    assert out == {"u1": (2, None, "x"), "u2": (1, "b", "y")}


def test_identity_collapse_prefers_latest_then_larger_amount(spark):
    later = TS + dt.timedelta(hours=1)
    df = edges(spark, [
        ("u1", "p1", "t1", 5.0, TS), ("u1", "p1", "t1", 3.0, later),  # later wins despite smaller amount
        ("u1", "p1", "t2", 1.0, TS), ("u1", "p1", "t2", 9.0, TS),  # tie on time: larger amount
        ("u1", "p1", "t3", None, None), ("u1", "p1", "t3", 2.0, None),  # nulls lose
        ("u2", "p2", "t4", 1.0, TS), ("u2", "p2", "t4", 1.0, TS),  # exact copies
    ])
    got = {(r.txn_id): (r.amount, r.txn_timestamp) for r in
           latest_edge_per_identity(df, ["user_id", "product_id", "txn_id"], "txn_timestamp", "amount").collect()}
    assert got == {"t1": (3.0, later), "t2": (9.0, TS), "t3": (2.0, None), "t4": (1.0, TS)}


def test_endpoint_check_splits_edges(spark):
    users = spark.createDataFrame([("u1",), ("U2",)], "user_id string")
    products = spark.createDataFrame([("p1",)], "product_id string")
    e = edges(spark, [("u1", "p1", "a", 1.0, TS), ("u2", "p1", "b", 1.0, TS), ("u1", "p9", "c", 1.0, TS),
                      ("u9", "p9", "d", 1.0, TS), (None, "p1", "e", 1.0, TS), ("u1 ", "p1", "f", 1.0, TS)])
    kept = {r.txn_id for r in require_endpoints(e, users, products, "user_id", "product_id").collect()}
    refused = {r.txn_id: r.reason for r in dangling_edges(e, users, products, "user_id", "product_id").collect()}
    assert kept == {"a"}
    assert refused == {"b": "missing_source", "c": "missing_target", "d": "missing_both", "e": "missing_source",
                       "f": "missing_source"}
    missing = {r.vertex_id for r in missing_endpoint_ids(e, users, "user_id", "user_id").collect()}
    assert missing == {"u2", "u9", "u1 "}


def test_upsert_replaces_whole_and_is_idempotent(spark):
    cur = spark.createDataFrame([("u1", "a", "a@x"), ("u2", "b", "b@x")], "user_id string, username string, email string")
    batch = spark.createDataFrame([("u1", None, "new@x"), ("u3", "c", None)], "user_id string, username string, email string")
    once = upsert(cur, batch, ["user_id"])
    twice = upsert(once, batch, ["user_id"])
    got = sorted(tuple(r) for r in once.collect())
    assert got == [("u1", None, "new@x"), ("u2", "b", "b@x"), ("u3", "c", None)]
    assert sorted(tuple(r) for r in twice.collect()) == got
    diff = multiset_diff_counts(once, twice).first()
    assert (diff.added, diff.removed) == (0, 0)
    outcomes = {r.outcome: r.rows for r in upsert_outcomes(cur, batch, ["user_id"]).collect()}
    assert outcomes == {"inserted": 1, "updated": 1, "unchanged": 0, "untouched": 1}


def test_new_discriminator_adds_parallel_edge(spark):
    cur = edges(spark, [("u1", "p1", "t1", 1.0, TS)])
    batch = edges(spark, [("u1", "p1", "t2", 2.0, TS), ("u1", "p1", "t1", 7.0, TS - dt.timedelta(days=1))])
    out = {r.txn_id: r.amount for r in upsert(cur, batch, ["user_id", "product_id", "txn_id"]).collect()}
    assert out == {"t1": 7.0, "t2": 2.0}


def test_multiset_diff_counts_repeats(spark):
    a = spark.createDataFrame([("x", None), ("x", None), ("y", 1)], "k string, v int")
    b = spark.createDataFrame([("x", None), ("y", 1), ("z", 2)], "k string, v int")
    d = multiset_diff_counts(a, b).first()
    assert (d.added, d.removed) == (1, 1)


def test_degree_counts_parallel_edges_and_zeros(spark):
    users = spark.createDataFrame([("u1",), ("u2",)], "user_id string")
    e = edges(spark, [("u1", "p1", "a", 1.0, TS), ("u1", "p1", "b", 1.0, TS)])
    got = {r.vertex_id: r.out_degree for r in G.out_degree(users, e, "User", "Transaction", "user_id").collect()}
    assert got == {"u1": 2, "u2": 0}


def test_vertex_view_keeps_same_id_of_two_types(spark):
    users = spark.createDataFrame([("x1", "n", "e", TS)], USER.struct())
    products = spark.createDataFrame([("x1", "c", 1.5, TS)], PRODUCT.struct())
    other = VertexType("Store", "store_id")
    view = G.vertices_view({"User": users, "Product": products, "Store": users}, [USER, PRODUCT])
    got = sorted((r.vertex_type, r.vertex_id) for r in view.collect())
    assert got == [("Product", "x1"), ("User", "x1")]
    assert other.name not in {r.vertex_type for r in view.collect()}


def test_number_and_timestamp_rules(spark):
    df = spark.createDataFrame([(" 7.5 ", "2025-03-01T12:00:00.000+02:00"), ("NaN", "2025-02-30T10:00:00Z"),
                                ("1,299.00", ""), ("0.0125e3", "2025-03-01T10:00:00Z"), (None, None),
                                ("12\n", "2025-03-01T10:00:00Z\n")], "n string, t string")
    got = df.select(C.finite_number("n").alias("v"), C.iso_timestamp("t").alias("ts")).collect()
    assert [r.v for r in got] == [7.5, None, None, 12.5, None, None] and got[5].ts is None
    assert got[0].ts == got[3].ts == dt.datetime(2025, 3, 1, 10, 0)
    assert [r.ts for r in got[1:3]] == [None, None]


def test_csv_field_split(spark):
    # Made-up records exercising quoting rules.
    long = "x" * 100_000
    df = spark.createDataFrame([('a,"b,c",""',), ('"he said ""hi""",,x',), ('"two\nlines",z',), (",a,b",), ("a,",),
                                (f'"{long}""",{long}',)], "r string")
    got = [r.f for r in df.select(X.split_record(F.col("r")).alias("f")).collect()]
    assert got == [["a", "b,c", ""], ['he said "hi"', "", "x"], ["two\nlines", "z"], ["", "a", "b"], ["a", ""],
                   [long + '"', long]]


def test_components_and_hops_on_small_graph(spark):
    vertices = spark.createDataFrame([(k,) for k in ["a", "b", "c", "d", "e", "f"]], "key string")
    e = spark.createDataFrame([("d", "c"), ("c", "b"), ("e", "f"), ("b", "c")], "a string, b string")
    cc = {r.key: (r.component, r.component_size) for r in A.connected_components(vertices, e).collect()}
    assert cc == {"a": ("a", 1), "b": ("b", 3), "c": ("b", 3), "d": ("b", 3), "e": ("e", 2), "f": ("e", 2)}
    hops = {r.key: r.hops for r in A.hop_distances(e, "d").collect()}
    assert hops == {"d": 0, "c": 1, "b": 2}


def test_pagerank_sums_to_one_with_isolated_vertex(spark):
    vertices = spark.createDataFrame([(k,) for k in ["a", "b", "c"]], "key string")
    e = spark.createDataFrame([("a", "b"), ("a", "b")], "a string, b string")
    ranks = {r.key: r.rank for r in A.pagerank(vertices, e).collect()}
    assert abs(sum(ranks.values()) - 1) < 1e-9
    assert abs(ranks["a"] - ranks["b"]) < 1e-9 and ranks["c"] < ranks["a"]


def test_csv_sink_round_trip_keeps_awkward_text(spark, tmp_path):
    from tablegraph.sinks.csvsink import read_csv_by_name, write_csv

    # Made-up rows with text that CSV writers commonly damage.
    rows = [("u1", "  padded  ", 'say "hi", ok', dt.datetime(2024, 2, 29, 23, 59, 59, 123456)),
            ("u2", "two\nlines", "comma,inside", None),
            ("u3", "名前", None, dt.datetime(2020, 1, 1))]
    df = spark.createDataFrame(rows, USER.struct())
    path = str(tmp_path / "users_csv")
    assert write_csv(df, path) == 3
    back = sorted(tuple(r) for r in read_csv_by_name(spark, path, USER.struct()).collect())
    assert back == sorted(rows)
    assert write_csv(df.limit(0), str(tmp_path / "empty")) == 0
    assert read_csv_by_name(spark, str(tmp_path / "empty"), USER.struct()).count() == 0


def test_label_propagation_settles_on_bipartite_graph(spark):
    # Two made-up user/product clusters joined by one light edge.
    rows = [("u:a", "p:x"), ("u:a", "p:y"), ("u:b", "p:x"), ("u:b", "p:y"),
            ("u:c", "p:z"), ("u:c", "p:w"), ("u:d", "p:z"), ("u:d", "p:w"), ("u:d", "p:y")]
    e = spark.createDataFrame(rows, "a string, b string")
    keys = sorted({k for r in rows for k in r})
    v = spark.createDataFrame([(k, k[0]) for k in keys], "key string, side string")
    labels = {r.key: r.label for r in A.label_propagation(v, e, side="side").collect()}
    assert labels["u:a"] == labels["u:b"] and labels["u:c"] == labels["u:d"]


def test_label_propagation_runs_until_settled_or_raises(spark):
    # A chain hands the smallest label on by one vertex a round.
    keys = [f"k{k:02d}" for k in range(26)]
    v = spark.createDataFrame([(k, str(i % 2)) for i, k in enumerate(keys)], "key string, side string")
    e = spark.createDataFrame(list(zip(keys, keys[1:])), "a string, b string")
    assert {r.label for r in A.label_propagation(v, e, side="side").collect()} == {"k01"}
    with pytest.raises(RuntimeError, match="after 3 rounds"):
        A.label_propagation(v, e, rounds=3, side="side")


def test_pairs_of_few_links_are_dealt_over_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(pairs, "PAIRS_PER_TASK", 1000)
    links = spark.range(600).select((F.col("id") % 60).cast("string").alias("item"),
                                    F.expr("id div 60").cast("string").alias("basket"))
    shared = pairs.shared_baskets(links, "item", "basket")
    assert shared.select(F.count(F.lit(1)), F.min("shared"), F.max("shared")).first()[:] == (60 * 59 // 2, 10, 10)
    assert shared.select(F.spark_partition_id()).distinct().count() > 15
