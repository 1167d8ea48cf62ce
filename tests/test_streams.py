"""Streams over small landed files: restart, late files, resends and refusals."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.errors import StreamingQueryException

from tablegraph.plans import feeds
from tablegraph.streaming import ingest

FEED = ("file_name string, line_no int, received_at timestamp, user_id string, username string, "
        "email string, created_at string")
USERS = "user_id string, username string, email string, created_at timestamp"
T0 = dt.datetime(2025, 1, 1)


def land(spark, folder, k, rows, schema=FEED):
    """Write one landed file as its own Parquet file with the k-th arrival time."""
    path = f"{folder}/f{k:03d}"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
    stamp = time.time() - 1000 + 10 * k
    for name in os.listdir(path):
        os.utime(os.path.join(path, name), (stamp, stamp))


@pytest.mark.parametrize("stop_at", [0, 1])
def test_purchase_streams_survive_a_stop_between_writes(spark, tmp_path, monkeypatch, stop_at):
    # Made-up purchase lines; the second file repeats a line of the first.
    feed = ("file_name string, line_no int, received_at timestamp, txn_id string, user_id string, "
            "product_id string, amount string, txn_timestamp string")
    landing, later = str(tmp_path / "landing"), T0 + dt.timedelta(hours=1)
    land(spark, landing, 0, [("a.csv", 1, T0, "t1", "u1", "p1", "1.50", "2025-01-01T10:05:00Z")], feed)
    land(spark, landing, 1, [("b.csv", 1, later, "t2", "u1", "p1", "2.00", "2025-01-01T10:30:00Z"),
                             ("b.csv", 2, later, "t1", "u1", "p1", "1.50", "2025-01-01T10:05:00Z")], feed)
    schema = spark.createDataFrame([], feed).schema
    commit = ingest.ChangeLog.commit

    def stopping(log, batch_id):
        if batch_id == stop_at:
            raise RuntimeError("stopped before the batch was marked complete")
        commit(log, batch_id)

    for stream, expected in (
        (ingest.hourly_spend_stream, [(dt.datetime(2025, 1, 1, 10), 3, 500)]),
        (lambda *a, **k: ingest.first_arrival_stream(*a, **k).select("txn_id", "file_name"),
         [("t1", "a.csv"), ("t2", "b.csv")]),
    ):
        root = str(tmp_path / f"state-{len(expected)}")
        with monkeypatch.context() as patch:
            patch.setattr(ingest.ChangeLog, "commit", stopping)
            with pytest.raises(StreamingQueryException):
                stream(spark, landing, schema, root, max_files=1)
        assert sorted(map(tuple, stream(spark, landing, schema, root, max_files=1).collect())) == expected


def test_vertex_stream_restart_resend_and_refusal(spark, tmp_path):
    # Made-up feed lines for the test.
    users = spark.createDataFrame([("u1", "old", "o@x", T0)], USERS)
    landing, root = str(tmp_path / "landing"), str(tmp_path / "state")
    a = [("a.csv", 1, T0, "u1", "new", "", "2024-05-01T10:00:00.000+02:00"),
         ("a.csv", 2, T0, "u2", "two", "t@x", "")]
    bad = [("b.csv", 1, T0 + dt.timedelta(days=1), "u1", "nope", "n@x", "31/12/2024 10:00")]
    land(spark, landing, 0, a)
    land(spark, landing, 1, bad)

    def run():
        return sorted(tuple(r) for r in ingest.vertex_feed_stream(
            spark, landing, spark.createDataFrame([], FEED).schema, feeds.USER_FEED, users,
            feeds.typed_users, "user_id", root, max_files=1).collect())

    first = run()
    assert first == [("u1", "new", None, dt.datetime(2024, 5, 1, 8, 0)), ("u2", "two", "t@x", None)]
    assert run() == first  # restart with nothing new
    resend = [("a_resent.csv", n, T0 + dt.timedelta(days=2), *rest) for (_, n, _, *rest) in a]
    later = [("c.csv", 1, T0 + dt.timedelta(days=3), "u2", "", "z@x", "2024-01-01T00:00:00Z")]
    land(spark, landing, 2, resend)
    land(spark, landing, 3, later)
    final = run()
    assert final == [("u1", "new", None, dt.datetime(2024, 5, 1, 8, 0)),
                     ("u2", None, "z@x", dt.datetime(2024, 1, 1))]
    batch = feeds.apply_user_feed(users, spark.read.schema(FEED).option("recursiveFileLookup", "true")
                                  .parquet(landing))
    assert sorted(tuple(r) for r in batch.collect()) == final


def test_a_long_backlog_is_taken_in_a_bounded_number_of_batches(spark, tmp_path, monkeypatch):
    # Made-up feed lines: one user renamed by each of five files.
    monkeypatch.setattr(ingest, "MOST_BATCHES", 2)
    landing, root = str(tmp_path / "landing"), str(tmp_path / "state")
    for k in range(5):
        land(spark, landing, k, [(f"{k}.csv", 1, T0 + dt.timedelta(days=k), "u1", f"name{k}", "", "")])
    final = ingest.vertex_feed_stream(spark, landing, spark.createDataFrame([], FEED).schema, feeds.USER_FEED,
                                      spark.createDataFrame([], USERS), feeds.typed_users, "user_id", root, max_files=1)
    assert [tuple(r) for r in final.collect()] == [("u1", "name4", None, None)]
    assert spark.read.json(f"{root}/commits").count() == 2
