"""Landed files as Structured Streaming sources, kept as change logs.

Each landed file is one Parquet file in a landing folder; the file source
picks files up in order of arrival, ``max_files`` at a time, or more where a
long backlog waits. Every
micro-batch runs through ``foreachBatch`` and appends what it changed to
change-log tables under ``<root>/<name>/batch=<id>``, then adds one small
file that marks the batch complete. A restarted stream replays the batch its
checkpoint had not committed: the batch rewrites its own folder, and readers
only see batches marked complete, so each file counts exactly once wherever
the stream was stopped. The current state is a grouped read of the log: per key, the
change last in line order (received_at, file_name, line_no). Because that
order travels with every row, the result does not depend on how files are
grouped into batches.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tablegraph.functions.coerce import cents, finite_number, is_empty, iso_timestamp
from tablegraph.operators.dedup import first_per_key, last_per_key
from tablegraph.operators.endpoints import dangling_edges, require_endpoints
from tablegraph.plans import feeds
from tablegraph.plans.commerce import EDGE_COLUMNS, TRANSACTION
from tablegraph.session import stored

#: A batch looks at what earlier ones logged, so their number must not grow with that of the files.
MOST_BATCHES = 16

ORDER_FIELDS = ["_ord.received_at", "_ord.file_name", "_ord.line_no"]


def _order():
    """The line order (received_at, file_name, line_no) as one sortable struct."""
    return F.struct("received_at", "file_name", "line_no")


class ChangeLog:
    """Append-only tables of per-batch changes under ``root``, written by one stream at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._last: int | None = None

    def committed(self) -> int | None:
        """The last batch whose changes were all written, if there is one."""
        if self._last is None:
            try:
                marks = self.spark.read.schema("batch_id long").json(f"{self.root}/commits")
                self._last = marks.agg(F.max("batch_id")).first()[0]
            except AnalysisException:
                return None
        return self._last

    def commit(self, batch_id: int) -> None:
        """Mark a batch complete by one more file; earlier marks are never touched."""
        self.spark.createDataFrame([(batch_id,)], "batch_id long").coalesce(1).write.mode("append").json(
            f"{self.root}/commits")
        self._last = batch_id

    def read(self, name: str, empty: DataFrame, keep_batch: bool = False) -> DataFrame:
        """All committed changes of ``name``; ``empty`` gives the schema when there are none."""
        last = self.committed()
        if last is None:
            return empty.withColumn("batch", F.lit(None).cast("long")) if keep_batch else empty
        try:
            log = self.spark.read.schema(T.StructType(empty.schema.fields + [T.StructField("batch", T.LongType())])).parquet(
                f"{self.root}/{name}")
        except AnalysisException:
            return empty
        log = log.where(F.col("batch") <= last).select(*empty.columns, *(["batch"] if keep_batch else []))
        return log

    def append(self, batch_id: int, tables: dict[str, DataFrame]) -> None:
        for name, df in tables.items():
            df.write.mode("overwrite").parquet(f"{self.root}/{name}/batch={batch_id}")
        self.commit(batch_id)


def landed_files(spark: SparkSession, landing: str, schema: T.StructType, max_files: int) -> DataFrame:
    """A stream of landed files, each one Parquet file under ``landing``.

    A batch takes ``max_files``, or more where all files would need over ``MOST_BATCHES`` batches.
    """
    files = len(spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(landing).inputFiles())
    return (spark.readStream.schema(schema).option("recursiveFileLookup", "true")
            .option("maxFilesPerTrigger", max(max_files, math.ceil(files / MOST_BATCHES))).parquet(landing))


def run(stream: DataFrame, step: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process every available file, one micro-batch at a time, then stop."""
    q = (stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def _once(log: ChangeLog, step: Callable[[DataFrame, int], dict[str, DataFrame]]):
    """Wrap a batch step so a replayed, already-committed batch is skipped."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        last = log.committed()
        if last is not None and last >= batch_id:
            return
        log.append(batch_id, step(batch, batch_id))

    return apply


# ------------------------------------------------------------- vertex feeds

_ORD_TYPE = "struct<received_at:timestamp,file_name:string,line_no:int>"


def vertex_feed_stream(spark: SparkSession, landing: str, schema: T.StructType, rules: feeds.FeedRules,
                       initial: DataFrame, typed: Callable[..., DataFrame], key: str, root: str,
                       max_files: int = 64) -> DataFrame:
    """Keep a vertex table current from a stream of landed upsert files.

    Invalid files are refused whole and their violations logged. The vertex
    table is the initial rows plus, per key, the accepted line last in line
    order, so receiving a file twice changes nothing. It is stored once, for
    readers such as a stream that looks at it in every batch.
    """
    log = ChangeLog(spark, root)
    start = initial.withColumn("_ord", F.lit(None).cast(_ORD_TYPE))
    empty = spark.createDataFrame([], start.schema)
    empty_refused = spark.createDataFrame([], "file_name string, column_name string, reason string, rows long")

    def step(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        accepted = feeds.accepted_lines(batch, rules).withColumn("_ord", _order())
        winners = last_per_key(accepted, [key], ["received_at", "file_name", "line_no"])
        return {"changes": typed(winners, ("_ord",)).select(*start.columns),
                "refused": feeds.violation_counts(batch, rules).select(*empty_refused.columns)}

    run(landed_files(spark, landing, schema, max_files), _once(log, step), f"{root}/_checkpoint")
    current = last_per_key(start.unionByName(log.read("changes", empty)), [key], ORDER_FIELDS)
    return stored(current.drop("_ord"), "stream-vertices")


# ------------------------------------------------------------ purchase feed

_EDGE_LOG = (f"user_id string, product_id string, txn_id string, amount double, txn_timestamp timestamp, "
             f"_ord {_ORD_TYPE}, first_seen timestamp")
_PRINTS = "file_name string, received_at timestamp, lines long, _h1 long, _h2 long"


def purchase_feed_stream(spark: SparkSession, landing: str, schema: T.StructType, users: DataFrame,
                         products: DataFrame, root: str, max_files: int = 64) -> tuple[DataFrame, DataFrame]:
    """Ingest landed Transaction files into the edge table; return (edges, backlog).

    Files are validated whole. A file whose lines repeat an earlier file's
    (same fingerprint: line count and two 64-bit hashes) is a redelivery and
    is skipped. Each batch writes the lines whose user and product exist to
    the edge log and the others to a held log, and retries every held line
    against the vertices, logging those that now resolve. The edge table is,
    per identity, the logged line last in line order; ``backlog`` lists the
    identities still held, with the reason and the arrival of their first
    accepted file.
    """
    log = ChangeLog(spark, root)
    empty_edges = spark.createDataFrame([], _EDGE_LOG)
    empty_prints = spark.createDataFrame([], _PRINTS)
    u = users.select("user_id")
    p = products.select("product_id")

    def present(df: DataFrame) -> DataFrame:
        return df.join(u, "user_id", "left_semi").join(p, "product_id", "left_semi")

    def step(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        mine = feeds.fingerprints(batch, feeds.PURCHASE_CONTENT)
        first = F.min(F.struct("received_at", "file_name")).over(Window.partitionBy("lines", "_h1", "_h2"))
        mine = mine.withColumn("_first", first["file_name"])
        seen_before = log.read("fingerprints", empty_prints).select("lines", "_h1", "_h2").distinct()
        repeat = mine.join(seen_before, ["lines", "_h1", "_h2"], "left_semi").select("file_name").unionByName(
            mine.where(F.col("_first") != F.col("file_name")).select("file_name"))
        fresh = batch.join(repeat, "file_name", "left_anti")
        accepted = feeds.accepted_lines(fresh, feeds.PURCHASE_FEED).withColumn("_ord", _order())
        winners = last_per_key(accepted, TRANSACTION.key, ["received_at", "file_name", "line_no"])
        firsts = accepted.groupBy(*TRANSACTION.key).agg(F.min("received_at").alias("first_seen"))
        changes = stored(feeds.typed_edges(winners, ("_ord",)).join(firsts, TRANSACTION.key).select(*empty_edges.columns),
                         "stream-changes")
        waiting = log.read("held", empty_edges).join(log.read("resolved", empty_edges),
                                                     [*TRANSACTION.key, "_ord"], "left_anti")
        resolved = stored(present(waiting).select(*empty_edges.columns), "stream-resolved")
        complete = stored(present(changes).select(*empty_edges.columns), "stream-complete")
        return {
            "edges": complete.unionByName(resolved),
            "held": changes.join(complete.select(*TRANSACTION.key), TRANSACTION.key, "left_anti"),
            "resolved": resolved,
            "fingerprints": mine.select(*empty_prints.columns),
        }

    run(landed_files(spark, landing, schema, max_files), _once(log, step), f"{root}/_checkpoint")
    logged = log.read("edges", empty_edges)
    ingested = last_per_key(logged, TRANSACTION.key, ORDER_FIELDS).select(*EDGE_COLUMNS)
    still = log.read("held", empty_edges).join(logged.select(*TRANSACTION.key), TRANSACTION.key, "left_anti")
    held = still.groupBy(*TRANSACTION.key).agg(F.min("first_seen").alias("first_seen"))
    waiting = dangling_edges(held, users, products, "user_id", "product_id").select(
        *TRANSACTION.key, "reason", "first_seen")
    return ingested, waiting


# ------------------------------------------------------- first arrival only


def first_arrival_stream(spark: SparkSession, landing: str, schema: T.StructType, root: str,
                         max_files: int = 64) -> DataFrame:
    """Per edge identity, the line that arrived first, and within a batch the
    first in (received_at, file_name, line_no) order; lines with an empty id
    are dropped. A batch logs only identities that no earlier batch had, so a
    restart or a resent file never adds a second line."""
    log = ChangeLog(spark, root)
    empty = spark.createDataFrame([], f"user_id string, product_id string, txn_id string, file_name string, "
                                      f"line_no int, amount string, txn_timestamp string, _ord {_ORD_TYPE}")
    ascending = [F.col(c).asc() for c in ORDER_FIELDS]

    def step(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        ok = ~is_empty(F.col("txn_id")) & ~is_empty(F.col("user_id")) & ~is_empty(F.col("product_id"))
        lines = batch.where(ok).withColumn("_ord", _order()).select(*empty.columns)
        seen = log.read("first", empty).select(*TRANSACTION.key)
        return {"first": first_per_key(lines, TRANSACTION.key, ascending).join(seen, TRANSACTION.key, "left_anti")
                .select(*empty.columns)}

    run(landed_files(spark, landing, schema, max_files), _once(log, step), f"{root}/_checkpoint")
    return log.read("first", empty).drop("_ord")


# --------------------------------------------------------- quality monitor


def quality_stream(spark: SparkSession, sources: list[tuple[str, T.StructType, feeds.FeedRules]], root: str,
                   max_files: int = 64) -> DataFrame:
    """One quality row per landed file of several feeds, each file reported once."""
    empty = spark.createDataFrame([], "feed string, file_name string, received_at timestamp, lines long, "
                                      "bad_lines long, repeated long, accepted boolean")
    out = None
    for landing, schema, rules in sources:
        log = ChangeLog(spark, f"{root}/{rules.feed}")

        def step(batch: DataFrame, batch_id: int, rules=rules) -> dict[str, DataFrame]:
            return {"quality": feeds.file_verdicts(batch, rules).select(*empty.columns)}

        run(landed_files(spark, landing, schema, max_files), _once(log, step), f"{root}/{rules.feed}/_checkpoint")
        rows = first_per_key(log.read("quality", empty, keep_batch=True), ["file_name"], [F.col("batch").asc()])
        rows = rows.drop("batch")
        out = rows if out is None else out.unionByName(rows)
    return out


# ------------------------------------------------------------ hourly spend


def hourly_spend_stream(spark: SparkSession, landing: str, schema: T.StructType, root: str,
                        lateness_hours: int = 24, max_files: int = 32) -> DataFrame:
    """Hourly (window_start, lines, amount_cents) by event time.

    The watermark for a file is the largest valid event time of all earlier
    files minus ``lateness_hours``; a line below it is dropped as late. Files
    arrive in (received_at, file_name) order, so within a micro-batch each
    file's watermark is the running maximum over the earlier files of the
    batch and the logged maxima of earlier batches; that running maximum is a
    window over one row per file. Each batch logs its partial window totals
    and its maximum; the result sums the totals per window.
    """
    log = ChangeLog(spark, root)
    empty = spark.createDataFrame([], "window_start timestamp, lines long, amount_cents long")
    empty_mark = spark.createDataFrame([], "max_ts timestamp")

    def step(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        stored = log.read("max_ts", empty_mark).agg(F.max("max_ts").alias("m"))
        valid = batch.select("file_name", "received_at", iso_timestamp("txn_timestamp").alias("ts"),
                             finite_number("amount").alias("amount"))
        valid = valid.where(F.col("ts").isNotNull() & F.col("amount").isNotNull())
        per_file = batch.select("file_name", "received_at").distinct().join(
            valid.groupBy("file_name").agg(F.max("ts").alias("file_max")), "file_name", "left")
        before = Window.orderBy("received_at", "file_name").rowsBetween(Window.unboundedPreceding, -1)
        marks = per_file.withColumn("_prev", F.max("file_max").over(before)).join(F.broadcast(stored), how="left")
        marks = marks.select("file_name", (F.greatest("_prev", "m") - F.expr(f"INTERVAL {lateness_hours} HOURS"))
                             .alias("wm"))
        kept = valid.join(F.broadcast(marks), "file_name").where(F.col("wm").isNull() | (F.col("ts") >= F.col("wm")))
        add = kept.groupBy(F.window("ts", "1 hour").start.alias("window_start")).agg(
            F.count(F.lit(1)).alias("lines"), F.sum(cents("amount")).alias("amount_cents"))
        return {"hourly": add.select(*empty.columns), "max_ts": valid.agg(F.max("ts").alias("max_ts"))}

    run(landed_files(spark, landing, schema, max_files), _once(log, step), f"{root}/_checkpoint")
    return log.read("hourly", empty).groupBy("window_start").agg(
        F.sum("lines").cast("long").alias("lines"), F.sum("amount_cents").cast("long").alias("amount_cents"))
