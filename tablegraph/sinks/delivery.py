"""Delivery of upsert documents that goes on where a failed run stopped.

The documents are stored once, with their ids. Executors send them and note
each acknowledgement in a table beside the documents; a later run sends only
what has none. An error reply doesn't fail the task, which would lose what it
had noted: the task sends nothing more, and the run fails when all tasks have
ended. If an executor is lost, its unfinished task sends its documents again,
with the same id in the header ``Idempotency-Key``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegraph.operators.order import numbered
from tablegraph.sinks.endpoint import DeliveryError, Sender, http_send, reply_has_no_error

DOCUMENTS = "document_id long, phase int, kind string, json string"
REPLIES = "document_id long, run int, error string"
#: Documents that a task holds at once. Each can be a megabyte, so Spark's usual thousands of rows don't fit in memory.
AT_ONCE = 32
FILES = {"parquet.block.row.count.limit": AT_ONCE, "parquet.page.row.count.limit": AT_ONCE}
ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


class Delivery:
    """Documents and acknowledgements under ``root``, a folder that all executors reach."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    @classmethod
    def create(cls, docs: DataFrame, root: str) -> Delivery:
        """Stores ``docs`` (phase, kind, json) in a new folder and numbers them by phase."""
        delivery = cls(docs.sparkSession, root)
        delivery._note(docs.sparkSession.createDataFrame([], REPLIES))
        docs.write.options(**FILES).parquet(f"{delivery.root}/unnumbered")
        placed = docs.sparkSession.read.schema(docs.schema).parquet(f"{delivery.root}/unnumbered").select(
            "*", F.col("_metadata.file_name").alias("_part"), F.col("_metadata.row_index").alias("_at"))
        # Only the places are sorted, not the documents.
        places = numbered(placed.select("phase", "_part", "_at"), ["phase", "_part", "_at"], "document_id").drop("phase")
        placed.join(F.broadcast(places), ["_part", "_at"]).selectExpr("document_id", "int(phase)", "kind", "json").write.options(
            **FILES).parquet(f"{delivery.root}/documents")
        return delivery

    def _note(self, replies: DataFrame) -> None:
        # Version 2 publishes each task's rows when that task ends, so they outlast a stop of the whole run.
        replies.write.mode("append").option("mapreduce.fileoutputcommitter.algorithm.version", "2").parquet(f"{self.root}/replies")

    def documents(self) -> DataFrame:
        return self.spark.read.schema(DOCUMENTS).parquet(f"{self.root}/documents")

    def _replies(self) -> DataFrame:
        return self.spark.read.schema(REPLIES).parquet(f"{self.root}/replies")

    def acknowledged(self) -> DataFrame:
        """(document_id, run, phase, json): each acknowledged document and the run that sent it."""
        first = self._replies().where("error IS NULL").groupBy("document_id").agg(F.min("run").alias("run"))
        return self.documents().join(first, "document_id").select("document_id", "run", "phase", "json")

    def run(self, url: str, headers: dict | None = None, edge_params: dict | None = None, send: Sender = http_send) -> None:
        """Sends all documents without an acknowledgement, phase by phase.

        A phase starts when all documents of those before are acknowledged.
        Edge documents carry ``edge_params``, such as a flag that asks the
        receiver to check that the ends exist. Raises ``DeliveryError`` after
        the first phase with an error reply.
        """
        run = 1 + (self._replies().agg(F.max("run")).first()[0] or 0)

        def attempt(number: int, kind: str, body: str) -> str | None:
            params = dict(edge_params or {}) if kind == "edge" else {}
            try:
                status, reply = send(url, body.encode(), {**(headers or {}), "Idempotency-Key": str(number)}, params)
            except OSError as error:
                return f"no reply: {error}"
            return None if status < 400 and reply_has_no_error(reply) else f"status {status}: {reply[:500]}"

        def deliver(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            error = None
            for batch in batches:  # read to the end, as Spark expects, though nothing is sent after an error
                for number, kind, body in zip(batch["document_id"], batch["kind"], batch["json"]):
                    if error is None:
                        error = attempt(number, kind, body)
                        yield pd.DataFrame({"document_id": [number], "run": [run], "error": pd.Series([error], dtype=object)})

        for (phase,) in self.documents().select("phase").distinct().orderBy("phase").collect():
            done = self._replies().where("error IS NULL").select("document_id")
            waiting = self.documents().where(F.col("phase") == phase).join(done, "document_id", "left_anti")
            usual = self.spark.conf.get(ARROW_ROWS)
            self.spark.conf.set(ARROW_ROWS, str(AT_ONCE))
            try:
                self._note(waiting.select("document_id", "kind", "json").mapInPandas(deliver, REPLIES))
            finally:
                self.spark.conf.set(ARROW_ROWS, usual)
            refused = self._replies().where((F.col("run") == run) & F.col("error").isNotNull()).orderBy("document_id").first()
            if refused:
                raise DeliveryError(f"document {refused.document_id} of phase {phase} not acknowledged, {refused.error}")
