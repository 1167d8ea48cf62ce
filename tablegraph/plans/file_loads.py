"""Loads a graph from delimited files whose paths and separators are given at run time.

Files bind by position: whatever the header says, the first field is the first
column. The caller chooses what happens to an edge whose end is not a vertex.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablegraph.functions.coerce import empty_to_null, is_empty, iso_timestamp
from tablegraph.model import VertexType
from tablegraph.operators.dedup import last_per_key, latest_edge_per_identity
from tablegraph.operators.endpoints import dangling_edges, require_endpoints
from tablegraph.operators.mapping import typed_table
from tablegraph.plans.commerce import PRODUCT, TRANSACTION, USER
from tablegraph.plans.store import GraphStore
from tablegraph.sinks.csvsink import READ_OPTIONS
from tablegraph.session import use_utc


class MissingEndpoint(ValueError):
    """An edge names a vertex that no file brought, and the load may neither drop nor create it."""


@dataclass(frozen=True)
class DelimitedFiles:
    """A file or folder of headed files, and the columns of their fields in order."""

    path: str
    columns: tuple[str, ...]
    separator: str = ","


def read_by_position(spark: SparkSession, files: DelimitedFiles) -> DataFrame:
    """The records as text, '' as null, with ``file_name`` and ``record_order`` within it.

    Quoted fields may hold separators and newlines, so a task reads a whole file.
    """
    use_utc(spark)
    schema = T.StructType([T.StructField(c, T.StringType()) for c in files.columns])
    raw = spark.read.schema(schema).options(**{**READ_OPTIONS, "sep": files.separator, "enforceSchema": "true"}).csv(files.path)
    return raw.select("*", F.col("_metadata.file_path").alias("file_name"),
                      F.monotonically_increasing_id().alias("record_order")).withColumns(
        {c: empty_to_null(c) for c in files.columns})


def _load(store: GraphStore, files: DelimitedFiles, name: str, schema: T.StructType, ids: list[str]) -> DataFrame:
    """Records with all ids, typed; the others are written aside."""
    records = read_by_position(store.spark, files)
    no_id = F.exists(F.array(*ids), is_empty)
    store.write_rejects(name, records.where(no_id))
    types = {f.name: f.dataType for f in schema}
    return records.where(~no_id).withColumns({
        c: iso_timestamp(c) if types[c] == T.TimestampType() else F.col(c).try_cast(types[c])
        for c in files.columns if types[c] != T.StringType()})


def load_files(store: GraphStore, users: DelimitedFiles, products: DelimitedFiles, purchases: DelimitedFiles,
               missing_ends: str = "create") -> DataFrame:
    """Writes User, Product and Transaction tables and returns one row per vertex.

    Only records without an id are rejected; an attribute that is empty or does
    not parse is null. Of vertex records with one id, the last counts.
    ``missing_ends`` says what an edge does whose end is no vertex: ``create``
    adds the vertex with null attributes, ``drop`` writes the edge aside, and
    ``fail`` raises MissingEndpoint before any edge is written.
    """
    if missing_ends not in ("create", "drop", "fail"):
        raise ValueError(f"missing_ends is create, drop or fail, not {missing_ends!r}")
    loaded = {t.name: last_per_key(_load(store, f, t.name, t.struct(), [t.id_column]), [t.id_column],
                                   ["file_name", "record_order"]) for t, f in ((USER, users), (PRODUCT, products))}
    edges = latest_edge_per_identity(_load(store, purchases, TRANSACTION.name, TRANSACTION.struct(), TRANSACTION.key),
                                     TRANSACTION.key, "txn_timestamp", "amount")
    if missing_ends != "create":
        ends = loaded["User"], loaded["Product"], "user_id", "product_id"
        refused = store.write_rejects("Transaction_ends", dangling_edges(edges, *ends))
        if missing_ends == "fail" and not refused.isEmpty():
            raise MissingEndpoint(f"edges without a vertex at an end are listed in {store.path('Transaction_ends_rejects')}")
        edges = require_endpoints(edges, *ends)
    edges = store.write(TRANSACTION, edges, check=False)

    def counted(t: VertexType) -> DataFrame:
        """Vertices with ``created`` and ``n_edges``; ends that had no vertex are among them."""
        touching = edges.groupBy(t.id_column).agg(F.count(F.lit(1)).alias("n_edges"))
        rows = typed_table(loaded[t.name], t.struct()).withColumn("created", F.lit(False)).join(touching, t.id_column, "full")
        rows.na.fill({"n_edges": 0}).withColumn("created", F.coalesce("created", F.lit(True))).write.parquet(
            store.path(f"{t.name}_report"))
        report = store.read(f"{t.name}_report")
        store.write(t, report, check=False)
        return report.withColumnRenamed(t.id_column, "vertex_id").withColumn("vertex_type", F.lit(t.name))

    return counted(USER).unionByName(counted(PRODUCT), allowMissingColumns=True).select(
        "vertex_type", "vertex_id", "created", "n_edges", "username", "email", "category", "price", "created_at")
