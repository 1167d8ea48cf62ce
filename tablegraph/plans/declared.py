"""Loads any tables as a graph from a declared mapping, published whole or not at all.

Every load writes a new version of all tables. A version counts once its number
is published, which is the last step and a single write, so readers see either
all tables of a load or none.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tablegraph.model import Attribute, EdgeType, VertexType
from tablegraph.operators.dedup import first_per_key
from tablegraph.operators.endpoints import dangling_edges, require_endpoints
from tablegraph.operators.mapping import typed_table
from tablegraph.plans.store import GraphStore
from tablegraph.session import read_table, stored, work_dir


@dataclass(frozen=True)
class TypeSource:
    """A vertex or edge type and the table that holds its rows, under the type's column names.

    Of edge rows with one identity, that with the largest ``prefer`` columns
    counts, nulls last.
    """

    type: VertexType | EdgeType
    table: str
    prefer: tuple[str, ...] = ()


def vertex_source(name: str, id_column: str, table: str, rows: DataFrame) -> TypeSource:
    """A vertex type whose attributes are all other columns of its table."""
    return TypeSource(VertexType(name, id_column, tuple(
        Attribute(f.name, f.dataType) for f in rows.schema if f.name != id_column)), table)


class PublishedGraph:
    """The versions of a graph under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def latest(self) -> int:
        """The number of the last published version; 0 before the first."""
        try:
            return self.spark.read.schema("version int").json(f"{self.root}/published").agg(F.max("version")).first()[0] or 0
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0

    def store(self, version: int | None = None) -> GraphStore:
        return GraphStore(self.spark, f"{self.root}/version={version or self.latest()}")

    def load(self, tables: Mapping[str, DataFrame], sources: list[TypeSource]) -> GraphStore:
        """Writes a new version with one table per type and publishes it.

        A vertex table with a null or repeated id raises KeyViolation. An edge
        is refused if an end is null or no vertex of its type, or its declared
        discriminator is null; refused rows are written aside with the reason.
        If a step fails, the version before stays the published one.
        """
        version = self.latest() + 1
        store = self.store(version)
        vertices = {s.type.name: (store.write(s.type, tables[s.table]), s.type.id_column)
                    for s in sources if isinstance(s.type, VertexType)}
        for source in sources:
            if isinstance(source.type, EdgeType):
                self._load_edges(store, source, tables[source.table], vertices)
        self.spark.createDataFrame([(version,)], "version int").coalesce(1).write.mode("append").json(f"{self.root}/published")
        return store

    def _load_edges(self, store: GraphStore, source: TypeSource, table: DataFrame, vertices: dict) -> None:
        t = source.type
        rows = typed_table(table, t.struct())
        (sources, source_id), (targets, target_id) = vertices[t.src_type], vertices[t.dst_type]
        named = F.col(t.discriminator).isNotNull() if t.discriminator else F.lit(True)
        edges = first_per_key(rows.where(named), t.key, [F.col(c).desc_nulls_last() for c in source.prefer or t.key])
        edges = stored(edges, f"edges-{t.name}")
        ends = sources, targets, t.src_column, t.dst_column, source_id, target_id
        store.write(t, require_endpoints(edges, *ends), check=False)
        unnamed = rows.where(~named).withColumn("reason", F.lit("missing_discriminator"))
        store.write_rejects(t.name, dangling_edges(edges, *ends).unionByName(unnamed))


ORDER_TABLES = ("customer", "supplier", "part", "orders", "lineitem")


def order_graph(tables: Mapping[str, DataFrame]) -> list[TypeSource]:
    """Customers place orders, which contain parts, which suppliers supply."""
    line = tuple(Attribute(c, tables["lineitem"].schema[c].dataType) for c in ("l_quantity", "l_extendedprice", "l_discount"))
    largest = ("l_extendedprice", "l_quantity", "l_discount")
    return [
        vertex_source("Customer", "c_custkey", "customer", tables["customer"]),
        vertex_source("Order", "o_orderkey", "orders", tables["orders"]),
        vertex_source("Part", "p_partkey", "part", tables["part"]),
        vertex_source("Supplier", "s_suppkey", "supplier", tables["supplier"]),
        TypeSource(EdgeType("Placed", "Customer", "Order", "o_custkey", "o_orderkey"), "orders"),
        TypeSource(EdgeType("Contains", "Order", "Part", "l_orderkey", "l_partkey", "l_linenumber", line), "lineitem", largest),
        TypeSource(EdgeType("Supplies", "Supplier", "Part", "l_suppkey", "l_partkey"), "lineitem"),
    ]


def load_declared_graph(spark: SparkSession, base: str) -> DataFrame:
    """The order tables loaded as a graph by declaration; its edges of all types."""
    tables = {name: read_table(spark, base, name) for name in ORDER_TABLES}
    sources = order_graph(tables)
    store = PublishedGraph(spark, work_dir(spark, "order-graph")).load(tables, sources)
    parts = []
    for t in (s.type for s in sources if isinstance(s.type, EdgeType)):
        value = {c: F.col(c).cast("double") if c in t.attribute_names else F.lit(None).cast("double")
                 for c in ("l_quantity", "l_extendedprice", "l_discount")}
        parts.append(store.read(t.name).select(
            F.lit(t.name).alias("edge_type"), F.col(t.src_column).alias("source_id"), F.col(t.dst_column).alias("target_id"),
            (F.col(t.discriminator) if t.discriminator else F.lit(None).cast("string")).alias("discriminator"),
            value["l_quantity"].alias("quantity"), value["l_extendedprice"].alias("extended_price"),
            value["l_discount"].alias("discount")))
    return reduce(DataFrame.unionByName, parts)


LOAD_DECLARED_GRAPH_SQL = """
SELECT DISTINCT 'Placed' AS edge_type, o_custkey::VARCHAR AS source_id, o_orderkey::VARCHAR AS target_id,
       NULL::VARCHAR AS discriminator, NULL::DOUBLE AS quantity, NULL::DOUBLE AS extended_price, NULL::DOUBLE AS discount
FROM orders WHERE o_custkey IN (SELECT c_custkey FROM customer) AND o_orderkey IS NOT NULL
UNION ALL
SELECT 'Contains', l_orderkey::VARCHAR, l_partkey::VARCHAR, l_linenumber::VARCHAR, l_quantity, l_extendedprice, l_discount FROM (
  SELECT *, row_number() OVER (PARTITION BY l_orderkey, l_partkey, l_linenumber ORDER BY l_extendedprice DESC NULLS LAST,
                               l_quantity DESC NULLS LAST, l_discount DESC NULLS LAST) AS place
  FROM lineitem WHERE l_linenumber IS NOT NULL AND l_orderkey IN (SELECT o_orderkey FROM orders)
                  AND l_partkey IN (SELECT p_partkey FROM part))
WHERE place = 1
UNION ALL
SELECT DISTINCT 'Supplies', l_suppkey::VARCHAR, l_partkey::VARCHAR, NULL, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE
FROM lineitem WHERE l_suppkey IN (SELECT s_suppkey FROM supplier) AND l_partkey IN (SELECT p_partkey FROM part)
"""
