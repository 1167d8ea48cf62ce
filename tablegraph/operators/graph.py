"""Whole-graph views and statistics over vertex and edge DataFrames.

A graph is a set of typed DataFrames. Views union the attached types with a
literal type column; statistics are partial/final aggregations, which Spark
combines map-side before the shuffle, so a hot vertex costs one row per map
task rather than one per edge.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegraph.model import EdgeType, VertexType
from tablegraph.operators.mapping import map_edges, map_vertices


def vertices_view(tables: Mapping[str, DataFrame], types: Sequence[VertexType]) -> DataFrame:
    """One view over the attached vertex types, keyed by (vertex_type, vertex_id).

    Attributes missing from a type are null. Types not in ``types`` are absent.
    """
    parts = [map_vertices(tables[v.name], v) for v in types]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def edges_view(tables: Mapping[str, DataFrame], types: Sequence[EdgeType]) -> DataFrame:
    """One view over the attached edge types with typed endpoints and discriminator."""
    parts = [map_edges(tables[e.name], e) for e in types]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def out_degree(vertices: DataFrame, edges: DataFrame | None, vertex_type: str, edge_type: str,
               id_column: str, src_column: str | None = None) -> DataFrame:
    """Out-degree of every vertex of one type along one edge type, zeros included.

    Parallel edges count separately. ``edges`` holds the edges of
    ``edge_type`` leaving vertices of ``vertex_type``, or is None when that
    edge type cannot leave this vertex type, so every degree is 0.
    """
    ids = vertices.select(F.col(id_column).alias("vertex_id"))
    if edges is None:
        joined = ids.withColumn("_deg", F.lit(None).cast("long"))
    else:
        src = src_column or id_column
        deg = edges.groupBy(F.col(src).alias("vertex_id")).agg(F.count(F.lit(1)).alias("_deg"))
        joined = ids.join(deg, "vertex_id", "left")
    return (
        joined
        .select(
            F.lit(vertex_type).alias("vertex_type"),
            "vertex_id",
            F.lit(edge_type).alias("edge_type"),
            F.coalesce(F.col("_deg"), F.lit(0)).cast("long").alias("out_degree"),
        )
    )


def adjacency(edges: DataFrame, src_column: str, target_fields: Sequence[str]) -> DataFrame:
    """Each source with ``n_edges`` and its targets as a sorted list of structs.

    The list sorts by the struct fields in order; every edge appears once.
    """
    return edges.groupBy(src_column).agg(
        F.count(F.lit(1)).alias("n_edges"),
        F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in target_fields]))).alias("targets"),
    )


def parallel_edges(edges: DataFrame, src_column: str, dst_column: str, amount: str) -> DataFrame:
    """Pairs joined by more than one edge, with their count and summed ``amount``."""
    return (
        edges.groupBy(src_column, dst_column)
        .agg(F.count(F.lit(1)).alias("n_edges"), F.sum(amount).alias("total_amount"))
        .where(F.col("n_edges") > 1)
    )


def triplets(edges: DataFrame, sources: DataFrame, targets: DataFrame,
             src_column: str, dst_column: str) -> DataFrame:
    """Edges joined with the attributes of both endpoints (inner joins)."""
    return edges.join(sources, src_column, "inner").join(targets, dst_column, "inner")


def type_counts(vertex_tables: Mapping[str, DataFrame], edge_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows per vertex and edge type: (kind, type_name, rows)."""
    parts = [
        t.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("vertex").alias("kind"), F.lit(n).alias("type_name"), "rows")
        for n, t in vertex_tables.items()
    ] + [
        t.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("edge").alias("kind"), F.lit(n).alias("type_name"), "rows")
        for n, t in edge_tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)
