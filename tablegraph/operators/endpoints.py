"""Edges may only join vertices that exist.

The check is two semi joins on exact id text. Spark decides at run time
(adaptive execution) whether a vertex side is small enough to broadcast, and
splits a hot endpoint's partition when one id holds a large share of edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _ids(vertices: DataFrame, id_column: str, alias: str) -> DataFrame:
    return vertices.select(F.col(id_column).alias(alias)).where(F.col(alias).isNotNull())


def require_endpoints(
    edges: DataFrame,
    sources: DataFrame,
    targets: DataFrame,
    src_column: str,
    dst_column: str,
    source_id: str | None = None,
    target_id: str | None = None,
) -> DataFrame:
    """Edges whose source and target ids both match a vertex; null ids never match."""
    s = _ids(sources, source_id or src_column, src_column)
    t = _ids(targets, target_id or dst_column, dst_column)
    return edges.join(s, src_column, "left_semi").join(t, dst_column, "left_semi")


def dangling_edges(
    edges: DataFrame,
    sources: DataFrame,
    targets: DataFrame,
    src_column: str,
    dst_column: str,
    source_id: str | None = None,
    target_id: str | None = None,
) -> DataFrame:
    """Edges refused by :func:`require_endpoints`, with a ``reason`` column:
    'missing_source', 'missing_target' or 'missing_both'. Together the two
    functions split the edges with no overlap and nothing left over."""
    s = _ids(sources, source_id or src_column, "_src").distinct().withColumn("_has_src", F.lit(True))
    t = _ids(targets, target_id or dst_column, "_dst").distinct().withColumn("_has_dst", F.lit(True))
    marked = edges.join(s, edges[src_column] == s["_src"], "left").join(t, edges[dst_column] == t["_dst"], "left")
    has_s = F.coalesce(F.col("_has_src"), F.lit(False))
    has_t = F.coalesce(F.col("_has_dst"), F.lit(False))
    reason = (
        F.when(~has_s & ~has_t, "missing_both")
        .when(~has_s, "missing_source")
        .when(~has_t, "missing_target")
    )
    return marked.withColumn("reason", reason).where(F.col("reason").isNotNull()).drop(
        "_src", "_dst", "_has_src", "_has_dst"
    )


def missing_endpoint_ids(edges: DataFrame, vertices: DataFrame, edge_column: str, id_column: str) -> DataFrame:
    """Distinct non-null ids named by ``edges[edge_column]`` that match no vertex."""
    used = edges.select(F.col(edge_column).alias("vertex_id")).where(F.col("vertex_id").isNotNull()).distinct()
    known = vertices.select(F.col(id_column).alias("vertex_id"))
    return used.join(known, "vertex_id", "left_anti")
