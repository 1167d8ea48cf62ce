"""Relational rows to typed vertices and edges.

A vertex row is its type name, its id and its attributes; an edge row is
its type, typed endpoints, discriminator and attributes. Both are plain
projections, so Catalyst prunes every column the mapping does not name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegraph.model import EdgeType, VertexType


def map_vertices(df: DataFrame, vtype: VertexType, id_column: str | None = None) -> DataFrame:
    """One vertex per row: vertex_type, vertex_id and the attributes, unchanged."""
    src = id_column or vtype.id_column
    return df.select(
        F.lit(vtype.name).alias("vertex_type"),
        F.col(src).alias("vertex_id"),
        *[F.col(a) for a in vtype.attribute_names],
    )


def map_edges(df: DataFrame, etype: EdgeType) -> DataFrame:
    """One edge per row, repeated rows included; nothing is checked or merged."""
    disc = F.col(etype.discriminator) if etype.discriminator else F.lit(None).cast("string")
    return df.select(
        F.lit(etype.name).alias("edge_type"),
        F.lit(etype.src_type).alias("src_type"),
        F.col(etype.src_column).alias("src_id"),
        F.lit(etype.dst_type).alias("dst_type"),
        F.col(etype.dst_column).alias("dst_id"),
        disc.alias("discriminator"),
        *[F.col(a) for a in etype.attribute_names],
    )


def typed_table(df: DataFrame, schema) -> DataFrame:
    """Project and cast ``df`` to exactly the declared columns and types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
