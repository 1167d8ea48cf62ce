"""Declarations of vertex types, edge types and graphs.

A vertex type names its primary-id column and typed attributes. An edge type
names its endpoint types, the columns holding their ids, an optional
discriminator that tells parallel edges apart, and attributes. A graph is a
named set of attached types. Declarations are plain frozen dataclasses; the
operators take them as arguments, so no schema is wired into the code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Attribute:
    name: str
    dtype: T.DataType = field(default_factory=T.StringType)


@dataclass(frozen=True)
class VertexType:
    name: str
    id_column: str
    attributes: tuple[Attribute, ...] = ()

    @property
    def attribute_names(self) -> list[str]:
        return [a.name for a in self.attributes]

    @property
    def columns(self) -> list[str]:
        return [self.id_column, *self.attribute_names]

    def struct(self) -> T.StructType:
        """The stored table's schema: the id, then the attributes."""
        return T.StructType(
            [T.StructField(self.id_column, T.StringType())]
            + [T.StructField(a.name, a.dtype) for a in self.attributes]
        )


@dataclass(frozen=True)
class EdgeType:
    name: str
    src_type: str
    dst_type: str
    src_column: str
    dst_column: str
    discriminator: str | None = None
    attributes: tuple[Attribute, ...] = ()

    @property
    def key(self) -> list[str]:
        """Edge identity: both endpoints, plus the discriminator if declared."""
        cols = [self.src_column, self.dst_column]
        return cols + ([self.discriminator] if self.discriminator else [])

    @property
    def attribute_names(self) -> list[str]:
        return [a.name for a in self.attributes]

    @property
    def columns(self) -> list[str]:
        return [*self.key, *self.attribute_names]

    def struct(self) -> T.StructType:
        fields = [T.StructField(c, T.StringType()) for c in self.key]
        fields += [T.StructField(a.name, a.dtype) for a in self.attributes]
        return T.StructType(fields)


@dataclass(frozen=True)
class GraphSchema:
    """A named graph: the vertex and edge types attached to it."""

    name: str
    vertex_types: tuple[VertexType, ...]
    edge_types: tuple[EdgeType, ...]

    def vertex(self, name: str) -> VertexType:
        for v in self.vertex_types:
            if v.name == name:
                return v
        raise KeyError(f"vertex type {name!r} is not attached to graph {self.name!r}")

    def edge(self, name: str) -> EdgeType:
        for e in self.edge_types:
            if e.name == name:
                return e
        raise KeyError(f"edge type {name!r} is not attached to graph {self.name!r}")
