"""The commerce graph: User and Product vertices joined by Transaction edges.

Users buy products; each purchase is a directed ``Transaction`` edge
User -> Product told apart from parallel purchases of the same pair by its
``txn_id``. This module declares the types and builds the two edge states
that most jobs start from:

* the edge table: one row per edge identity (user_id, product_id, txn_id),
  rows repeating an identity collapsed to the latest timestamp, then the
  larger amount;
* the loaded edges: those whose two endpoints exist as vertices.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablegraph.model import Attribute, EdgeType, GraphSchema, VertexType
from tablegraph.operators.dedup import latest_edge_per_identity
from tablegraph.operators.endpoints import require_endpoints
from tablegraph.session import read_table

USER = VertexType(
    "User",
    "user_id",
    (Attribute("username"), Attribute("email"), Attribute("created_at", T.TimestampType())),
)
PRODUCT = VertexType(
    "Product",
    "product_id",
    (Attribute("category"), Attribute("price", T.DoubleType()), Attribute("created_at", T.TimestampType())),
)
TRANSACTION = EdgeType(
    "Transaction",
    src_type="User",
    dst_type="Product",
    src_column="user_id",
    dst_column="product_id",
    discriminator="txn_id",
    attributes=(Attribute("amount", T.DoubleType()), Attribute("txn_timestamp", T.TimestampType())),
)
COMMERCE = GraphSchema("commerce", (USER, PRODUCT), (TRANSACTION,))

EDGE_COLUMNS = TRANSACTION.columns  # user_id, product_id, txn_id, amount, txn_timestamp

PURCHASES_PER_TASK = 500_000


@dataclass
class Sources:
    """The catalog tables of the commerce graph."""

    users: DataFrame
    products: DataFrame
    purchases: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, base: str) -> Sources:
        return cls(read_table(spark, base, "users"), read_table(spark, base, "products"),
                   read_table(spark, base, "purchases"))


def edge_table(purchases: DataFrame) -> DataFrame:
    """One Transaction edge per identity; rows with a null endpoint id are left out.

    No endpoint check is made here. Parallel edges (same pair, other txn_id)
    stay separate.
    """
    rows = purchases.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
    return latest_edge_per_identity(rows, TRANSACTION.key, "txn_timestamp", "amount").select(*EDGE_COLUMNS)


def identity_edges(purchases: DataFrame) -> DataFrame:
    """Like :func:`edge_table` but keeping rows whose endpoint ids are null."""
    return latest_edge_per_identity(purchases, TRANSACTION.key, "txn_timestamp", "amount").select(*EDGE_COLUMNS)


def loaded_edges(src: Sources) -> DataFrame:
    """Edges of the edge table whose User and Product both exist."""
    edges = require_endpoints(edge_table(src.purchases), src.users, src.products, "user_id", "product_id")
    return edges.select(*EDGE_COLUMNS)


def loaded_pairs(src: Sources, *figures: Column) -> DataFrame:
    """``figures`` of the loaded edges of each (user_id, product_id) pair.

    Purchases are dealt by pair over as many tasks as their number asks for, so a
    task's memory stays the same however many there are. What follows handles pairs.
    """
    pair = ["user_id", "product_id"]
    dealt = src.purchases.repartition(1 + src.purchases.count() // PURCHASES_PER_TASK, *pair)
    return require_endpoints(edge_table(dealt).groupBy(*pair).agg(*figures), src.users, src.products, *pair)


def loaded_edges_with_category(src: Sources) -> DataFrame:
    """Loaded edges with their product's raw category.

    The inner join with products is at once the Product endpoint check and
    the attribute lookup, so the edges cross one join fewer.
    """
    edges = edge_table(src.purchases).join(
        src.users.select("user_id"), "user_id", "left_semi"
    )
    return edges.join(src.products.select("product_id", "category"), "product_id", "inner")
