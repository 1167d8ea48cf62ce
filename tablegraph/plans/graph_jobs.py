"""Jobs over the commerce graph: mappings, edge states, views and statistics.

Each job takes a SparkSession and the folder holding the source tables and
returns a DataFrame. Where a job's answer can be stated in SQL, the SQL sits
beside it as a constant; the test suite runs it in DuckDB over the same
tables and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegraph.operators import graph as G
from tablegraph.operators.dedup import last_per_key
from tablegraph.operators.endpoints import dangling_edges as find_dangling
from tablegraph.operators.endpoints import missing_endpoint_ids
from tablegraph.operators.mapping import map_edges, map_vertices
from tablegraph.plans.commerce import (
    COMMERCE, EDGE_COLUMNS, PRODUCT, TRANSACTION, USER, Sources, edge_table, identity_edges, loaded_edges,
)
from tablegraph.session import read_table

# The edge table and the loaded edges in SQL, shared by the reference
# queries below.
EDGES_SQL = """
WITH edge_table AS (
  SELECT user_id, product_id, txn_id, amount, txn_timestamp FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, product_id, txn_id
                                 ORDER BY txn_timestamp DESC NULLS LAST, amount DESC NULLS LAST) AS rn
    FROM purchases WHERE user_id IS NOT NULL AND product_id IS NOT NULL) t
  WHERE rn = 1
), loaded AS (
  SELECT * FROM edge_table e
  WHERE e.user_id IN (SELECT user_id FROM users) AND e.product_id IN (SELECT product_id FROM products)
)
"""


def map_user_vertices(spark: SparkSession, base: str) -> DataFrame:
    """Every users row as a User vertex: id and attributes, unchanged."""
    return map_vertices(read_table(spark, base, "users"), USER)


MAP_USER_VERTICES_SQL = (
    "SELECT 'User' AS vertex_type, user_id AS vertex_id, username, email, created_at FROM users"
)


def map_product_vertices(spark: SparkSession, base: str) -> DataFrame:
    """Every products row as a Product vertex."""
    return map_vertices(read_table(spark, base, "products"), PRODUCT)


MAP_PRODUCT_VERTICES_SQL = (
    "SELECT 'Product' AS vertex_type, product_id AS vertex_id, category, price, created_at FROM products"
)


def map_purchase_edges(spark: SparkSession, base: str) -> DataFrame:
    """Every purchases row as a Transaction edge, repeats included, unchecked."""
    return map_edges(read_table(spark, base, "purchases"), TRANSACTION)


MAP_PURCHASE_EDGES_SQL = """
SELECT 'Transaction' AS edge_type, 'User' AS src_type, user_id AS src_id, 'Product' AS dst_type,
       product_id AS dst_id, txn_id AS discriminator, amount, txn_timestamp
FROM purchases
"""


def transaction_edges(spark: SparkSession, base: str) -> DataFrame:
    """The edge table: one edge per identity, no endpoint check."""
    return edge_table(read_table(spark, base, "purchases"))


def require_endpoints(spark: SparkSession, base: str) -> DataFrame:
    """Edges of the edge table whose User and Product both exist."""
    return loaded_edges(Sources.read(spark, base))


REQUIRE_ENDPOINTS_SQL = EDGES_SQL + "SELECT * FROM loaded"


def dangling_edges(spark: SparkSession, base: str) -> DataFrame:
    """Edge identities refused by the endpoint check, with the missing end.

    Rows with a null endpoint id are included; a null end counts as missing.
    """
    src = Sources.read(spark, base)
    refused = find_dangling(identity_edges(src.purchases), src.users, src.products, "user_id", "product_id")
    return refused.select("user_id", "product_id", "txn_id", "reason")


DANGLING_EDGES_SQL = """
WITH ids AS (SELECT DISTINCT user_id, product_id, txn_id FROM purchases),
marked AS (
  SELECT i.*, i.user_id IN (SELECT user_id FROM users) AS has_u,
         i.product_id IN (SELECT product_id FROM products) AS has_p FROM ids i)
SELECT user_id, product_id, txn_id,
       CASE WHEN NOT coalesce(has_u, false) AND NOT coalesce(has_p, false) THEN 'missing_both'
            WHEN NOT coalesce(has_u, false) THEN 'missing_source' ELSE 'missing_target' END AS reason
FROM marked WHERE NOT (coalesce(has_u, false) AND coalesce(has_p, false))
"""


def create_missing_endpoints(spark: SparkSession, base: str) -> DataFrame:
    """Id-only vertices for edge endpoints that name no existing vertex."""
    src = Sources.read(spark, base)
    users = missing_endpoint_ids(src.purchases, src.users, "user_id", "user_id")
    products = missing_endpoint_ids(src.purchases, src.products, "product_id", "product_id")
    return users.select(F.lit("User").alias("vertex_type"), "vertex_id").unionByName(
        products.select(F.lit("Product").alias("vertex_type"), "vertex_id")
    )


CREATE_MISSING_ENDPOINTS_SQL = """
SELECT DISTINCT 'User' AS vertex_type, user_id AS vertex_id FROM purchases
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users)
UNION ALL
SELECT DISTINCT 'Product', product_id FROM purchases
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)
"""


def transaction_triplets(spark: SparkSession, base: str) -> DataFrame:
    """User -> Transaction -> Product rows with both endpoints' attributes."""
    src = Sources.read(spark, base)
    edges = edge_table(src.purchases)
    t = G.triplets(
        edges,
        src.users.select("user_id", "username", "email"),
        src.products.select("product_id", "category", "price"),
        "user_id",
        "product_id",
    )
    return t.select("user_id", "username", "email", "txn_id", "amount", "txn_timestamp",
                    "product_id", "category", "price")


TRANSACTION_TRIPLETS_SQL = EDGES_SQL + """
SELECT e.user_id, u.username, u.email, e.txn_id, e.amount, e.txn_timestamp, e.product_id, p.category, p.price
FROM edge_table e JOIN users u ON u.user_id = e.user_id JOIN products p ON p.product_id = e.product_id
"""


def last_edge_per_pair(spark: SparkSession, base: str) -> DataFrame:
    """A simple graph: per user/product pair, only the last purchase row.

    Order: txn_timestamp, then amount, then txn_id, ascending with nulls
    first; the last row wins whole, whatever its txn_id.
    """
    rows = read_table(spark, base, "purchases").where(
        F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
    )
    picked = last_per_key(rows, ["user_id", "product_id"], ["txn_timestamp", "amount", "txn_id"])
    return picked.select(*EDGE_COLUMNS)


LAST_EDGE_PER_PAIR_SQL = """
SELECT user_id, product_id, txn_id, amount, txn_timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, product_id
      ORDER BY txn_timestamp DESC NULLS LAST, amount DESC NULLS LAST, txn_id DESC NULLS LAST) AS rn
  FROM purchases WHERE user_id IS NOT NULL AND product_id IS NOT NULL) t
WHERE rn = 1
"""


def adjacency_lists(spark: SparkSession, base: str) -> DataFrame:
    """Each user with its edges' targets sorted by product_id, then txn_id."""
    edges = transaction_edges(spark, base)
    return G.adjacency(edges, "user_id", ["product_id", "txn_id", "amount", "txn_timestamp"]).select(
        "user_id", "n_edges", "targets"
    )


ADJACENCY_LISTS_SQL = EDGES_SQL + """
SELECT user_id, count(*) AS n_edges,
       list({'product_id': product_id, 'txn_id': txn_id, 'amount': amount, 'txn_timestamp': txn_timestamp}
            ORDER BY product_id, txn_id) AS targets
FROM edge_table GROUP BY user_id
"""


def vertex_out_degree(spark: SparkSession, base: str) -> DataFrame:
    """Out-degree per vertex and edge type, parallel edges counted, zeros kept."""
    src = Sources.read(spark, base)
    edges = loaded_edges(src)
    users = G.out_degree(src.users, edges, "User", TRANSACTION.name, "user_id")
    # Transaction edges only leave User vertices, so every Product has degree 0.
    products = G.out_degree(src.products, None, "Product", TRANSACTION.name, "product_id")
    return users.unionByName(products)


VERTEX_OUT_DEGREE_SQL = EDGES_SQL + """
SELECT 'User' AS vertex_type, u.user_id AS vertex_id, 'Transaction' AS edge_type,
       (SELECT count(*) FROM loaded l WHERE l.user_id = u.user_id) AS out_degree
FROM users u
UNION ALL
SELECT 'Product', product_id, 'Transaction', 0 FROM products
"""


def parallel_edge_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Pairs joined by two or more edges, with the count and amount sum."""
    return G.parallel_edges(transaction_edges(spark, base), "user_id", "product_id", "amount")


PARALLEL_EDGE_PAIRS_SQL = EDGES_SQL + """
SELECT user_id, product_id, count(*) AS n_edges, sum(amount) AS total_amount
FROM edge_table GROUP BY user_id, product_id HAVING count(*) > 1
"""


def graph_vertices_view(spark: SparkSession, base: str) -> DataFrame:
    """One view over the User and Product vertex types attached to the graph."""
    src = Sources.read(spark, base)
    view = G.vertices_view({"User": src.users, "Product": src.products}, COMMERCE.vertex_types)
    return view.select("vertex_type", "vertex_id", "username", "email", "category",
                       F.col("price").cast("double").alias("price"), "created_at")


GRAPH_VERTICES_VIEW_SQL = """
SELECT 'User' AS vertex_type, user_id AS vertex_id, username, email, NULL::VARCHAR AS category,
       NULL::DOUBLE AS price, created_at FROM users
UNION ALL
SELECT 'Product', product_id, NULL, NULL, category, price, created_at FROM products
"""


def graph_edges_view(spark: SparkSession, base: str) -> DataFrame:
    """One view over the attached edge types, loaded edges only."""
    src = Sources.read(spark, base)
    return G.edges_view({"Transaction": loaded_edges(src)}, COMMERCE.edge_types)


GRAPH_EDGES_VIEW_SQL = EDGES_SQL + """
SELECT 'Transaction' AS edge_type, 'User' AS src_type, user_id AS src_id, 'Product' AS dst_type,
       product_id AS dst_id, txn_id AS discriminator, amount, txn_timestamp FROM loaded
"""


def graph_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows per vertex and edge type of the loaded graph."""
    src = Sources.read(spark, base)
    return G.type_counts(
        {"User": src.users.select("user_id").distinct(), "Product": src.products.select("product_id").distinct()},
        {"Transaction": loaded_edges(src)},
    ).select("kind", "type_name", "rows")


GRAPH_COUNTS_SQL = EDGES_SQL + """
SELECT 'vertex' AS kind, 'User' AS type_name, count(DISTINCT user_id) AS rows FROM users
UNION ALL SELECT 'vertex', 'Product', count(DISTINCT product_id) FROM products
UNION ALL SELECT 'edge', 'Transaction', count(*) FROM loaded
"""
