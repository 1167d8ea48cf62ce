"""Reports over the loaded commerce graph: spend, buyers, cohorts, skew.

Money is summed as whole cents (amount x 100 rounded half away from zero per
edge), so totals are exact integers. Every aggregation is partial/final, so
the hot user or product is combined map-side before any shuffle. Global
top-k reports use ``orderBy().limit()``, which Spark runs as a per-partition
top-k followed by one small merge, never as a single-partition sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablegraph.functions.coerce import cents, fold_text
from tablegraph.operators import graph as G
from tablegraph.operators.pairs import shared_baskets, top_jaccard
from tablegraph.plans.commerce import Sources, edge_table, loaded_edges, loaded_edges_with_category, loaded_pairs
from tablegraph.plans.graph_jobs import EDGES_SQL, transaction_triplets
from tablegraph.session import read_table, use_utc


def _ranked(top: DataFrame, order) -> DataFrame:
    """Number the rows of an already-limited top-k frame from 1 in ``order``."""
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def category_spend_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per raw product category: edges, distinct buyers and spend in cents."""
    edges = loaded_edges_with_category(Sources.read(spark, base))
    return edges.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_edges"),
        F.countDistinct("user_id").alias("n_users"),
        F.coalesce(F.sum(cents("amount")), F.lit(0)).cast("long").alias("amount_cents"),
    )


CATEGORY_SPEND_SUMMARY_SQL = EDGES_SQL + """
SELECT p.category, count(*) AS n_edges, count(DISTINCT l.user_id) AS n_users,
       coalesce(sum(CAST(round(l.amount * 100) AS BIGINT)), 0)::BIGINT AS amount_cents
FROM loaded l JOIN products p USING (product_id)
GROUP BY p.category
"""


def user_spend_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per user in users: edges, distinct products, cents, first and last purchase."""
    src = Sources.read(spark, base)
    per_pair = loaded_pairs(
        src,
        F.count(F.lit(1)).alias("n_edges"),
        F.sum(cents("amount")).alias("amount_cents"),
        F.min("txn_timestamp").alias("first_ts"),
        F.max("txn_timestamp").alias("last_ts"),
    )
    per_user = per_pair.groupBy("user_id").agg(
        F.sum("n_edges").alias("n_edges"),
        F.count(F.lit(1)).alias("n_products"),
        F.sum("amount_cents").alias("amount_cents"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )
    return src.users.select("user_id").join(per_user, "user_id", "left").select(
        "user_id",
        F.coalesce("n_edges", F.lit(0)).cast("long").alias("n_edges"),
        F.coalesce("n_products", F.lit(0)).cast("long").alias("n_products"),
        F.coalesce("amount_cents", F.lit(0)).cast("long").alias("amount_cents"),
        "first_ts",
        "last_ts",
    )


USER_SPEND_SUMMARY_SQL = EDGES_SQL + """
SELECT u.user_id, count(l.user_id) AS n_edges, count(DISTINCT l.product_id) AS n_products,
       coalesce(sum(CAST(round(l.amount * 100) AS BIGINT)), 0)::BIGINT AS amount_cents,
       min(l.txn_timestamp) AS first_ts, max(l.txn_timestamp) AS last_ts
FROM users u LEFT JOIN loaded l ON l.user_id = u.user_id
GROUP BY u.user_id
"""


def top_products_by_buyers(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    """The ``n`` products with most distinct buyers; ties: more edges, then smaller id."""
    per_pair = loaded_pairs(Sources.read(spark, base), F.count(F.lit(1)).alias("k"))
    per_product = per_pair.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_buyers"), F.sum("k").alias("n_edges"))
    order = [F.col("n_buyers").desc(), F.col("n_edges").desc(), F.col("product_id").asc()]
    top = per_product.orderBy(*order).limit(n)
    return _ranked(top, order).select("rank", "product_id", "n_buyers", "n_edges")


TOP_PRODUCTS_BY_BUYERS_SQL = EDGES_SQL + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY count(DISTINCT user_id) DESC, count(*) DESC, product_id) AS INTEGER) AS rank,
         product_id, count(DISTINCT user_id) AS n_buyers, count(*) AS n_edges
  FROM loaded GROUP BY product_id) t
WHERE rank <= 20
"""


def daily_purchase_volume(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day with edges: edges, distinct buyers and spend in cents."""
    use_utc(spark)
    edges = loaded_edges(Sources.read(spark, base)).where(F.col("txn_timestamp").isNotNull())
    return edges.groupBy(F.to_date("txn_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("n_edges"),
        F.countDistinct("user_id").alias("n_users"),
        F.coalesce(F.sum(cents("amount")), F.lit(0)).cast("long").alias("amount_cents"),
    )


DAILY_PURCHASE_VOLUME_SQL = EDGES_SQL + """
SELECT CAST(timezone('UTC', txn_timestamp) AS DATE) AS day, count(*) AS n_edges,
       count(DISTINCT user_id) AS n_users,
       coalesce(sum(CAST(round(amount * 100) AS BIGINT)), 0)::BIGINT AS amount_cents
FROM loaded WHERE txn_timestamp IS NOT NULL GROUP BY 1
"""


def hot_source_report(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The ``n`` users holding most edges of the edge table, and their share of all edges."""
    edges = edge_table(read_table(spark, base, "purchases"))
    total = edges.select(F.count(F.lit(1)).cast("double")).scalar()
    per_user = edges.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_edges"))
    order = [F.col("n_edges").desc(), F.col("user_id").asc()]
    top = per_user.orderBy(*order).limit(n)
    return _ranked(top, order).select(
        "rank", "user_id", "n_edges", (F.col("n_edges") / total).alias("share")
    )


HOT_SOURCE_REPORT_SQL = EDGES_SQL + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, user_id) AS INTEGER) AS rank, user_id,
         count(*) AS n_edges, count(*) / (SELECT count(*) FROM edge_table)::DOUBLE AS share
  FROM edge_table GROUP BY user_id) t
WHERE rank <= 10
"""


def repeat_buyers_per_product(spark: SparkSession, base: str) -> DataFrame:
    """Per product with edges: buyers, buyers with two or more edges, and their rate."""
    per_pair = loaded_pairs(Sources.read(spark, base), F.count(F.lit(1)).alias("k"))
    return per_pair.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_buyers"),
        F.count_if(F.col("k") >= 2).alias("repeat_buyers"),
    ).withColumn("repeat_rate", F.col("repeat_buyers") / F.col("n_buyers"))


REPEAT_BUYERS_PER_PRODUCT_SQL = EDGES_SQL + """
SELECT product_id, count(*) AS n_buyers, count(*) FILTER (WHERE k >= 2) AS repeat_buyers,
       (count(*) FILTER (WHERE k >= 2))::DOUBLE / count(*) AS repeat_rate
FROM (SELECT product_id, user_id, count(*) AS k FROM loaded GROUP BY 1, 2) t
GROUP BY product_id
"""


def price_amount_gap(spark: SparkSession, base: str) -> DataFrame:
    """Paid against listed price per raw category, refunds and unknowns left out."""
    t = transaction_triplets(spark, base).where(
        F.col("amount").isNotNull() & F.col("price").isNotNull() & (F.col("amount") >= 0)
    )
    return t.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_edges"),
        F.sum(cents("amount")).cast("long").alias("paid_cents"),
        F.sum(cents("price")).cast("long").alias("list_cents"),
        F.count_if(F.col("amount") > F.col("price")).alias("n_above_list"),
    )


PRICE_AMOUNT_GAP_SQL = EDGES_SQL + """
SELECT p.category, count(*) AS n_edges,
       sum(CAST(round(e.amount * 100) AS BIGINT))::BIGINT AS paid_cents,
       sum(CAST(round(p.price * 100) AS BIGINT))::BIGINT AS list_cents,
       count(*) FILTER (WHERE e.amount > p.price) AS n_above_list
FROM edge_table e JOIN users u ON u.user_id = e.user_id JOIN products p ON p.product_id = e.product_id
WHERE e.amount IS NOT NULL AND p.price IS NOT NULL AND e.amount >= 0
GROUP BY p.category
"""


def email_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Email addresses, trimmed and lower-cased, held by two or more users."""
    users = read_table(spark, base, "users").select("user_id", fold_text("email").alias("email"))
    return (
        users.where(F.col("email").isNotNull() & (F.col("email") != ""))
        .groupBy("email")
        .agg(F.countDistinct("user_id").alias("n_users"), F.array_sort(F.collect_set("user_id")).alias("user_ids"))
        .where(F.col("n_users") >= 2)
    )


EMAIL_CONFLICTS_SQL = """
SELECT lower(trim(email)) AS email, count(DISTINCT user_id) AS n_users, list_sort(list(DISTINCT user_id)) AS user_ids
FROM users WHERE email IS NOT NULL AND lower(trim(email)) <> ''
GROUP BY 1 HAVING count(DISTINCT user_id) >= 2
"""


def category_spelling_variants(spark: SparkSession, base: str) -> DataFrame:
    """Raw category spellings that fold (trim, lower-case) to a shared category."""
    products = read_table(spark, base, "products").where(F.col("category").isNotNull())
    raw = products.groupBy(F.col("category").alias("raw_category")).agg(F.count(F.lit(1)).alias("n_products"))
    raw = raw.withColumn("folded", fold_text("raw_category"))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("folded"))
    return raw.withColumn("_n", spellings).where(F.col("_n") >= 2).select("raw_category", "folded", "n_products")


CATEGORY_SPELLING_VARIANTS_SQL = """
SELECT raw_category, folded, n_products FROM (
  SELECT category AS raw_category, lower(trim(category)) AS folded, count(*) AS n_products,
         count(*) OVER (PARTITION BY lower(trim(category))) AS spellings
  FROM products WHERE category IS NOT NULL GROUP BY category) t
WHERE spellings >= 2
"""


def monthly_cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    """Users by month of first purchase, and how many buy in each later month."""
    use_utc(spark)
    edges = loaded_edges(Sources.read(spark, base)).where(F.col("txn_timestamp").isNotNull())
    active = edges.select("user_id", F.trunc(F.to_date("txn_timestamp"), "month").alias("month")).distinct()
    cohort = F.min("month").over(Window.partitionBy("user_id"))
    offsets = active.withColumn("cohort_month", cohort).withColumn(
        "month_offset", F.months_between("month", "cohort_month").cast("int")
    )
    counts = offsets.groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active_users"))
    # Every user is active in their own cohort month, so offset 0 holds the cohort size.
    size = F.max(F.when(F.col("month_offset") == 0, F.col("active_users"))).over(
        Window.partitionBy("cohort_month")
    )
    return counts.withColumn("cohort_size", size.cast("long")).select(
        "cohort_month", "month_offset", "active_users", "cohort_size"
    )


MONTHLY_COHORT_RETENTION_SQL = EDGES_SQL + """
, act AS (SELECT DISTINCT user_id, date_trunc('month', CAST(timezone('UTC', txn_timestamp) AS DATE)) AS month
          FROM loaded WHERE txn_timestamp IS NOT NULL),
coh AS (SELECT user_id, min(month) AS cohort_month FROM act GROUP BY user_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM coh GROUP BY 1)
SELECT CAST(c.cohort_month AS DATE) AS cohort_month,
       CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS month_offset,
       count(*) AS active_users, any_value(s.cohort_size) AS cohort_size
FROM act a JOIN coh c USING (user_id) JOIN sizes s ON s.cohort_month = c.cohort_month
GROUP BY 1, 2
"""


def approx_buyers_per_category(spark: SparkSession, base: str) -> DataFrame:
    """Per raw category: exact edges and a HyperLogLog++ estimate of distinct buyers.

    The relative standard deviation is set to 1%, so the estimate lies within
    5% of the true count with overwhelming probability; the sketches merge
    map-side, so no buyer list is ever gathered.
    """
    edges = loaded_edges_with_category(Sources.read(spark, base))
    return edges.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_edges"),
        F.greatest(F.approx_count_distinct("user_id", rsd=0.01), F.lit(1)).cast("long").alias("approx_users"),
    )


def approx_amount_percentiles(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Per raw category: amount count and approximate 50th, 90th and 99th percentiles.

    Greenwald-Khanna summaries with rank error n/``accuracy`` are merged
    map-side; each answer is an amount from the group.
    """
    edges = loaded_edges_with_category(Sources.read(spark, base)).where(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return edges.groupBy("category").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "category", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def heavy_hitter_products(spark: SparkSession, base: str, support: float = 0.01) -> DataFrame:
    """Products holding at least ``support`` of all edges, with their edge counts.

    Counts are exact: a per-product count combines map-side into one row per
    product and map task, which is as cheap as a sketch and has no error.
    """
    edges = edge_table(read_table(spark, base, "purchases")).where(F.col("product_id").isNotNull())
    total = edges.select(F.count(F.lit(1))).scalar()
    counts = edges.groupBy("product_id").agg(F.count(F.lit(1)).alias("est_edges"))
    return counts.where(F.col("est_edges") >= total * F.lit(support))


HEAVY_HITTER_PRODUCTS_SQL = EDGES_SQL + """
SELECT product_id, count(*) AS est_edges FROM edge_table GROUP BY product_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM edge_table)
"""


def sample_edges_by_category(spark: SparkSession, base: str, fraction: float = 0.01,
                             seed: int = 42) -> DataFrame:
    """Each triplet kept independently with probability ``fraction``.

    The coin is a hash of the seed and the edge identity, so the sample is
    the same for the same seed however the data is partitioned, and each
    category is sampled at the same rate.
    """
    t = transaction_triplets(spark, base)
    h = F.xxhash64(F.lit(seed), "user_id", "product_id", "txn_id")
    u = (h.bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)).cast("double")) / F.lit(float(2**63))
    return t.where(u < F.lit(fraction)).select("user_id", "product_id", "txn_id", "category", "amount")


def co_purchase_pairs(spark: SparkSession, base: str, heavy_degree: int = 1000) -> DataFrame:
    """Product pairs (a < b as text) with at least two distinct shared buyers.

    Buyers with more than ``heavy_degree`` products are counted through
    per-product buyer sets instead of listing their product pairs, so the hot
    user adds to every pair it shares without one task enumerating them.
    """
    links = loaded_edges(Sources.read(spark, base)).select("product_id", "user_id")
    pairs = shared_baskets(links, "product_id", "user_id", min_shared=2, heavy_degree=heavy_degree)
    return pairs.select(F.col("a").alias("product_a"), F.col("b").alias("product_b"),
                        F.col("shared").alias("shared_buyers"))


CO_PURCHASE_PAIRS_SQL = EDGES_SQL + """
, links AS (SELECT DISTINCT product_id, user_id FROM loaded)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS shared_buyers
FROM links a JOIN links b ON a.user_id = b.user_id AND a.product_id < b.product_id
GROUP BY 1, 2 HAVING count(*) >= 2
"""


def user_product_similarity(spark: SparkSession, base: str, k: int = 5, heavy_degree: int = 1000) -> DataFrame:
    """Each product's ``k`` most similar products by Jaccard similarity of buyers."""
    links = loaded_edges(Sources.read(spark, base)).select("product_id", "user_id")
    top = top_jaccard(links, "product_id", "user_id", k=k, heavy_degree=heavy_degree)
    return top.select(F.col("item").alias("product_id"), "rank", F.col("similar").alias("similar_id"), "jaccard")


USER_PRODUCT_SIMILARITY_SQL = EDGES_SQL + """
, links AS (SELECT DISTINCT product_id, user_id FROM loaded),
sizes AS (SELECT product_id, count(*) AS n FROM links GROUP BY 1),
inter AS (
  SELECT a.product_id AS p, b.product_id AS q, count(*) AS i
  FROM links a JOIN links b ON a.user_id = b.user_id AND a.product_id <> b.product_id GROUP BY 1, 2),
scored AS (
  SELECT p, q, i / (sp.n + sq.n - i)::DOUBLE AS jaccard
  FROM inter JOIN sizes sp ON sp.product_id = p JOIN sizes sq ON sq.product_id = q)
SELECT p AS product_id, CAST(rank AS INTEGER) AS rank, q AS similar_id, jaccard FROM (
  SELECT *, row_number() OVER (PARTITION BY p ORDER BY jaccard DESC, q) AS rank FROM scored) t
WHERE rank <= 5
"""


def out_degree_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Users per out-degree over the loaded graph, users without edges at 0.

    A long tail here (one user far to the right) is the skew that decides how
    joins and aggregations on the source id must be partitioned.
    """
    src = Sources.read(spark, base)
    degrees = G.out_degree(src.users, loaded_edges(src), "User", "Transaction", "user_id")
    return degrees.groupBy("out_degree").agg(F.count(F.lit(1)).alias("users"))


OUT_DEGREE_HISTOGRAM_SQL = EDGES_SQL + """
SELECT out_degree, count(*) AS users FROM (
  SELECT u.user_id, count(l.user_id) AS out_degree FROM users u LEFT JOIN loaded l ON l.user_id = u.user_id
  GROUP BY u.user_id) t
GROUP BY out_degree
"""
