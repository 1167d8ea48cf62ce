"""Users that share an e-mail address become one vertex."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegraph.functions.coerce import fold_text
from tablegraph.operators.endpoints import require_endpoints
from tablegraph.plans.commerce import TRANSACTION, USER, Sources, edge_table
from tablegraph.plans.graph_jobs import EDGES_SQL
from tablegraph.plans.store import GraphStore
from tablegraph.session import work_dir


def merge_users_by_email(spark: SparkSession, base: str) -> DataFrame:
    """Purchases moved to the user with the smallest id of those that share their address.

    The surviving users are written as ``User``, the edges as ``Transaction``,
    and ``User_merged`` tells which user_id went into which survivor.
    """
    src, store = Sources.read(spark, base), GraphStore(spark, work_dir(spark, "merged-users"))
    folded = src.users.select("user_id", fold_text("email").alias("email")).where("email <> ''")
    # Written before the join, so that an address held by very many users can be split over tasks.
    folded.groupBy("email").agg(F.min("user_id").alias("survivor"), F.count(F.lit(1)).alias("n")).where("n > 1").select(
        "email", "survivor").write.parquet(store.path("User_shared_email"))
    shared = store.read("User_shared_email")
    folded.join(shared, "email").where("user_id <> survivor").select("user_id", "survivor").write.parquet(
        store.path("User_merged"))
    merged = store.read("User_merged")
    store.write(USER, src.users.join(merged, "user_id", "left_anti"), check=False)
    # Moved rows collapse once, after the move: the latest of all is also the latest of each part.
    rows = require_endpoints(src.purchases, src.users, src.products, "user_id", "product_id")
    moved = rows.join(merged, "user_id", "left").withColumn("user_id", F.coalesce("survivor", "user_id"))
    return store.write(TRANSACTION, edge_table(moved), check=False)


MERGE_USERS_BY_EMAIL_SQL = EDGES_SQL + """
, survivors AS (
  SELECT user_id, CASE WHEN trim(email) <> '' THEN min(user_id) OVER (PARTITION BY lower(trim(email))) ELSE user_id END AS survivor
  FROM users)
SELECT survivor AS user_id, product_id, txn_id, amount, txn_timestamp
FROM edge_table JOIN survivors USING (user_id) SEMI JOIN products USING (product_id)
QUALIFY row_number() OVER (PARTITION BY survivor, product_id, txn_id
                           ORDER BY txn_timestamp DESC NULLS LAST, amount DESC NULLS LAST) = 1
"""
