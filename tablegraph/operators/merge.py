"""Keyed, idempotent upserts and state comparison.

An upsert replaces a known row whole and inserts a new one; rows the batch
does not name stay as they are. It is an anti join plus a union, so applying
the same batch twice gives the same state. Outcome counts and multiset
differences are single-pass aggregations over a full outer join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OUTCOMES = ("inserted", "updated", "unchanged", "untouched")


def upsert(current: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Current rows whose key the batch does not hold, plus every batch row.

    The batch must already be unique on ``key``. Key columns compare exactly,
    and a batch row replaces the stored one whole, nulls included.
    """
    cols = current.columns
    kept = current.join(batch.select(*key), list(key), "left_anti")
    return kept.unionByName(batch.select(*cols))


def _rows_equal(left: DataFrame, right: DataFrame, columns: Sequence[str]):
    cond = F.lit(True)
    for c in columns:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


def upsert_outcomes(current: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Counts of inserted, updated, unchanged and untouched rows for an upsert.

    Null equals only null when attributes are compared. All four outcomes
    appear, with 0 where none applies.
    """
    attrs = [c for c in current.columns if c not in key]
    cur = current.select(*key, *[F.col(c).alias(f"_cur_{c}") for c in attrs]).withColumn("_in_cur", F.lit(True))
    new = batch.select(*key, *[F.col(c).alias(f"_new_{c}") for c in attrs]).withColumn("_in_new", F.lit(True))
    joined = cur.join(new, list(key), "full_outer")
    same = F.lit(True)
    for c in attrs:
        same = same & F.col(f"_cur_{c}").eqNullSafe(F.col(f"_new_{c}"))
    outcome = (
        F.when(F.col("_in_cur").isNull(), "inserted")
        .when(F.col("_in_new").isNull(), "untouched")
        .when(same, "unchanged")
        .otherwise("updated")
    )
    counts = joined.select(outcome.alias("outcome")).groupBy("outcome").agg(F.count(F.lit(1)).alias("rows"))
    spark = current.sparkSession
    all_outcomes = spark.createDataFrame([(o,) for o in OUTCOMES], "outcome string")
    return all_outcomes.join(counts, "outcome", "left").select(
        "outcome", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")
    )


def multiset_diff_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: ``added`` (rows in after, not before) and ``removed``, as multisets.

    Rows are compared over all columns, null equal to null. Each side is
    first reduced to (row, multiplicity), which Spark combines map-side, so
    heavy duplication costs no more than one row per distinct value.
    """
    cols = before.columns
    b = before.groupBy(*cols).agg(F.count(F.lit(1)).alias("_nb"))
    a = after.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("_na"))
    cond = _rows_equal(b, a, cols)
    joined = b.join(a, cond, "full_outer")
    nb = F.coalesce(b["_nb"], F.lit(0))
    na = F.coalesce(a["_na"], F.lit(0))
    return joined.agg(
        F.coalesce(F.sum(F.greatest(na - nb, F.lit(0))), F.lit(0)).cast("long").alias("added"),
        F.coalesce(F.sum(F.greatest(nb - na, F.lit(0))), F.lit(0)).cast("long").alias("removed"),
    )
