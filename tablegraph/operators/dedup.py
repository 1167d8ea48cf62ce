"""Keep one row per key, chosen by an explicit order.

"Last row wins" needs an order that breaks every tie; a DataFrame has none
of its own, so the caller states it. ``row_number() = 1`` over a window lets
Spark insert a partial top-1 (WindowGroupLimit) before the shuffle, so only
one candidate per key and map task crosses the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key group under ``order``, whole."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The last row of each key group in ascending ``order`` (nulls first), whole."""
    return first_per_key(df, keys, [F.col(c).desc_nulls_last() for c in order])


def latest_edge_per_identity(edges: DataFrame, key: Sequence[str], ts: str, amount: str) -> DataFrame:
    """Collapse rows repeating an edge identity: the latest ``ts``, then the
    larger ``amount``, nulls last in both. Exact copies become one row."""
    return first_per_key(edges, key, [F.col(ts).desc_nulls_last(), F.col(amount).desc_nulls_last()])
