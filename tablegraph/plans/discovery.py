"""Finds which columns of unmapped tables refer to which key columns.

That tells what becomes a vertex type, an edge type and an endpoint before any
mapping is declared. Every text column is read once and reduced to its distinct
values, which then meet in one join.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablegraph.session import read_table, stored

COMMERCE_TABLES = ("users", "products", "purchases", "member_purchases", "user_feed", "product_feed", "purchase_feed",
                   "user_updates", "product_updates", "purchase_updates")


def column_values(name: str, table: DataFrame) -> DataFrame:
    """(table_name, column_name, value, n) for the text columns of a table, null and '' included."""
    columns = [f.name for f in table.schema if f.dataType == T.StringType()]
    pairs = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("value")) for c in columns))
    return table.select(F.explode(pairs).alias("c")).groupBy("c.column_name", "c.value").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(name).alias("table_name"), "column_name", "value", "n")


def table_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per column and key column that share a value, with how much of the column matches.

    A key column has rows, and no null, '' or repeated value among them. Values
    compare exactly. Tables without text columns take no part.
    """
    texts = {n: t for n, t in tables.items() if any(f.dataType == T.StringType() for f in t.schema)}
    values = stored(reduce(DataFrame.unionByName, (column_values(n, t) for n, t in texts.items())), "column-values")
    filled = F.coalesce(F.col("value") != "", F.lit(False))
    columns = values.groupBy("table_name", "column_name").agg(
        F.coalesce(F.sum(F.when(filled, F.col("n"))), F.lit(0)).alias("filled_rows"), F.count_if(filled).alias("distinct_values"),
        (F.bool_and(filled) & (F.max("n") == 1)).alias("is_key"))
    keys = columns.where("is_key").select(F.col("table_name").alias("key_table"), F.col("column_name").alias("key_column"))
    key_values = values.withColumnsRenamed({"table_name": "key_table", "column_name": "key_column"}).join(
        keys, ["key_table", "key_column"]).select("key_table", "key_column", "value")
    itself = (F.col("table_name") == F.col("key_table")) & (F.col("column_name") == F.col("key_column"))
    matched = values.where(filled).join(key_values, "value").where(~itself).groupBy(
        "table_name", "column_name", "key_table", "key_column").agg(
        F.sum("n").alias("matched_rows"), F.count(F.lit(1)).alias("matched_values"))
    return matched.join(columns, ["table_name", "column_name"]).select(
        "table_name", "column_name", "key_table", "key_column", "filled_rows", "matched_rows", "distinct_values", "matched_values")


def discover_table_references(spark: SparkSession, base: str) -> DataFrame:
    """References among all tables of the commerce graph and its feeds."""
    return table_references({name: read_table(spark, base, name) for name in COMMERCE_TABLES})
