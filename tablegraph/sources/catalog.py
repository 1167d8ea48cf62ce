"""Catalog tables: registration, inventory, scans and pinned snapshots.

Tables are read by name through the session catalog, so the same job reads
a Parquet folder here and an Iceberg or Delta table on a cluster whose
catalog is configured for it. A snapshot is pinned as the list of files a
read consists of; files are immutable once committed, so reading exactly
that list later returns the same rows however the table has grown since.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def register_tables(spark: SparkSession, base: str, names: Iterable[str], namespace: str,
                    location: str | None = None) -> None:
    """Register ``<base>/<name>.parquet`` as tables ``namespace.<name>``."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}{loc}")
    for name in names:
        path = f"{base.rstrip('/')}/{name}.parquet"
        if spark.catalog.tableExists(f"{namespace}.{name}"):
            spark.sql(f"ALTER TABLE {namespace}.{name} SET LOCATION '{path}'")
            spark.catalog.refreshTable(f"{namespace}.{name}")
        else:
            spark.sql(f"CREATE TABLE {namespace}.{name} USING parquet OPTIONS (path '{path}')")


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """Every row and column of a catalog table, unchanged."""
    return spark.table(name)


def inventory(spark: SparkSession, namespace: str, catalog: str | None = None) -> DataFrame:
    """(catalog, namespace, table_name) of the tables in one namespace, views excluded."""
    cat = catalog or spark.catalog.currentCatalog()
    tables = spark.sql(f"SHOW TABLES IN {cat}.{namespace}")
    return tables.where(~F.col("isTemporary")).select(
        F.lit(cat).alias("catalog"), F.col("namespace").alias("namespace"), F.col("tableName").alias("table_name")
    )


def catalogs(spark: SparkSession) -> DataFrame:
    """The catalogs visible to the session."""
    return spark.sql("SHOW CATALOGS")


def pin_snapshot(df: DataFrame) -> list[str]:
    """The files that make up a read now: its pinned snapshot."""
    return sorted(df.inputFiles())


def read_snapshot(spark: SparkSession, files: list[str], fmt: str = "parquet") -> DataFrame:
    """Read exactly the pinned files, ignoring any added since."""
    return spark.read.format(fmt).load(files)
