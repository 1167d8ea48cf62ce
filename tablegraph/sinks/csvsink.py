"""Headed CSV folders that read back to the same rows.

Spark's CSV defaults differ from RFC 4180 in ways that lose data: the
writer trims padding and escapes quotes with a backslash. These options keep
padding, double inner quotes, quote fields that hold a comma, quote or
newline, and write timestamps as UTC ISO-8601 with six fraction digits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablegraph.session import use_utc

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}

READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, files: int | None = None, separator: str = ",") -> int:
    """Overwrite ``path`` with headed CSV and return the rows written.

    The row count is observed during the write itself, so the data is read
    once. ``files`` coalesces the output to that many part files; leave it
    unset for large tables, since it caps the write's parallelism.
    """
    use_utc(df.sparkSession)
    obs = Observation()
    out = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if files:
        out = out.coalesce(files)
    out.write.mode("overwrite").options(**{**WRITE_OPTIONS, "sep": separator}).csv(path)
    return int(obs.get["rows"])


def read_csv_by_name(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV, binding columns by header name, and cast to ``schema``."""
    use_utc(spark)
    raw = spark.read.options(**READ_OPTIONS).csv(path)
    return raw.select(*[F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in schema.fields])
