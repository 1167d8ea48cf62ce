"""CSV files held as one table row per physical line.

Records are rebuilt with Spark expressions: a line continues the previous
record when the quotes seen so far in the file are unbalanced (a quoted field
holds a newline). The lines are hash-partitioned once by file; the running
quote count, the grouping of lines into records and the header lookup all
reuse that partitioning, so the rebuild costs a single shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablegraph.functions.csvtext import quote_count, split_record


def records(lines: DataFrame) -> DataFrame:
    """(file_name, record_idx, fields): record 1 is the header; fields is ARRAY<STRING>."""
    by_file = lines.select("file_name", "line_no", "line").repartition("file_name")
    w = Window.partitionBy("file_name").orderBy("line_no")
    before = F.sum(quote_count(F.col("line"))).over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(before, F.lit(0)) % 2 == 0
    marked = by_file.withColumn("_start", starts.cast("int"))
    marked = marked.withColumn("record_idx", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    grouped = marked.groupBy("file_name", "record_idx").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("_parts")
    )
    text = F.array_join(F.transform("_parts", lambda p: p["line"]), "\n")
    return grouped.select("file_name", F.col("record_idx").cast("int").alias("record_idx"),
                          split_record(text).alias("fields"))


def _field(fields, index) -> F.Column:
    """The field at 0-based ``index`` (a Column), or '' when the record is shorter."""
    return F.coalesce(F.try_element_at(fields, index + F.lit(1)), F.lit(""))


def bind_by_name(recs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Data records with fields bound by the file's header names.

    Extra columns are ignored; a wanted column missing from the header or
    the record gives ''. Output: file_name, record_no (1-based among data
    records), then ``columns``.
    """
    # The records are already partitioned by file, so the header travels by a
    # window over the file's partition rather than by a join.
    first = F.first(F.when(F.col("record_idx") == 1, F.col("fields")), ignorenulls=True)
    with_header = recs.withColumn("_header", first.over(Window.partitionBy("file_name")))
    data = with_header.where(F.col("record_idx") > 1)
    out = [F.col("file_name"), (F.col("record_idx") - 1).cast("int").alias("record_no")]
    for c in columns:
        pos = F.array_position(F.col("_header"), F.lit(c))  # 1-based, 0 if absent
        out.append(F.when(pos > 0, _field(F.col("fields"), (pos - 1).cast("int"))).otherwise(F.lit("")).alias(c))
    return data.select(*out)


def bind_by_position(recs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Data records with field i bound to ``columns[i]``, whatever the header says."""
    data = recs.where(F.col("record_idx") > 1)
    out = [F.col("file_name"), (F.col("record_idx") - 1).cast("int").alias("record_no")]
    out += [_field(F.col("fields"), F.lit(i)).alias(c) for i, c in enumerate(columns)]
    return data.select(*out)


def entity_files(lines: DataFrame, prefix: str) -> DataFrame:
    """Lines of the files whose path starts with ``prefix`` (pushed to the scan)."""
    return lines.where(F.col("file_name").startswith(prefix))
