"""Finds benchmark passages in documents by shared word windows.

Every run of ten benchmark words is a window. Its 64-bit hash joins a set that
all tasks hold; each run of ten document words is looked up there, and the few
hits are verified against the window's words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegraph.llm.common import UPPER, ascii_lower, stored

NOT_WORD = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"
MAX_SET = 200_000


def _words(text: Column) -> Column:
    """Runs of letters, digits and characters outside ASCII, A-Z lower-cased."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), NOT_WORD), "")


def _with_words(df: DataFrame, text_col: str) -> DataFrame:
    return df.withColumn("words", _words(F.col(text_col)))


def _windows(size: str, test: str = "") -> str:
    """SQL for (start, size) of the runs of ``size`` words that pass ``test``."""
    starts = f"sequence(0, size(words) - {size})"
    kept = f"filter({starts}, i -> {test})" if test else starts
    return f"CASE WHEN size(words) >= {size} THEN transform({kept}, i -> struct(i, {size} AS size)) ELSE array() END"


def benchmark_windows(benchmark: DataFrame, window: int = 10, id_col: str = "item_id",
                      text_col: str = "text") -> DataFrame:
    """(item_id, size, gram, code): the different windows of each item.

    An item shorter than ``window`` words is one window, one without words none.
    """
    items = _with_words(benchmark.select(F.col(id_col).alias("item_id"), F.col(text_col).alias("text")), "text")
    items = items.where("size(words) > 0").withColumn("size", F.least(F.size("words"), F.lit(window)))
    starts = items.select("item_id", "size", "words", F.explode(F.expr("sequence(0, size(words) - size)")).alias("i"))
    return starts.select("item_id", "size", F.expr("array_join(slice(words, i + 1, size), ' ')").alias("gram"),
                         F.expr("xxhash64(slice(words, i + 1, size))").alias("code")).distinct()


def _hit_spans(grams: DataFrame, in_set: bool, verified: bool = False) -> str:
    """SQL for the (start, size) of document windows that may be in ``grams``.

    With ``in_set`` their hashes are looked up in a set that is part of the
    query, and with ``verified`` the words of those found as well.
    """
    found = []
    for k in sorted(r[0] for r in grams.select("size").distinct().collect()):  # one to ten sizes
        test = ""
        if in_set:
            rows = grams.where(F.col("size") == k).select("code", "gram").distinct().collect()
            codes = ", ".join({f"CAST('{r.code}' AS bigint)" for r in rows})
            run = ", ".join(f"words[i + {j}]" for j in range(k))
            test = f"xxhash64({run}) IN ({codes})"
            if verified:  # the words hold no quotes or backslashes
                test += f" AND array_join(slice(words, i + 1, {k}), ' ') IN ({', '.join({chr(39) + r.gram + chr(39) for r in rows})})"
        found.append(_windows(str(k), test))
    return f"concat({', '.join(found)})" if found else "CAST(array() AS array<struct<i: int, size: int>>)"


def find_benchmark_words(docs: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "doc_id",
                         text_col: str = "text", max_set: int = MAX_SET) -> DataFrame:
    """(doc_id, n_words, n_hit, items): one row per document.

    ``n_hit`` counts the document's words inside any occurrence of a benchmark
    window, ``items`` holds the ids of the items with such windows. A null text
    has no words. Repeated rows each keep a row; other columns are ignored. An
    empty benchmark hits nothing. Item ids that are null count for hits but are
    not listed.

    The hash set is part of the query and holds at most ``max_set`` windows. A
    larger benchmark has no such set: then all document windows go to the join
    that verifies hits, which Spark can shuffle.
    """
    grams = stored(benchmark_windows(benchmark, window), "benchmark-windows")
    spans = _hit_spans(grams, grams.select("code").distinct().count() <= max_set)
    rows = _with_words(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"),
                                   F.col(text_col).alias("text")), "text")
    rows = rows.select("row", "doc_id", F.size("words").cast("long").alias("n_words"), F.expr(
        f"transform({spans}, s -> struct(s.i, s.size, array_join(slice(words, s.i + 1, s.size), ' ') AS gram))"
    ).alias("spans"))
    hits = rows.select("row", "doc_id", "n_words", F.explode_outer("spans").alias("span"))
    named = grams.select(F.col("gram").alias("of"), "item_id", F.lit(True).alias("real"))
    verified = hits.join(named, F.col("span.gram") == F.col("of"), "left")
    per_doc = verified.groupBy("row", "doc_id", "n_words").agg(
        F.collect_set(F.when(F.col("real"), F.struct("span.i", "span.size"))).alias("spans"),
        F.collect_set("item_id").alias("items"))
    covered = F.array_distinct(F.flatten(F.transform(
        "spans", lambda s: F.sequence(s["i"], s["i"] + s["size"] - 1))))
    return per_doc.select("doc_id", "n_words", F.size(covered).cast("long").alias("n_hit"), "items")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10, text_col: str = "text",
                        max_set: int = 50_000) -> DataFrame:
    """The rows of ``docs`` without those that hold a benchmark window.

    All columns stay as they are, and null texts are kept. Up to ``max_set``
    windows are part of the query with their words, so each row is judged where
    it lies. With a larger benchmark, rows are matched to the texts found
    contaminated by a digest, so repeated or missing ids do no harm.
    """
    grams = stored(benchmark_windows(benchmark, window), "benchmark-windows")
    if grams.select("gram").distinct().count() <= max_set:
        # As a lambda's variable the words are made once; a plain column would be put into the lambda inside.
        name = "`" + text_col.replace("`", "``") + "`"
        words = (f"array_remove(split(translate(coalesce({name}, ''), '{UPPER}', '{UPPER.lower()}'), "
                 f"r'{NOT_WORD}'), '')")
        spans = _hit_spans(grams, True, verified=True)
        return docs.where(f"size(transform(array({words}), words -> {spans})[0]) = 0")
    digest = F.sha2(F.col(text_col), 256)
    texts = docs.select(digest.alias("text_digest"), F.col(text_col).alias("text"))
    hit = find_benchmark_words(texts, benchmark, window, id_col="text_digest").where("n_hit > 0")
    hit = stored(hit.select(F.col("doc_id").alias("text_digest")).distinct(), "contaminated")
    return docs.join(hit, digest == hit["text_digest"], "left_anti")
