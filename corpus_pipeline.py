"""Prepares a document table for training in five stages.

Each stage is a function of (spark, docs, folder). It works on all rows the
stage before kept, and its result is written as Parquet before the next reads
it. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tablegraph.llm import decontaminate, languages, mixing, simhash, tokens
from tablegraph.llm.common import stored
from tablegraph.llm.jobs import TOKENIZER
from tablegraph.session import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without letters or far from every learnt language.

    Null and blank texts go; repeated rows stay. Where no document has a label,
    nothing is known, and all rows go.
    """
    model = languages.fit_languages(docs)
    return languages.identify_languages(docs, model, into="_language").where("_language.accepted").select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document, that with the smallest id, of each near-duplicate group.

    Of repeated rows one stays. Texts without words, null ones among them, are
    copies of one another.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("text"))  # tells apart different texts under one id
    groups = simhash.simhash_groups(docs.select(key.alias("doc_id"), "text"), shingle=3, max_distance=2)
    first = groups.select(F.col("component_id").alias("_key")).distinct()
    return docs.withColumn("_key", key).join(first, "_key", "left_semi").dropDuplicates(["_key"]).select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold ten consecutive words of a benchmark item; null texts hold none."""
    return decontaminate.remove_contaminated(docs, read_table(spark, folder, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats documents of small sources, at most twice, and loses none.

    The rows come in training order. A null source is a source of its own, and
    documents without words appear once.
    """
    rows = docs.select("doc_id", "source", "text", F.struct(*docs.columns).alias("document"))
    mixed = mixing.mix_sources(rows, payload=["document"])
    return mixed.repartitionByRange("mix_place").sortWithinPartitions("mix_place").select("document.*")


def write_token_files(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Writes the token files in the order of the rows, and lists the documents in them.

    A null text is empty. Rows that were read from files keep the order of the
    files' names and of the rows in each.
    """
    try:
        placed = docs.select("doc_id", "text", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    except AnalysisException as error:
        if error.getCondition() != "UNRESOLVED_COLUMN.WITH_SUGGESTION":
            raise
        placed = docs.select("doc_id", "text", F.lit("").alias("file"), F.monotonically_increasing_id().alias("row"))
    return tokens.tokenize_documents(placed, TOKENIZER, cached_words=60_000, order=["file", "row"])


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("benchmark", drop_benchmark_passages),
    ("mixing", mix_to_weights),
    ("tokens", write_token_files),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table under ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
