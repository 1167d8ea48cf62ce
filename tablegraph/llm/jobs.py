"""Corpus jobs: each applies one operator to whole tables under ``folder``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegraph.llm import (decontaminate, languages, licences, mixing, phrases, private, quality, repeats, search, simhash,
                            tokens, warc, whitening)
from tablegraph.session import read_table

TOKENIZER = "word_bpe_49k.json"


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics of every document, and whether it is fit for training."""
    return quality.judge_quality(read_table(spark, folder, "documents"))


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices in every document; ``licence`` is the best match."""
    found = licences.scan_licences(read_table(spark, folder, "documents").select("doc_id", "text"))
    best = F.array_max(F.transform("licences", lambda p: F.struct(p["dice"], p["licence"])))
    return found.select("doc_id", best["licence"].alias("licence"), best["dice"].alias("dice"), "licences")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that repeat."""
    return repeats.remove_repeats(read_table(spark, folder, "documents"), length=200)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose 3-word SimHash differs in at most two bits."""
    return simhash.simhash_groups(read_table(spark, folder, "documents"), shingle=3, max_distance=2)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents laid out for training, small sources seen up to twice as often."""
    return mixing.mix_sources(read_table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts, offsets and checksums of all documents, read from the token files."""
    return tokens.tokenize_documents(read_table(spark, folder, "documents"), TOKENIZER)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from the training fold alone."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = languages.fit_languages(docs.where(languages.in_training_fold()))
    return languages.identify_languages(docs, model).select(
        "doc_id", (~languages.in_training_fold()).alias("held_out"), F.col("language.lang").alias("lang_pred"),
        "language.score", "language.accepted")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document occurs in benchmark items, and in which."""
    found = decontaminate.find_benchmark_words(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written as web archives, as the archives give them back."""
    return warc.archive_pages(read_table(spark, folder, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by rule, and all spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = private.find_private_data(docs, private.fit_private_data()).select("doc_id", "private")

    def listed(keep) -> Column:
        return F.array_join(F.transform(F.filter("private", keep), lambda s: F.concat_ws(
            ":", s["kind"], s["start"], s["end_"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("private", lambda s: s["by_rule"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, ("email", "ip", "card", "phone")),
                        F.sha2(listed(lambda s: s["by_rule"]), 256).alias("base_sha256"),
                        listed(lambda s: F.lit(True)).alias("spans"))


def repeated_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without 13-word passages that an earlier one has."""
    found = phrases.remove_repeated_phrases(read_table(spark, folder, "documents"), window=13)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The eight strongest components of every embedding, whitened.

    ``deviation`` is null where it exceeds a long, and ``exact_deviation`` is not.
    """
    found = whitening.whiten_embeddings(read_table(spark, folder, "embeddings"), components=8)
    return found.select("vec_id", "component", "n", F.col("deviation").try_cast("long").alias("deviation"), "whitened",
                        "explained", "identity_error", F.col("deviation").alias("exact_deviation"))


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best by their words."""
    return search.search_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), top=20)
