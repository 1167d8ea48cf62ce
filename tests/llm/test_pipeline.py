from __future__ import annotations

import random

import pytest
from corpus_rows import odd_docs
from pyspark.sql import functions as F

pipeline = pytest.importorskip("corpus_pipeline")


@pytest.fixture(scope="module")
def rows(odd_docs):
    """The made-up odd documents, with columns named like those the operators add."""
    return odd_docs.selectExpr("*", "'a' AS mix_copy", "2 AS mix_place", "3 AS document", "4 AS file")


def texts(df):
    return sorted((r.doc_id, r.text) for r in df.collect() if r.doc_id is not None)


def test_stages_keep_clean_rows_and_columns(spark, rows, sf_tiny):
    for name, stage in pipeline.STAGES[:-1]:
        got = stage(spark, rows, sf_tiny)
        assert got.columns == rows.columns, name
        assert set(texts(got)) <= set(texts(rows))
        assert stage(spark, rows.limit(0), sf_tiny).count() == 0, name


def test_language_needs_letters(spark, rows, sf_tiny):
    got = pipeline.keep_known_languages(spark, rows, sf_tiny)
    assert not {1, 2, 3} & {r.doc_id for r in got.collect()}


def test_one_of_equal_texts_stays(spark, rows, sf_tiny):
    ids = [r.doc_id for r in pipeline.keep_one_of_near_copies(spark, rows, sf_tiny).collect()]
    assert ids.count(5) == 1 and 6 not in ids and len({1, 2, 3} & set(ids)) == 1


def test_benchmark_passage_goes(spark, rows, sf_tiny):
    item = spark.read.parquet(f"{sf_tiny}/benchmark.parquet").first().text
    planted = rows.where("doc_id = 4").withColumn("text", F.lit("so " + item + " end"))
    got = pipeline.drop_benchmark_passages(spark, rows.union(planted), sf_tiny)
    assert texts(got) == texts(rows)


def test_mix_repeats_small_sources_in_training_order(spark, sf_tiny, tmp_path):
    rng = random.Random(1)
    docs = spark.createDataFrame([(i, " ".join(["w"] * rng.randrange(50, 90)), "en", "big" if i % 5 else "small", 1)
                                  for i in range(1000)], "doc_id long, text string, lang string, source string, n_chars int")
    mixed = pipeline.mix_to_weights(spark, docs, sf_tiny)
    mixed.write.parquet(str(tmp_path / "mixed"))
    order = [r.doc_id for r in mixed.collect()]
    assert set(order) == set(range(1000)) and len(order) > 1100
    small = [i for i in order if i % 5 == 0]
    first, again = small[:200], small[200:]
    assert sorted(first) == list(range(0, 1000, 5)) and again != [i for i in first if i in set(again)]
    listed = pipeline.write_token_files(spark, spark.read.parquet(str(tmp_path / "mixed")), sf_tiny)
    assert [r.doc_id for r in listed.orderBy("start").collect()] == order
