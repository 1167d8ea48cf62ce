from __future__ import annotations

from pyspark.sql import functions as F

from corpus_rows import odd_docs
from tablegraph.llm import languages


def test_held_out_documents_get_their_language(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").withColumn("score", F.lit("clash"))
    model = languages.fit_languages(docs.where(languages.in_training_fold()))
    got = languages.identify_languages(docs.where(~languages.in_training_fold()), model).cache()
    right = got.where("lang = language.lang").count() / got.where("lang IS NOT NULL").count()
    assert right > 0.98
    assert got.where("NOT language.accepted").count() <= 0.005 * got.count()


def test_odd_texts_and_foreign_scripts(spark, sf_small, odd_docs):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    model = languages.fit_languages(docs)
    got = {r.text: r.language for r in languages.identify_languages(odd_docs, model).collect()}
    assert [got[t].lang for t in (None, "", "  \n\t ")] == ["und"] * 3
    assert all(0 <= v.score <= 1 for v in got.values())
    cyrillic = "".join(chr(0x430 + k * k % 32) + " " * (k % 6 == 5) for k in range(900))
    digits = "12 34 !" * 50
    rows = spark.createDataFrame([(cyrillic,), (digits,)], "text string")
    far = {r.text: r.language for r in languages.identify_languages(rows, model).collect()}
    assert not far[cyrillic].accepted and far[cyrillic].lang != "und"
    assert far[digits].lang == "und"
    assert languages.identify_languages(odd_docs.limit(0), model).count() == 0


def test_short_texts_in_other_languages_are_rejected(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    model = languages.fit_languages(docs.where(languages.in_training_fold()))
    foreign = ["Сегодня утром мы долго гуляли по старому городу и говорили о книгах, которые читали в детстве",
               "Σήμερα το πρωί περπατήσαμε στην παλιά πόλη και μιλήσαμε για τα βιβλία",
               "今朝私たちは古い町を長い間散歩しながら子供の頃に読んだ本について話しました"]
    rows = spark.createDataFrame([(t,) for t in foreign], "text string")
    assert not any(r.language.accepted for r in languages.identify_languages(rows, model).collect())
    held = docs.where(~languages.in_training_fold() & (F.length("text") > 200))
    for n in (20, 60, 150):
        got = languages.identify_languages(held.select(F.substring("text", 20, n).alias("text")), model).where("language.lang != 'und'").cache()
        assert got.where("NOT language.accepted").count() <= 0.02 * got.count()


def test_signs_are_no_letters_and_nothing_is_learnt_from_nothing(spark, sf_tiny, odd_docs):
    model = languages.fit_languages(spark.read.parquet(f"{sf_tiny}/documents.parquet"))
    signs = spark.createDataFrame([("\u00bd \u00b2 \u2460 12",)], "text string")
    assert languages.identify_languages(signs, model).first().language.lang == "und"
    nothing = languages.fit_languages(odd_docs.limit(0))
    got = languages.identify_languages(odd_docs, nothing).collect()
    assert len(got) == odd_docs.count() and {r.language.lang for r in got} == {"und"}
