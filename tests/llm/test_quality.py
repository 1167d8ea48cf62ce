from __future__ import annotations

import random
import re

import numpy as np
from corpus_rows import odd_docs
from pyspark.sql import functions as F
from tablegraph.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def slow_statistics(text):
    text = text or ""
    w = WORD.findall(text)
    seen, hit = {}, set()
    for i in range(len(w) - 2):
        seen.setdefault(tuple(w[i:i + 3]), []).append(i)
    for at in seen.values():
        if len(at) > 1:
            hit |= {i + k for i in at for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit)


def test_statistics_equal_a_plain_count(spark, odd_docs):
    rng = random.Random(4)
    texts = [("".join(rng.choices(["a", "b", "é😀", " ", "  ", "\n", "\x0b", "#", "|x", "\r", "\xa0", "c d e\n"], k=rng.randrange(60))),)
             for _ in range(300)]
    docs = odd_docs.select("text", "n").union(spark.createDataFrame(texts, "text string").selectExpr("text", "1"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    for r in quality.word_statistics(docs).collect():
        assert tuple(r[n] for n in names) == slow_statistics(r.text), r.text[:200]


def test_estimate_ignores_a_planted_third(spark):
    """Two thirds of the made-up vectors lie around a known centre."""
    rng = np.random.default_rng(0)
    d = len(quality.VECTOR)
    mix = rng.normal(size=(d, d)) / 2 + np.eye(d) * 2
    good, bad = rng.normal(size=(2000, d)) @ mix.T + 3, rng.normal(size=(900, d)) + 40
    rows = [("g", *map(float, x)) for x in np.vstack([good, bad])]
    df = spark.createDataFrame(rows, "group string, " + ", ".join(f"x{i} double" for i in range(d)))
    est = quality.robust_estimates(df)
    centre = [est.first()[f"m{i}"] for i in range(d)]
    assert np.abs(np.array(centre) - 3).max() < 0.4
    far = df.join(est, "group").withColumn("d", quality._distance())
    assert far.where("x0 > 30").agg(F.min("d")).first()[0] > far.where("x0 < 30").agg(F.max("d")).first()[0]


def test_verdicts(spark, odd_docs):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randint(2, 8)))
    texts = [(k, " ".join(word() + (" ###$$$" * 3 if k % 40 == 0 else "") for _ in range(rng.randint(60, 300))), "en", f"s{k % 2}")
             for k in range(400)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string, source string")
    got = {r.doc_id: r for r in quality.judge_quality(docs).collect()}
    assert {k for k, r in got.items() if not r.kept} == set(range(0, 400, 40))
    odd = quality.judge_quality(odd_docs).collect()
    assert len(odd) == odd_docs.count() and all(r.base_failed and not r.kept for r in odd)
    assert quality.judge_quality(odd_docs.limit(0)).count() == 0


def test_equal_windows_between_a_near_collision(spark):
    """These made-up words have window hashes that agree in all but their lowest bits."""
    text = "a b w1466625 a b w1667383 a b w1466625"
    assert quality.word_statistics(spark.createDataFrame([(text,)], "text string")).first().n_repeat_words == slow_statistics(text)[4]
