from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from corpus_rows import odd_docs
from tablegraph.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda c: c[0].lower(), t) for t in TERM.findall(text or "")]


def brute(docs, queries, top):
    """Every query against every document, in the order of the definition."""
    bags = [(i, Counter(terms(t))) for i, t in docs]
    bags = [(i, b, sum(b.values())) for i, b in bags if b]
    all_docs, all_terms = len(bags), sum(n for *_, n in bags)
    having = Counter(t for _, b, _ in bags for t in b)
    out = []
    for item, text in queries:
        scores = []
        for i, b, n in bags:
            m = 75 + 25 * n * all_docs // all_terms
            score = sum(math.floor(1000 * math.log((2 * all_docs + 2) / (2 * having[t] + 1)))
                        * (10**9 * b[t] // (1000 * b[t] + 12 * m)) for t in terms(text) if t in b)
            if score > 0:
                scores.append((-score, i is not None, i or 0, i))
        scores.sort(key=lambda s: s[:3])
        out += [(item, k, s[3], -s[0]) for k, s in enumerate(scores[:top], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("block_terms, cells", [(200_000, 4_000_000), (60, 300)])
def test_same_as_scoring_every_document(spark, monkeypatch, block_terms, cells):
    monkeypatch.setattr(search, "BLOCK_TERMS", block_terms)
    monkeypatch.setattr(search, "BLOCK_CELLS", cells)
    rng = random.Random(3)
    words = [f"t{k}" for k in range(60)] + ["É", "É", "Ab", "aB", "日本", "x9"]
    text = lambda n: rng.choice([" ", "-", "\x0b", "."]).join(rng.choices(words, range(len(words), 0, -1), k=n))
    docs = [(i, text(rng.randrange(30))) for i in range(150)] + [(500, None), (501, ""), (None, "t1 t2"), (502, "?! \x7f")]
    docs += [(600 + i, "t1 t1 t40 t7") for i in range(40)] + docs[5:9]  # a large class, and repeated rows
    queries = [(f"q{k}", text(12)) for k in range(15)] + [("none", None), ("far", "zzz"), (None, "t40 t40 T7"), ("q1", "t3")]
    got = search.search_documents(
        spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS m", "2 AS score"),
        spark.createDataFrame(queries, "item_id string, text string"), top=7)
    assert sorted((tuple(r) for r in got.collect()), key=str) == brute(docs, queries, 7)


def test_odd_rows_and_empty_tables(spark, odd_docs):
    queries = [(1, "the lazy dog"), (2, "LONG words über alles")]
    asked = spark.createDataFrame(queries, "item_id int, text string")
    got = search.search_documents(odd_docs, asked)
    assert sorted((tuple(r) for r in got.collect()), key=str) == brute([(r.doc_id, r.text) for r in odd_docs.collect()], queries, 20)
    assert search.search_documents(odd_docs.limit(0), asked).count() == 0
    assert search.search_documents(odd_docs, asked.limit(0)).count() == 0
