from __future__ import annotations

import random
import re

import pytest
from corpus_rows import odd_docs
from tablegraph.llm import phrases


def brute(rows, window):
    """(doc_id, n_words, n_removed, kept) of (doc_id, text) rows, window by window."""
    order = lambda i: -(1 << 63) if i is None else i
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    first = {}
    for i, w in split:
        for k in range(len(w) - window + 1):
            key = tuple(w[k : k + window])
            first[key] = min(first.get(key, order(i)), order(i))
    out = []
    for i, w in split:
        gone = set()
        for k in range(len(w) - window + 1):
            if first[tuple(w[k : k + window])] < order(i):
                gone.update(range(k, k + window))
        out.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return sorted(out, key=str)


def made_up_rows():
    """Invented texts of few different words, with copied, shifted and interrupted passages."""
    rng = random.Random(5)
    words = [f"w{k}" for k in range(40)] + ["é", "日本", "😀", "　x"]
    common = [rng.choice(words) for _ in range(40)]
    rows = [(None, " ".join(common[:20])), (3, None), (4, ""), (5, " \t\n")]
    for i in range(120):
        text = [rng.choice(words) for _ in range(rng.randrange(60))]
        at, n = rng.randrange(30), rng.randrange(40)
        text[len(text) // 2 : len(text) // 2] = common[at : at + n]
        rows.append((rng.randrange(100), rng.choice([" ", "\n", " \t "]).join(text)))
    return rows + rows[10:30]


@pytest.mark.parametrize("window, crowded", [(13, 1000), (6, 1000), (8, 2)])
def test_same_as_comparing_all_windows(spark, monkeypatch, window, crowded):
    monkeypatch.setattr(phrases, "CROWDED", crowded)
    monkeypatch.setattr(phrases, "SHARD_PASSAGES", 50)
    monkeypatch.setattr(phrases, "SHARD_ROWS", 20)
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS anchor", "'x' AS kept")
    got = phrases.remove_repeated_phrases(docs, window)
    assert sorted((tuple(r) for r in got.collect()), key=str) == brute(rows, window)


def test_odd_rows(spark, odd_docs):
    got = phrases.remove_repeated_phrases(odd_docs)
    assert sorted((tuple(r) for r in got.collect()), key=str) == brute([(r.doc_id, r.text) for r in odd_docs.collect()], 13)
    assert phrases.remove_repeated_phrases(odd_docs.limit(0)).count() == 0


def test_documents_with_unique_ids(spark):
    rows = list({i: (i, t) for i, t in made_up_rows()}.values())
    got = phrases.remove_repeated_phrases(spark.createDataFrame(rows, "doc_id long, text string"), 7)
    assert sorted((tuple(r) for r in got.collect()), key=str) == brute(rows, 7)
