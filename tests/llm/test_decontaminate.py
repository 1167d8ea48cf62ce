from __future__ import annotations

import random
import re

import pytest
from corpus_rows import odd_docs
from tablegraph.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def slow(text, items, window=10):
    w, hit, ids = words(text), set(), set()
    for item_id, item in items:
        v = words(item)
        n = min(window, len(v))
        grams = {tuple(v[i:i + n]) for i in range(len(v) - n + 1)} if n else set()
        for i in range(len(w) - n + 1):
            if tuple(w[i:i + n]) in grams:
                hit |= set(range(i, i + n))
                ids.add(item_id)
    return len(w), len(hit), ids


@pytest.mark.parametrize("max_set", [0, decontaminate.MAX_SET])
def test_hits_equal_a_plain_search(spark, odd_docs, max_set):
    """With the hash set and, for a benchmark too large for it, without."""
    rng = random.Random(1)
    vocab = ["an", "É", "öl", "7", "cat", "Dog"]
    items = [(k, " ".join(rng.choices(vocab, k=n))) for k, n in enumerate([3, 12, 14, 25, 0, 10])]
    items += [(9, None), (10, "fox JUMPS over"), (11, "cat!"), (11, "long, long")]
    texts = [(100 + k, ", ".join(rng.choices(vocab, k=80)) + " " + items[k % 6][1]) for k in range(12)]
    docs = odd_docs.select("doc_id", "text", "n").union(
        spark.createDataFrame(texts, "doc_id long, text string").selectExpr("*", "2"))
    got = decontaminate.find_benchmark_words(docs, spark.createDataFrame(items, "item_id long, text string"),
                                             max_set=max_set).collect()
    expected = sorted((str(r.doc_id), *map(str, slow(r.text, items)[:2]), sorted(slow(r.text, items)[2]))
                      for r in docs.collect())
    assert sorted((str(r.doc_id), str(r.n_words), str(r.n_hit), sorted(r["items"])) for r in got) == expected


@pytest.mark.parametrize("max_set", [0, 50_000])
def test_removal_keeps_clean_rows_and_their_columns(spark, odd_docs, max_set):
    items = spark.createDataFrame([(1, "fox jumps over the lazy dog again")], "item_id long, text string")
    left = decontaminate.remove_contaminated(odd_docs, items, max_set=max_set)
    assert left.columns == odd_docs.columns
    assert left.where("text LIKE '%fox%'").count() == 0 and left.count() == odd_docs.count() - 4
    assert decontaminate.remove_contaminated(odd_docs, items.limit(0)).count() == odd_docs.count()
    assert decontaminate.find_benchmark_words(odd_docs.limit(0), items).count() == 0
