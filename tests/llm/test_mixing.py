from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from corpus_rows import odd_docs
from tablegraph.llm.mixing import MixTargets, find_exponent, mix_sources


def corpus(spark):
    rows = [(k, "w " * (1 + k % 7), s) for s, n in (("big", 3000), ("mid", 600), ("small", 200), (None, 100))
            for k in range(n)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_exponent_meets_its_target(spark):
    shares = [0.6, 0.3, 0.1]
    df = spark.createDataFrame([(p,) for p in shares], "share double")
    e = find_exponent(df, MixTargets(max_repeats=2))
    assert math.isclose(6 ** (1 - e), 2, rel_tol=1e-4)
    e = find_exponent(df, MixTargets(max_repeats=None, entropy=1.0))
    z = sum(p ** e for p in shares)
    assert math.isclose(-sum(p ** e / z * math.log(p ** e / z) for p in shares), 1.0, rel_tol=1e-4)
    assert find_exponent(df, MixTargets(max_repeats=100)) == 0


@pytest.mark.parametrize("budget", [None, 2000])
def test_every_source_gets_its_budget(spark, budget):
    docs = corpus(spark)
    words = {(r.source, r.doc_id): 1 + r.doc_id % 7 for r in docs.collect()}
    total = Counter()
    for (s, _), n in words.items():
        total[s] += n
    got = mix_sources(docs, MixTargets(max_repeats=3, budget=budget), block_tokens=500).collect()
    seen, copies = Counter(), defaultdict(list)
    for r in got:
        seen[r.source] += words[r.source, r.doc_id]
        copies[r.source, r.doc_id].append(r.mix_copy)
    assert all(sorted(c) == list(range(1, len(c) + 1)) for c in copies.values())
    high, low = max(total.values()), min(total.values())
    e = 1 - math.log(3) / math.log(high / low)
    weight = {s: n ** e for s, n in total.items()}
    size = budget or max(weight.values()) and sum(weight.values()) * high ** (1 - e)
    for s, w in weight.items():
        assert abs(seen[s] - size * w / sum(weight.values())) <= 8
    if budget is None:
        assert len(copies) == len(words)
    assert all(0 <= r.mix_place < 1 for r in got)
    half = Counter()
    for r in got:
        half[r.source] += (r.mix_place < 0.5) * words[r.source, r.doc_id]
    assert all(abs(half[s] / seen[s] - 0.5) < 2.5 / len(got) ** 0.5 + 0.1 for s in seen)


def test_odd_documents(spark, odd_docs):
    got = mix_sources(odd_docs, payload=odd_docs.columns)
    assert got.columns == [*odd_docs.columns, "mix_copy", "mix_block", "mix_place"]
    assert got.where("mix_copy = 1").count() == odd_docs.count()
    assert mix_sources(odd_docs.limit(0)).count() == 0
