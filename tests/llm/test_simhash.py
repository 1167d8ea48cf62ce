from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from corpus_rows import odd_docs
from tablegraph.llm import simhash


def test_codewords_within_two_errors_share_an_index():
    rng = random.Random(5)
    words = [rng.getrandbits(23) for _ in range(3000)]
    near = [w ^ sum(1 << b for b in rng.sample(range(23), rng.randrange(3))) for w in words]
    a, b = (simhash.codeword_indices(np.array(x)) for x in (words, near))
    assert all(set(x) & set(y) for x, y in zip(a, b))
    assert {len(set(x)) for x in a} == {1, 6}


def slow_fingerprint(text):
    words = [w for w in "".join(c.lower() if c < "\x80" else c for c in text or "").translate(
        dict.fromkeys(map(ord, "\t\n\x0b\x0c\r"), " ")).split(" ") if w]
    grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def slow_groups(prints, distance):
    label = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in label:
            best = min(label[b] for b in label if (a ^ b).bit_count() <= distance)
            changed |= best != label[a]
            label[a] = best
    return label


def test_groups_of_odd_documents(spark, odd_docs):
    rows = odd_docs.select("doc_id", "text").collect()
    got = simhash.simhash_groups(odd_docs).collect()
    assert len(got) == len(rows)
    label = slow_groups({slow_fingerprint(r.text) for r in rows}, 2)
    first = {}
    for r in rows:
        if r.doc_id is not None:
            k = label[slow_fingerprint(r.text)]
            first[k] = min(first.get(k, r.doc_id), r.doc_id)
    expected = sorted((str(r.doc_id), f"{slow_fingerprint(r.text):016x}", str(first.get(label[slow_fingerprint(r.text)])))
                      for r in rows)
    assert sorted((str(g.doc_id), g.fingerprint, str(g.component_id)) for g in got) == expected
    assert simhash.simhash_groups(odd_docs.limit(0)).count() == 0


@pytest.mark.parametrize("distance", [1, 2])
@pytest.mark.parametrize("paired", [2, 32])
def test_links_reach_all_near_fingerprints(spark, monkeypatch, distance, paired):
    """Crowded and sparse keys must connect the same fingerprints."""
    monkeypatch.setattr(simhash, "MAX_PAIRED", paired)
    rng = random.Random(distance)
    prints = set()
    for _ in range(12):
        base = rng.getrandbits(64)
        prints |= {base ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5))) for _ in range(25)}
    signed = {p - (1 << 64) if p >> 63 else p: p for p in prints}
    df = spark.createDataFrame([(k,) for k in signed], "print long")
    links = [(signed[r.a], signed[r.b]) for r in simhash._links(df, distance).collect()]
    assert all((a ^ b).bit_count() <= distance for a, b in links)
    joined = {p: p for p in prints}

    def root(p):
        while joined[p] != p:
            p = joined[p]
        return p

    for a, b in links:
        x, y = sorted((root(a), root(b)))
        joined[y] = x
    assert {p: root(p) for p in prints} == slow_groups(prints, distance)
