from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from corpus_rows import odd_docs
from tablegraph.llm import repeats, suffixes


def slow_starts(data: bytes, length: int) -> set[int]:
    seen: dict[bytes, list[int]] = {}
    for i in range(len(data) - length + 1):
        seen.setdefault(data[i:i + length], []).append(i)
    return {i for at in seen.values() if len(at) > 1 for i in at}


@pytest.mark.parametrize("memory", [0, 1 << 20])
def test_induced_sorting_finds_all_repeats(memory):
    """With all queues in memory, and with all on disk."""
    rng = random.Random(memory)
    for _ in range(400):
        data = bytes(rng.choices(rng.choice([b"ab", b"\x01\x02\xfe", b"abcdefgh"]), k=rng.randrange(150)))
        data += data[rng.randrange(len(data) + 1):]
        length = rng.choice([2, 5, 20])
        got = suffixes.repeated_starts(np.frombuffer(data + bytes(16), np.uint8), length, memory)
        assert set(np.flatnonzero(got[:max(0, len(data) - length + 1)]).tolist()) == slow_starts(data, length)


def slow_removal(texts: list[str | None], length: int):
    data = [(t or "").encode() for t in texts]
    where: dict[bytes, int] = {}
    for d in data:
        for i in range(len(d) - length + 1):
            where[d[i:i + length]] = where.get(d[i:i + length], 0) + 1
    for d in data:
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - length + 1):
            if where[d[i:i + length]] > 1:
                gone[i:i + length] = True
        runs = int(np.sum(np.diff(gone.astype(int), prepend=0) == 1))
        yield len(d), int(gone.sum()), runs, hashlib.sha256(bytes(b for b, g in zip(d, gone) if not g)).hexdigest()


@pytest.mark.parametrize("crowd", [2, repeats.CROWD])
def test_removal_equals_a_plain_search(spark, odd_docs, crowd):
    """Made-up texts with shared passages, copies, periods and odd rows."""
    rng = random.Random(8)
    prose = lambda n: "".join(rng.choices("abcdefgh éü.\n", k=n))
    common, other = prose(330), prose(190)
    texts = [prose(rng.randrange(400)) + rng.choice([common, common[20:], other, "", prose(90)]) + prose(rng.randrange(250))
             for _ in range(60)]
    texts += [texts[0], texts[0], texts[1][:-1], "ab" * 300, "xyz" * 70, common, None, prose(150) + texts[2] + prose(9)]
    docs = odd_docs.where("doc_id <> 10 OR doc_id IS NULL").select("doc_id", "text").union(
        spark.createDataFrame([(100 + k, t) for k, t in enumerate(texts)], "doc_id long, text string"))
    rows = docs.collect()
    expected = sorted((str(r.doc_id), *x) for r, x in zip(rows, slow_removal([r.text for r in rows], 200)))
    got = repeats.remove_repeats(docs, crowd=crowd).collect()
    assert sorted((str(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got) == expected
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_a_shard_is_small_and_holds_whole_anchors():
    """However much text a task gets, it searches about ``size`` bytes at once."""
    rows = [(k // 7, b"%d" % k, b"x" * 300) for k in range(2000)]
    got = [list(bodies) for bodies in repeats.shards(iter(rows), 5000)]
    assert [x for bodies in got for x in bodies] == [(name, body) for _, name, body in rows]
    assert max(sum(len(body) for _, body in bodies) for bodies in got) <= 5000 + 7 * 300
    anchors = [{int(name) // 7 for name, _ in bodies} for bodies in got]
    assert sum(map(len, anchors)) == len(set().union(*anchors))
    assert list(repeats.shards(iter([]))) == []
