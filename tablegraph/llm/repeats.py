"""Removes long byte strings that occur more than once in a corpus.

Any string of ``length`` bytes has an anchor: the smallest hash among its
32-byte pieces. Equal strings have equal anchors, so text is dealt out by
anchor and each shard can be searched alone, by suffix sorting. Text whose
anchor occurs once cannot repeat and stays where it is. An anchor that very many
places share would overfill a shard; its text is cut into small blocks instead,
which Spark counts by their hashes. Only blocks that occur once are taken apart
further, into their single strings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from tempfile import TemporaryFile

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegraph.llm.common import stored
from tablegraph.llm.suffixes import repeated_starts

PIECE = 32
#: Places of one anchor that a shard takes: some 20 MB of text, sorted in seconds.
CROWD = 50_000
#: Text that a task searches at once, and at most one anchor's more; sorting takes several tens of bytes for each.
SHARD_BYTES = 8 << 20
BLOCK = 8
BODY_ROWS = 5000


def _extreme(values: np.ndarray, width: int, choose) -> np.ndarray:
    """``choose`` (minimum or maximum) over each run of ``width`` values."""
    size = 1
    while 2 * size <= width:
        values = choose(values[:-size], values[size:])
        size *= 2
    return choose(values[: len(values) - (width - size)], values[width - size :]) if size < width else values


def _pieces(text: bytes) -> np.ndarray:
    """A hash of the piece from each place."""
    h = np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)
    for k in range(PIECE.bit_length()):
        if k:
            size = 1 << (k - 1)
            h = h[:-size] * np.uint64(0x9E3779B97F4A7C15) + h[size:]
        h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h


def anchors(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of the string from each start, and the anchors of all places that are one."""
    if len(text) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    h = _pieces(text)
    width = length - PIECE + 1
    least = _extreme(h, width, np.minimum)
    # A piece is an anchor if one of the strings around it has it as smallest.
    around = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
    return least.view(np.int64), h[_extreme(around, width, np.maximum) == h].view(np.int64)


def _segments(text: bytes, length: int, quiet: np.ndarray, crowded: np.ndarray) -> Iterator[tuple]:
    """(anchor, name, start, body): runs of starts with a common quiet anchor,
    and blocks of ``BLOCK`` starts (without anchor) where it is crowded. Blocks
    are cut at fixed distances from the anchor, so copies are cut alike."""
    own = anchors(text, length)[0]
    begin = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
    end = np.append(begin[1:], len(own))
    of = own[begin]
    for k in np.flatnonzero(np.isin(of, quiet)):
        body = text[begin[k] : end[k] - 1 + length]
        yield int(of[k]), xxhash.xxh3_128_digest(body), int(begin[k]), body
    pieces = _pieces(text).view(np.int64) if len(crowded) else own
    for k in np.flatnonzero(np.isin(of, crowded)):
        from_anchor = int(np.argmax(pieces[begin[k] : begin[k] + length] == of[k])) % BLOCK
        cuts = [begin[k], *range(begin[k] + (from_anchor or BLOCK), end[k], BLOCK), end[k]]
        for at, to in zip(cuts, cuts[1:]):
            body = text[at : to - 1 + length]
            yield None, xxhash.xxh3_128_digest(body), int(at), body


def _runs(starts: np.ndarray, length: int) -> list[tuple[int, int]]:
    """The stretches that strings of ``length`` bytes from ``starts`` cover."""
    if not len(starts):
        return []
    gap = np.flatnonzero(np.diff(starts) > length)
    return list(zip(starts[np.append(0, gap + 1)].tolist(), (starts[np.append(gap, len(starts) - 1)] + length).tolist()))


def shards(rows: Iterable[tuple[int, bytes, bytes]], size: int = SHARD_BYTES) -> Iterator[Iterator[tuple[bytes, bytes]]]:
    """(name, body) of ``rows`` (anchor, name, body), which come in order of anchor, in shards.

    A shard ends with the anchor that fills its ``size`` bytes, so no anchor is
    parted. Each shard must be read before the next.
    """
    number, held, last = 0, 0, None

    def shard(row: tuple[int, bytes, bytes]) -> int:
        nonlocal number, held, last
        if held >= size and row[0] != last:
            number, held = number + 1, 0
        held, last = held + len(row[2]), row[0]
        return number

    for _, some in groupby(rows, shard):
        yield ((name, body) for _, name, body in some)


def search_shard(bodies: Iterator[tuple[bytes, bytes]], length: int) -> Iterator[tuple[bytes, int, int]]:
    """(name, start, end): what repeats within and between the named bodies.

    Equal bodies are kept once. The text lies in a file of the task.
    """
    held, twice = {}, set()
    with TemporaryFile() as file:
        at = 0
        for name, body in bodies:
            if name in held:
                twice.add(name)
                continue
            held[name] = (at, len(body))
            coded = np.frombuffer(body, np.uint8) + np.uint8(1)  # UTF-8 has no byte over 0xF4
            file.write(coded.tobytes() + b"\xff")
            at += len(body) + 1
        file.write(bytes(16))
        file.flush()
        marked = repeated_starts(np.memmap(file, np.uint8, "r"), length) if held else None
        for name, (begin, size) in held.items():
            if name in twice:
                yield name, 0, size
            else:
                for a, b in _runs(np.flatnonzero(marked[begin : begin + size - length + 1]), length):
                    yield name, a, b


def remove_repeats(docs: DataFrame, length: int = 200, crowd: int = CROWD, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256): one row per document.

    Removes each UTF-8 byte covered by a string of ``length`` bytes that also
    starts anywhere else, in the same document or another. ``n_spans`` counts
    the removed runs; ``kept_sha256`` is the digest of the remaining bytes.
    Null texts are empty; rows with equal texts are copies of each other even
    under one id. Other columns are ignored.
    """

    @F.pandas_udf("array<long>")
    def anchored(text: pd.Series) -> pd.Series:
        return pd.Series([anchors(t.encode("utf-8", "replace"), length)[1] for t in text])

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text")).withColumn(
        "digest", F.unhex(F.sha2("text", 256)))
    marks = stored(rows.select("doc_id", "digest", F.octet_length("text").cast("long").alias("n_bytes"),
                               anchored("text").alias("anchors")), "repeat-anchors")
    copies = marks.groupBy("digest").agg(F.count(F.lit(1)).alias("n"))
    places = marks.where("size(anchors) > 0").select("digest", "anchors").dropDuplicates(["digest"]).select(
        "digest", F.explode("anchors").alias("anchor"))
    places = stored(places, "repeat-places")
    shared = stored(places.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "repeat-shared")
    wanted = places.distinct().join(shared, "anchor").groupBy("digest").agg(
        F.collect_list(F.when(F.col("n") <= crowd, F.col("anchor"))).alias("quiet"),
        F.collect_list(F.when(F.col("n") > crowd, F.col("anchor"))).alias("crowded"))
    texts = stored(rows.select("digest", "text").dropDuplicates(["digest"]).join(
        stored(wanted, "repeat-wanted"), "digest"), "repeat-texts")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        for b in batches:
            for digest, text, quiet, crowded in zip(*(b.column(k) for k in range(4))):
                for segment in _segments(text.as_py().encode("utf-8", "replace"), length, quiet.values.to_numpy(),
                                         crowded.values.to_numpy()):
                    out.append((digest.as_py(), *segment))
                if len(out) >= BODY_ROWS:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*out), types)), names)
                    out = []
        if out:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*out), types)), names)

    names = ["digest", "anchor", "name", "start", "body"]
    types = [pa.binary(), pa.int64(), pa.binary(), pa.int32(), pa.binary()]
    segments = stored(texts.mapInArrow(cut, "digest binary, anchor long, name binary, start int, body binary"),
                      "repeat-segments")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for b in batches for row in zip(b["anchor"], b["name"], b["body"]))
        for bodies in shards(rows):
            yield pd.DataFrame(list(search_shard(bodies, length)), columns=["name", "a", "b"])

    def strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = [(name, n, a, xxhash.xxh3_128_digest(body[a : a + length]))
                   for name, n, body in zip(b["name"], b["n"], b["body"]) for a in range(len(body) - length + 1)]
            yield pd.DataFrame(out, columns=["name", "n", "a", "string"])

    sorted_ = segments.where("anchor IS NOT NULL").select("anchor", "name", "body").repartition(
        "anchor").sortWithinPartitions("anchor").mapInPandas(search, "name binary, a int, b int")
    blocks = stored(segments.where("anchor IS NULL").groupBy("name").agg(
        F.count(F.lit(1)).alias("n"), F.any_value("body").alias("body")), "repeat-blocks")
    singles = stored(blocks.mapInPandas(strings, "name binary, n long, a int, string binary"), "repeat-strings")
    # A block seen twice repeats as a whole; its strings still count for those of other blocks.
    again = singles.groupBy("string").agg(F.count(F.lit(1)).alias("m")).where("m > 1").select("string")
    parts = singles.where("n = 1").join(again, "string").select("name", "a", (F.col("a") + length).alias("b"))
    whole_blocks = blocks.where("n > 1").select("name", F.lit(0).alias("a"), F.octet_length("body").alias("b"))
    found = sorted_.unionByName(parts).unionByName(whole_blocks).groupBy("name").agg(
        F.collect_list(F.struct("a", "b")).alias("inside"))
    placed = segments.select("digest", "name", "start").join(stored(found, "repeat-found"), "name")
    spans = placed.groupBy("digest").agg(F.flatten(F.collect_list(F.transform("inside", lambda x: F.struct(
        (F.col("start") + x["a"]).alias("a"), (F.col("start") + x["b"]).alias("b"))))).alias("spans"))

    @F.pandas_udf("n_removed long, n_spans long, kept_sha256 string")
    def removed(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for t, s in zip(text, spans):
            data, kept, done, n = t.encode("utf-8", "replace"), hashlib.sha256(), 0, 0
            size = len(data)
            for a, b in sorted((x["a"], x["b"]) for x in s):
                if a > done or not n:
                    kept.update(data[done:a])
                    size -= a - done
                    n += 1
                done = max(done, b)
            kept.update(data[done:])
            out.append((size - (len(data) - done), n, kept.hexdigest()))
        return pd.DataFrame(out, columns=["n_removed", "n_spans", "kept_sha256"])

    partly = stored(texts.select("digest", "text").join(spans, "digest").select(
        "digest", removed("text", "spans").alias("r")), "repeat-removed")
    whole = stored(copies.where("n > 1").select("digest", F.lit(True).alias("copied")), "repeat-copies")
    gone = F.coalesce("copied", F.lit(False)) & (F.col("n_bytes") >= length)
    return marks.select("doc_id", "digest", "n_bytes").join(whole, "digest", "left").join(partly, "digest", "left").select(
        "doc_id", "n_bytes", F.when(gone, F.col("n_bytes")).otherwise(F.coalesce("r.n_removed", F.lit(0))).alias("n_removed"),
        F.when(gone, 1).otherwise(F.coalesce("r.n_spans", F.lit(0))).cast("long").alias("n_spans"),
        F.when(gone, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("r.kept_sha256", F.lower(F.hex("digest")))).alias("kept_sha256"))
