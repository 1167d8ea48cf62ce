"""Removes passages that an earlier document already has, by repeated-phrase automata.

A passage repeats if a window of so many words also starts in a document with a
smaller id. Each window has an anchor: of its short word runs, the one with the
least hash. Equal windows have equal anchors, so only text around anchors that
two documents share can repeat. That text is dealt into shards by anchor. In
each shard, windows found in two documents go into an Aho-Corasick automaton
whose letters are words, and all text of the shard is streamed through it.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegraph.llm.common import stored

ANCHOR_WORDS = 5
#: Passages dealt to one automaton on average, repeats included, and the most that one task searches with it.
SHARD_PASSAGES, SHARD_ROWS = 20_000, 100_000
#: An anchor in more different passages than this is replaced by whole windows.
CROWDED = 1_000
#: Words become characters from here on, which leaves out the surrogates.
FIRST_LETTER = 0xE000


def slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, as each word takes some 100 bytes while its batch is worked on."""
    return (b.slice(at, rows) for b in batches for at in range(0, len(b), rows))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts end to end, and where each text's words begin and end."""
    parts = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    words = parts.flatten()
    real = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    bounds = np.concatenate([[0], np.cumsum(real)])[parts.offsets.to_numpy() - parts.offsets[0].as_py()]
    return words.filter(pa.array(real)), bounds


def join_words(words: pa.Array, bounds: np.ndarray) -> pa.Array:
    """One text for each stretch of ``words`` between two bounds, its words one space apart."""
    return pc.binary_join(pa.LargeListArray.from_arrays(pa.array(bounds), words), pa.scalar(" ", words.type)).cast(pa.string())


def _anchors(words: pa.Array, bounds: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """(text, start, count, anchor) for each run of windows with a common anchor.

    ``start`` counts words from the beginning of all texts; ``count`` is the
    number of windows in the run.
    """
    coded = words.dictionary_encode()
    codes = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False)
    codes = codes[coded.indices.to_numpy(zero_copy_only=False)]
    size = min(ANCHOR_WORDS, window)
    n = len(codes) - window + 1
    if n < 1:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    runs = np.zeros(len(codes) - size + 1, np.uint64)
    for k in range(size):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + codes[k : k + len(runs)]
    runs ^= runs >> np.uint64(31)
    runs *= np.uint64(0xD6E8FEB86659FD93)
    at = np.arange(n)
    for k in range(1, window - size + 1):
        other = np.arange(k, n + k)
        at = np.where(runs[other] < runs[at], other, at)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:n]
    inside = np.flatnonzero(np.arange(n) + window <= bounds[text + 1])
    first = np.flatnonzero(np.diff(at[inside], prepend=-1) | np.diff(inside, prepend=-2) - 1)
    start = inside[first]
    return text[start], start, np.diff(np.append(first, len(inside))), runs[at[start]].view(np.int64)


def _find_anchors(docs: DataFrame, window: int) -> DataFrame:
    """(anchor, doc, code, start, count): the runs of windows in every document."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            words, bounds = split_words(b.column(2))
            text, start, count, anchor = _anchors(words, bounds, window)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor), b.column(0).take(pa.array(text)), b.column(1).take(pa.array(text)),
                 pa.array(start - bounds[text]), pa.array(count)], ["anchor", "doc", "code", "start", "count"])

    return docs.select("doc", "code", "text").mapInArrow(found, "anchor long, doc long, code long, start long, count long")


def _cut_passages(docs: DataFrame, window: int) -> DataFrame:
    """(anchor, later, doc, code, start, passage): the text of the runs listed in ``runs``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            words, bounds = split_words(b.column(2))
            runs = b.column(3)
            row = np.repeat(np.arange(len(b)), pc.list_value_length(runs).to_numpy())
            anchor, start, count, later = (f.to_numpy(zero_copy_only=False) for f in runs.flatten().flatten())
            length = count + window - 1
            ends = np.cumsum(length)
            at = np.repeat(bounds[row] + start - ends + length, length) + np.arange(length.sum())
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor), pa.array(later), b.column(0).take(pa.array(row)), b.column(1).take(pa.array(row)),
                 pa.array(start), join_words(words.take(pa.array(at)), np.append(0, ends))],
                ["anchor", "later", "doc", "code", "start", "passage"])

    return docs.select("doc", "code", "text", "runs").mapInArrow(
        cut, "anchor long, later boolean, doc long, code long, start long, passage string")


class PhraseAutomaton:
    """Finds windows that two documents share, and the first document of each."""

    def __init__(self, window: int):
        self.window, self.letters, self.taught, self.found, self.machine = window, {}, {}, {}, None

    def add(self, passage: str, first: int, last: int) -> None:
        """A passage and the smallest and largest id of documents that have it."""
        known = self.taught.get(passage)
        self.taught[passage] = (first, last) if known is None else (min(first, known[0]), max(last, known[1]))

    def compile(self) -> None:
        letters, seen = self.letters, {}
        for passage, (first, last) in self.taught.items():
            coded = "".join([letters.setdefault(w, chr(FIRST_LETTER + len(letters))) for w in passage.split(" ")])
            for k in range(len(coded) - self.window + 1):
                phrase = coded[k : k + self.window]
                known = seen.get(phrase)
                seen[phrase] = (first, last) if known is None else (min(first, known[0]), max(last, known[1]))
        self.machine, self.taught = ahocorasick.Automaton(), {}
        for phrase, (first, last) in seen.items():
            if first < last:
                self.machine.add_word(phrase, first)
        self.machine.make_automaton()

    def places(self, passage: str, doc: int) -> int:
        """The windows of ``passage`` that a document before ``doc`` has, one bit each."""
        if self.machine is None:
            self.compile()
        hits = self.found.get(passage)
        if hits is None:
            coded = "".join([self.letters.get(w, "\0") for w in passage.split(" ")]) if len(self.machine) else ""
            hits = [(1 << end - self.window + 1, first) for end, first in self.machine.iter(coded)] if coded else []
            self.found[passage] = hits
        return sum(place for place, first in hits if first < doc)


def _locate(shards: DataFrame, window: int) -> DataFrame:
    """(doc, code, start, places): windows that an earlier document has.

    Rows come shard by shard. A shard with one part is held until its end, as
    each of its rows is both taught and searched. In larger ones, passages to
    teach come first and have a ``last``. Bit k of ``places`` stands for the
    window k words on.
    """

    def located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, automaton, held, out = None, None, [], []

        def search(rows: list[tuple]) -> None:
            for passage, doc, code, start in rows:
                places = automaton.places(passage, doc)
                if places:
                    out.append((doc, code, start, places))

        def result() -> pa.RecordBatch:
            columns = list(zip(*out)) or [()] * 4
            out.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc", "code", "start", "places"])

        for b in batches:
            for *at, parts, later, passage, doc, last, code, start in zip(*(c.to_pylist() for c in b.columns)):
                if at != shard:
                    search(held)
                    shard, automaton, held = at, PhraseAutomaton(window), []
                if last is not None or parts == 1:
                    automaton.add(passage, doc, doc if last is None else last)
                if last is None and later:
                    if parts == 1:
                        held.append((passage, doc, code, start))
                    else:
                        search([(passage, doc, code, start)])
            yield result()
        search(held)
        yield result()

    return shards.select("shard", "part", "parts", "later", "passage", "doc", "last", "code", "start").mapInArrow(
        located, "doc long, code long, start long, places long")


def _windows_alone(texts: DataFrame, crowded: DataFrame, window: int) -> DataFrame:
    """``texts`` with the passages of crowded anchors cut into single windows.

    A window is its own anchor then, so no anchor has more than a few passages.
    """
    words = F.split("passage", " ")
    alone = F.transform(F.sequence(F.lit(0), F.size(words) - window), lambda k: F.struct(
        F.array_join(F.slice(words, k + 1, window), " ").alias("passage"), (F.col("start") + k).alias("start")))
    whole = F.array(F.struct("passage", "start"))
    marked = texts.join(crowded.select("anchor", F.lit(True).alias("crowded")), "anchor", "left")
    cut = marked.select("anchor", "later", "doc", "code", "crowded", F.explode(F.when(F.col("crowded"), alone).otherwise(whole)).alias("p"))
    return cut.select(F.when(F.col("crowded"), F.xxhash64("p.passage")).otherwise(F.col("anchor")).alias("anchor"),
                      "later", "doc", "code", "p.start", "p.passage")


def find_repeated_phrases(docs: DataFrame, window: int = 13) -> DataFrame:
    """(doc, code, start, places) for ``docs`` with doc, code and text; see ``_locate``."""
    if not ANCHOR_WORDS <= window <= ANCHOR_WORDS + 60:
        raise ValueError(f"a window has {ANCHOR_WORDS} to {ANCHOR_WORDS + 60} words, not {window}")
    found = _find_anchors(docs, window)
    shared = stored(found.groupBy("anchor").agg(F.min("doc").alias("a"), F.max("doc").alias("b"), F.count(F.lit(1)).alias("n"))
                    .where("a < b").select("anchor", "a", "n"), "shared-anchors", release=True)
    # The first document with an anchor teaches the automaton but loses nothing around it.
    runs = found.join(shared, "anchor").groupBy("doc", "code").agg(
        F.collect_set(F.struct("anchor", "start", "count", (F.col("doc") > F.col("a")).alias("later"))).alias("runs"))
    texts = stored(_cut_passages(docs.join(runs, ["doc", "code"]), window), "shared-text", "zstd", release=True)
    frequent = shared.where(F.col("n") > CROWDED).select("anchor")
    crowded = stored(texts.join(frequent, "anchor").groupBy("anchor").agg(F.count_distinct(F.xxhash64("passage")).alias("n"))
                     .where(F.col("n") > CROWDED), "crowded-anchors", release=True)
    if not crowded.isEmpty():
        texts = stored(_windows_alone(texts, crowded, window), "shared-text", "zstd", release=True)
    shard = F.pmod("anchor", F.lit(1 + texts.count() // SHARD_PASSAGES)).alias("shard")
    parts = stored(texts.groupBy(shard).agg((1 + F.floor(F.count(F.lit(1)) / SHARD_ROWS)).cast("int").alias("parts")), "shards", release=True)
    nothing = F.lit(None).cast("long")
    placed = texts.select("*", shard).join(parts, "shard")
    searched = placed.where("later OR parts = 1").select(
        "shard", F.pmod(F.xxhash64("code", "doc", "start"), "parts").cast("int").alias("part"), "parts", "later", "passage", "doc",
        nothing.alias("last"), "code", "start")
    taught = placed.where("parts > 1").groupBy("shard", "parts", "passage").agg(
        F.min("doc").alias("doc"), F.max("doc").alias("last")).select(
        "shard", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "parts", F.lit(False).alias("later"), "passage",
        "doc", "last", nothing.alias("code"), nothing.alias("start"))
    together = searched.union(taught).repartition("shard", "part")
    return _locate(together.sortWithinPartitions("shard", "part", F.col("last").isNull()), window)


def remove_repeated_phrases(docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_words, n_removed, kept): one row per document.

    Words stand between ASCII white space and are compared unchanged. Each word
    inside a window that also starts in a document with a smaller id is removed;
    windows are judged on the input. ``kept`` has the other words, one space
    apart. A null text has no words. A null id comes before all others. Rows
    that share an id never remove each other's words. Other columns are ignored.
    """
    # Where ids repeat, a row is known by its id and a hash of its text.
    unique = docs.groupBy(id_col).count().where("count > 1").isEmpty()
    code = F.lit(0).cast("long") if unique else F.xxhash64(F.col(text_col))
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("doc"), code.alias("code"),
                       F.col(text_col).alias("text"), F.col(id_col).alias("doc_id"))
    hits = find_repeated_phrases(rows.select("doc", "code", "text"), window).groupBy("doc", "code").agg(
        F.collect_set(F.struct("start", "places")).alias("hits"))
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            words, bounds = split_words(b.column(1))
            hit = b.column(2)
            row = np.repeat(np.arange(len(b)), pc.fill_null(pc.list_value_length(hit), 0).to_numpy())
            start, places = (f.to_numpy(zero_copy_only=False) for f in hit.flatten().flatten())
            change = np.zeros(len(words) + 1, np.int64)
            for k in range(int(places.max(initial=0)).bit_length()):
                at = (bounds[row] + start + k)[places >> k & 1 == 1]
                np.add.at(change, at, 1)
                np.add.at(change, at + window, -1)
            stays = np.cumsum(change)[:-1] == 0
            ends = np.concatenate([[0], np.cumsum(stays)])[bounds]
            n, left = np.diff(bounds), np.diff(ends)
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(n), pa.array(n - left), join_words(words.filter(pa.array(stays)), ends)],
                ["doc_id", "n_words", "n_removed", "kept"])

    return rows.join(hits, ["doc", "code"], "left").select("doc_id", "text", "hits").mapInArrow(
        kept, f"doc_id {id_type}, n_words long, n_removed long, kept string")
