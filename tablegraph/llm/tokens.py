"""Token ids stored as Parquet list columns.

One row per document, in id order unless another is asked for. Ids are dictionary-encoded, so a vocabulary
of 49,000 takes 16 bits a token; row groups are small enough to read alone, and
the page index lets a reader skip pages. Counts can be read without the ids.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablegraph.session import work_dir

CACHED_WORDS = 500_000
MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


class WordEncoder:
    """Encodes texts word by word, each different word once.

    Valid for tokenizers that drop white space and never join across it. Ids of
    known words lie end to end in one array. Once ``cached_words`` are known,
    further ones are encoded for their batch alone, and a batch that is mostly
    new starts the cache afresh, so memory stays bounded.
    """

    def __init__(self, path: str, end_id: int, cached_words: int = CACHED_WORDS):
        from tokenizers import Tokenizer

        self.tokenizer, self.end_id, self.most = Tokenizer.from_file(path), end_id, cached_words
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        names = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(names.values()) + 1, bool)
        self.closes[[i for name, i in names.items() if suffix and name.endswith(suffix)]] = True
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {"": 0}
        self.length, self.ids = np.array([0, 1]), np.array([self.end_id], np.int32)  # the second entry ends a text

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each word, and all ids end to end.

        Words of letters, perhaps with punctuation after them, go through the
        tokenizer many at a time: their ends show by the tokens that close a
        word, one for the letters and one for the punctuation. Should these not
        add up, and for all other words, each word is encoded alone.
        """
        stems = [w.rstrip(MARKS) for w in words]
        plain = np.fromiter(map(str.isalpha, stems), bool, len(words))
        length, parts = np.zeros(len(words), np.int64), []
        at = np.flatnonzero(plain)
        closing = 1 + np.fromiter((stems[i] != words[i] for i in at), np.int64, len(at))
        for k in range(0, len(at), 5000):
            some, ends = at[k : k + 5000], np.cumsum(closing[k : k + 5000])
            ids = np.array(self.tokenizer.encode_batch_fast(
                [" ".join([words[i] for i in some])], add_special_tokens=False)[0].ids, np.int32)
            closed = np.flatnonzero(self.closes[ids])
            if len(closed) == ends[-1] and closed[-1] == len(ids) - 1:
                length[some] = np.diff(closed[ends - 1], prepend=-1)
                parts.append(ids)
            else:
                plain[some] = False
        alone = np.flatnonzero(~plain)
        found = [e.ids for e in self.tokenizer.encode_batch_fast([words[i] for i in alone], add_special_tokens=False)]
        length[alone] = [len(x) for x in found]
        order = np.concatenate([np.flatnonzero(plain), alone])
        ids = np.concatenate([*parts, np.fromiter(chain.from_iterable(found), np.int32)])
        n = length[order]
        first = np.zeros(len(words), np.int64)
        first[order] = np.cumsum(n) - n
        begins = np.cumsum(length) - length
        return length, ids[np.repeat(first - begins, length) + np.arange(len(ids))]

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """A list of ids for each text, the end id last; null counts as empty."""
        split = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [w for w in words if w not in self.known]
        if len(self.known) >= self.most and 2 * len(new) > len(words):
            self.forget()
            new = [w for w in words if w]
        length, ids = (np.concatenate(x) for x in zip((self.length, self.ids), self.encode(new)))
        known = self.known
        if len(known) < self.most:
            self.length, self.ids = length, ids
        first_new = len(length) - len(new)
        own = dict(zip(new, range(first_new, len(length))))
        at_word = np.fromiter((own[w] if w in own else known[w] for w in words), np.int64, len(words))
        if self.ids is ids:
            known.update(own)
        offsets = split.offsets.to_numpy() - split.offsets[0].as_py()
        order = np.insert(at_word[coded.indices.to_numpy(zero_copy_only=False)], offsets[1:], 1)
        n = length[order]
        ends = np.cumsum(n)
        first = np.cumsum(length) - length
        at = np.repeat(first[order] - (ends - n), n) + np.arange(n.sum())
        bounds = np.concatenate([[0], ends[offsets[1:] + np.arange(len(texts))]])
        return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids[at]))


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1, id_col: str = "doc_id",
                 text_col: str = "text", row_group_bytes: int = 32 << 20, cached_words: int = CACHED_WORDS,
                 order: list[str] | None = None) -> None:
    """Writes (doc_id, n_tokens, ids) under ``path``, documents in ascending ``order``, by default of their ids.

    ``tokenizer`` is a file path every executor can read; a relative one is
    looked up in the folder that TOKENIZER_DIR names there. Null texts are
    empty and get the end id alone. Repeated and null ids keep their rows,
    nulls first. A task holds about 100 MB of its own and 100 MB for
    every 200,000 ``cached_words``; fewer take more CPU time.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = WordEncoder(os.path.join(os.environ.get("TOKENIZER_DIR", ""), tokenizer), end_id, cached_words)
        rows = max(1, cached_words // 500)
        for b in batches:
            for at in range(0, len(b), rows):
                part = b.slice(at, rows)
                ids = encode(part.column(1))
                yield pa.RecordBatch.from_arrays([part.column(0), pc.list_value_length(ids), ids],
                                                 ["doc_id", "n_tokens", "ids"])

    keys = order or [id_col]
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                       F.struct(*(F.col(c) for c in keys)).alias("place"))
    ordered = rows.repartitionByRange("place").sortWithinPartitions("place").select("doc_id", "text")
    ordered.mapInArrow(encoded, "doc_id long, n_tokens int, ids array<int>").write.options(**{
        "parquet.block.size": str(row_group_bytes), "parquet.page.size": str(256 << 10),
        "parquet.enable.dictionary": "true", "parquet.dictionary.page.size": str(1 << 20)}).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of the documents stored at ``path``.

    ``start`` counts the ids of all documents before; ``ids_crc32`` covers the
    ids as little-endian unsigned 32-bit numbers. Files follow one another by
    number, so a document's start is its file's start plus what precedes it
    there.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids = b.column(3)
            raw, ends = ids.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False), ids.offsets.to_numpy()
            crc = [zlib.crc32(raw[i:j]) for i, j in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [*b.columns[:3], pa.array(np.diff(ends).astype(np.int64)), pa.array(crc, pa.int64())],
                ["file", "row", "doc_id", "n_tokens", "ids_crc32"])

    stored = spark.read.schema("doc_id long, n_tokens int, ids array<int>").parquet(path)
    file = F.element_at(F.split("_metadata.file_name", "-"), 2).cast("long").alias("file")  # the writer's partition number
    rows = stored.select(file, F.col("_metadata.row_index").alias("row"), "doc_id", "ids").mapInArrow(
        digests, "file long, row long, doc_id long, n_tokens long, ids_crc32 long")
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored.groupBy(file).agg(F.sum("n_tokens").alias("n")).select(
        "file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("file_start"))
    within = Window.partitionBy("file").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    return rows.join(starts, "file").select(
        "doc_id", (F.col("file_start") + F.coalesce(F.sum("n_tokens").over(within), F.lit(0))).alias("start"),
        "n_tokens", "ids_crc32")


def tokenize_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, path: str | None = None,
                       cached_words: int = CACHED_WORDS, order: list[str] | None = None) -> DataFrame:
    """Writes the documents' tokens (to a new folder unless ``path`` is given)
    and returns what ``read_tokens`` finds there."""
    spark = docs.sparkSession
    path = path or work_dir(spark, "tokens")
    write_tokens(docs, path, tokenizer, end_id, cached_words=cached_words, order=order)
    return read_tokens(spark, path)
