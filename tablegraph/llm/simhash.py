"""SimHash near-duplicates found through Golay-code fuzzy keys.

A 64-bit fingerprint is cut into three segments of at most 22 bits. If two
fingerprints differ in at most two bits, one segment is free of errors and the
segment after it has at most two. The binary Golay code [23, 12, 7] makes the
second fact a key: the codewords within distance four of a 23-bit word number
one or six, and two words at distance two or less always share one of them. An
exact segment together with such a codeword index is therefore a key on which
every pair that must link meets at least once. Pairs that meet are verified by
their bit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegraph.llm.common import stored
from tablegraph.operators.algorithms import component_labels

GENERATOR = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
MAX_PAIRED = 32


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """SimHash of the word shingles of ``text`` as a signed 64-bit number.

    A-Z count as a-z, words stand between ASCII white space. A text shorter
    than one shingle is one shingle; without words the fingerprint is zero.
    """
    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    grams = map(b" ".join, zip(*(words[k:] for k in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(seed)), dtype="<u8", count=n)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, n, 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def _remainder(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit polynomials divided by the generator."""
    left = words.copy()
    for bit in range(22, 10, -1):
        left = np.where(left >> bit & 1, left ^ (GENERATOR << (bit - 11)), left)
    return left


def _coset_leaders() -> np.ndarray:
    """For each remainder the error of at most three bits that causes it."""
    bits = [1 << k for k in range(23)]
    errors = [0, *bits]
    errors += [a | b for i, a in enumerate(bits) for b in bits[:i]]
    errors += [a | b | c for i, a in enumerate(bits) for j, b in enumerate(bits[:i]) for c in bits[:j]]
    out = np.zeros(2048, dtype=np.int64)
    out[_remainder(np.array(errors))] = errors
    return out


def codeword_indices(words: np.ndarray) -> np.ndarray:
    """(len(words), 24) indices of codewords within distance four, with repeats.

    A codeword at distance four is the nearest one after the right bit flip, so
    decoding the word and its 23 neighbours finds one or six different indices.
    """
    near = words[:, None] ^ np.array([0, *(1 << k for k in range(23))])
    return (near ^ _coset_leaders()[_remainder(near)]) >> 11


def fuzzy_keys(prints: np.ndarray) -> list[np.ndarray]:
    """Keys of each fingerprint; any two at distance two or less share a key."""
    bits = prints.astype("<i8").view("<u8")
    parts = [((bits >> np.uint64(at)) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    keys = np.concatenate(
        [k << 40 | parts[k][:, None] << 12 | codeword_indices(parts[(k + 1) % 3]) for k in range(3)], axis=1)
    return [np.unique(row) for row in keys]


def _links(prints: DataFrame, max_distance: int) -> DataFrame:
    """(a, b): links that connect all fingerprints within one or two bits.

    Keys shared by few fingerprints give verified pairs. Fingerprints that meet
    in larger groups are linked without listing pairs: each names itself and
    its 64 one-bit neighbours, and all that name the same word are within two
    bits of each other, so a star to the smallest of them is enough. For links
    of one bit, a word counts only if it is a fingerprint, and is the centre.
    """

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for at in range(0, len(b), 2000):
                p = b["print"].to_numpy()[at : at + 2000]
                keys = fuzzy_keys(p)
                yield pd.DataFrame({"print": np.repeat(p, [len(k) for k in keys]), "key": np.concatenate(keys)})

    keys = prints.mapInPandas(keyed, "print long, key long")
    keys = stored(keys, "simhash-keys")
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    met = stored(keys.join(shared, "key"), "simhash-met")
    few = met.where(F.col("n") <= MAX_PAIRED)
    other = few.select("key", F.col("print").alias("b"))
    pairs = few.select("key", F.col("print").alias("a")).join(other, "key").where(
        (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)).select("a", "b")
    crowded = met.where(F.col("n") > MAX_PAIRED).select("print").distinct()
    flips = F.array(F.lit(0).cast("long"), *(F.lit(v - (1 << 64) if v >> 63 else v) for v in (1 << k for k in range(64))))
    named = crowded.select("print", F.explode(flips).alias("flip")).select(
        "print", "flip", F.col("print").bitwiseXOR(F.col("flip")).alias("word"))
    if max_distance == 1:
        centre = crowded.select(F.col("print").alias("word"), F.col("print").alias("a"))
        stars = named.where("flip <> 0").join(centre, "word").select("a", F.col("print").alias("b"))
        return pairs.unionByName(stars).distinct()
    centre = named.groupBy("word").agg(F.min("print").alias("a"), F.max("print").alias("z")).where("a < z")
    stars = named.join(centre, "word").where(F.col("a") < F.col("print")).select("a", F.col("print").alias("b"))
    return pairs.unionByName(stars).distinct()


def simhash_groups(docs: DataFrame, shingle: int = 3, max_distance: int = 2, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id): one row per document.

    ``component_id`` is the smallest id reachable over links of at most
    ``max_distance`` (0 to 2) differing bits. Null and blank texts have the
    fingerprint zero and link like any other; repeated rows each keep a row; a
    null id is carried but never names a group that has another id. Other
    columns are ignored. An empty table gives an empty result.
    """
    if max_distance not in (0, 1, 2):
        raise ValueError("the Golay keys guarantee links of at most two bits")

    @F.pandas_udf("long")
    def printed(text: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in text], dtype="int64")

    marked = stored(docs.select(F.col(id_col).alias("doc_id"), printed(text_col).alias("print")), "simhash-prints")
    prints = stored(marked.groupBy("print").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    if max_distance:
        links = stored(_links(prints.select("print"), max_distance), "simhash-links")
        groups = component_labels(links).withColumnRenamed("key", "print")
        placed = prints.join(groups, "print", "left").withColumn("component", F.coalesce("component", "print"))
        firsts = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
        ids = placed.join(firsts, "component").select("print", "component_id")
    else:
        ids = prints.withColumnRenamed("first_id", "component_id")
    return marked.join(stored(ids, "simhash-groups"), "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
