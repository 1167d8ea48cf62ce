"""Ranked lexical search that scores each different bag of words once.

A score depends only on how often a document has the query's terms and on its
length class m. So documents are reduced to the vocabulary of the queries, and
those with equal term counts and equal m form a class. Classes are scored, and
the best ones expand into their documents by ascending id. Scores are integers,
so ties are real ties.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablegraph.llm.common import stored

#: Letters, digits and all characters outside ASCII make terms; A-Z are lower-cased.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
#: Distinct terms of all queries of one block, which every task holds.
BLOCK_TERMS = 200_000
#: Term counts of the classes that are scored together.
BLOCK_CELLS = 4_000_000
NO_ID = -(1 << 63)


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The terms of all texts end to end, and the place after each text's last one."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = data.to_pybytes()[offsets[0] : offsets[-1]].translate(TERM_BYTES) if data else b""
    plain = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer((offsets - offsets[0]).tobytes()), pa.py_buffer(raw))
    parts = pc.ascii_split_whitespace(plain)
    terms = parts.flatten()
    real = pc.not_equal(terms, "").to_numpy(zero_copy_only=False)
    ends = np.concatenate([[0], np.cumsum(real)])[parts.offsets.to_numpy()[1:] - parts.offsets[0].as_py()]
    return terms.filter(pa.array(real)), ends


def count_terms(docs: DataFrame, vocabulary: list[str], id_col: str, text_col: str) -> DataFrame:
    """(doc_id, n, terms, counts) for each document that has terms.

    ``n`` counts all of its terms; ``terms`` are the places in ``vocabulary`` of
    those found there, ascending, and ``counts`` how often each occurs.
    """
    known = pa.array(vocabulary, pa.large_string())

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            terms, ends = split_terms(b.column(1))
            n = np.diff(ends, prepend=0)
            coded = terms.dictionary_encode()
            place = pc.fill_null(pc.index_in(coded.dictionary, known), -1).to_numpy(zero_copy_only=False)
            place = place[coded.indices.to_numpy(zero_copy_only=False)].astype(np.int64)
            cells = (np.repeat(np.arange(len(b)), n) * len(known) + place)[place >= 0]
            cells, counts = np.unique(cells, return_counts=True)
            bounds = np.searchsorted(cells, np.arange(len(b) + 1) * len(known)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(bounds), pa.array(v.astype(np.int32)))
                     for v in (cells % max(1, len(known)), counts)]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(n), *lists], ["doc_id", "n", "terms", "counts"]).filter(
                pa.array(n > 0))

    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(counted, "doc_id long, n long, terms array<int>, counts array<int>")


def bag_classes(counted: DataFrame, members: int) -> DataFrame:
    """(m, terms, counts, doc_ids): one row per class with query terms.

    ``counted`` has an ``m`` for each document. Documents meet by a hash of
    their bag, and equal hashes are verified by comparing the bags themselves.
    ``doc_ids`` are the smallest ids of the class, as many as a ranking can show.
    """
    bag = ["code", "m", "terms", "counts"]
    by_id = Window.partitionBy(*bag).orderBy("doc_id")
    rows = counted.where("size(terms) > 0").withColumn("code", F.xxhash64("m", "terms", "counts"))
    first = rows.select(*bag, "doc_id", F.row_number().over(by_id).alias("place")).where(F.col("place") <= members)
    return first.groupBy(*bag).agg(F.array_sort(F.collect_list("doc_id")).alias("doc_ids")).drop("code")


def _best(classes: DataFrame, queries: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray, top: int) -> DataFrame:
    """(query, score, doc_id): the best documents of each block of classes."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = max(1, BLOCK_CELLS // max(1, len(weights)))
        for whole in batches:
            for at in range(0, len(whole), size):
                b = whole.slice(at, size)
                m, ids = b.column(0).to_numpy(), b.column(3)
                tf = b.column(2).flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                term = b.column(1).flatten().to_numpy(zero_copy_only=False)
                row = np.repeat(np.arange(len(b)), pc.list_value_length(b.column(1)).to_numpy())
                parts = np.zeros((len(weights), len(b)), np.int64)
                parts[term, row] = weights[term] * (1_000_000_000 * tf // (1000 * tf + 12 * m[row]))
                by_id = np.argsort(pc.list_element(ids, 0).to_numpy(), kind="stable")
                parts = parts[:, by_id]
                out = [[], [], []]
                for q, (terms, times) in enumerate(queries):
                    scores = times @ parts[terms]
                    best = np.argsort(-scores, kind="stable")[:top]
                    best = best[scores[best] > 0]
                    docs = ids.take(pa.array(by_id[best]))
                    n = pc.list_value_length(docs).to_numpy()
                    for column, values in zip(out, (np.full(n.sum(), q), np.repeat(scores[best], n), docs.flatten().to_numpy())):
                        column.append(values)
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in out], ["query", "score", "doc_id"])

    return classes.select("m", "terms", "counts", "doc_ids").mapInArrow(scored, "query long, score long, doc_id long")


def _search_block(docs: DataFrame, items: list, kind: str, top: int, id_col: str, text_col: str) -> DataFrame:
    """(item_id, rank, doc_id, score) for the queries ``items``, whose ids are of type ``kind``."""
    spark = docs.sparkSession
    vocabulary = sorted({t for i in items for t in i.terms})
    place = {t: k for k, t in enumerate(vocabulary)}
    queries = [tuple(np.unique([place[t] for t in i.terms], return_counts=True)) for i in items]
    counted = stored(count_terms(docs, vocabulary, id_col, text_col), "term-counts")
    n_docs, n_terms = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    having = np.zeros(len(vocabulary))
    for r in counted.select(F.explode("terms").alias("t")).groupBy("t").count().collect():  # one row per query term
        having[r.t] = r["count"]
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * having + 1))).astype(np.int64)
    m = F.lit(75) + F.expr(f"25 * n * {n_docs}L div {max(1, n_terms)}L")
    classes = stored(bag_classes(counted.withColumn("m", m), top), "bag-classes")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = _best(classes, queries, weights, top).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    names = spark.createDataFrame([(k, i.item_id) for k, i in enumerate(items)], f"query long, item_id {kind}")
    return ranked.join(names, "query").select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")


def search_documents(docs: DataFrame, queries: DataFrame, top: int = 20, id_col: str = "doc_id", text_col: str = "text",
                     query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` best documents for each query.

    A document's score sums, over the query's terms with repeats, the term's
    weight times its saturated count. Only scores above 0 count, and equal ones
    rank by ascending id, null first. Each row of ``queries`` is a query of its
    own, and each row of ``docs`` a document. Texts that are null or have no
    terms find nothing and are not found. Queries are searched in blocks whose
    terms every task can hold; each block reads all documents.
    """
    spark = docs.sparkSession
    kind = queries.schema[query_id].dataType.simpleString()

    def terms_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            terms, ends = split_terms(b.column(1))
            lists = pa.LargeListArray.from_arrays(pa.array(np.append(0, ends)), terms).cast(pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([b.column(0), lists], ["item_id", "terms"])

    asked = queries.select(F.col(query_id).alias("item_id"), F.col(query_text).alias("text")).mapInArrow(
        terms_of, f"item_id {kind}, terms array<string>").where("size(terms) > 0")
    asked = stored(asked, "queries")
    blocks = 1 + (asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // BLOCK_TERMS
    found = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    for k in range(blocks):
        items = asked.where(F.pmod(F.xxhash64("item_id", "terms"), F.lit(blocks)) == k).collect()  # about BLOCK_TERMS terms
        if items:
            found = found.union(_search_block(docs, items, kind, top, id_col, text_col))
    return found
