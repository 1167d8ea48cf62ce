from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from corpus_rows import odd_docs
from tablegraph.llm import tokens
from tokenizers import Tokenizer

FILE = "word_bpe_49k.json"


def test_words_one_by_one_give_the_ids_of_the_whole_text(sf_small):
    texts = pq.read_table(f"{sf_small}/documents.parquet")["text"].to_pylist()[:300]
    texts += ["", None, " a  b\x0bc\x1cd　e f ", "it's we'll 'sx <|endoftext|> x<|startoftext|>y", "é ́ Ǆ İ ß 😀"]
    path = os.path.join(os.environ["TOKENIZER_DIR"], FILE)
    plain = Tokenizer.from_file(path)
    expected = [[*plain.encode(t or "", add_special_tokens=False).ids, 1] for t in texts]
    encode = tokens.WordEncoder(path, 1, cached_words=1000)
    got = [x for at in range(0, len(texts), 50) for x in encode(pa.array(texts[at:at + 50], pa.string())).to_pylist()]
    assert got == expected


def test_files_give_back_offsets_and_checksums(spark, odd_docs, tmp_path):
    path = str(tmp_path / "ids")
    got = tokens.tokenize_documents(odd_docs, FILE, path=path).orderBy("start").collect()
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], FILE))
    rows = sorted(odd_docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id))
    start = 0
    for g, r in zip(got, rows, strict=True):
        ids = np.array([*plain.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4")
        assert (g.doc_id, g.start, g.n_tokens, g.ids_crc32) == (r.doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    meta = [pq.ParquetFile(f).metadata for f in (tmp_path / "ids").glob("*.parquet")]
    ids = next(m for m in meta if m.num_rows).row_group(0).column(2)
    assert ids.has_column_index and ids.has_offset_index and any("DICTIONARY" in e for e in ids.encodings)
    assert tokens.tokenize_documents(odd_docs.limit(0), FILE).count() == 0


def test_files_follow_by_number(spark, tmp_path):
    """Made-up files of one document each, numbered as a very large job would."""
    for k in (99_999, 100_000):
        one = pa.table({"doc_id": [k], "n_tokens": pa.array([k % 7 + 1], pa.int32()), "ids": pa.array([[1] * (k % 7 + 1)], pa.list_(pa.int32()))})
        pq.write_table(one, tmp_path / f"part-{k:05d}-x.parquet")
    got = {r.doc_id: r.start for r in tokens.read_tokens(spark, str(tmp_path)).collect()}
    assert got == {99_999: 0, 100_000: 99_999 % 7 + 1}
