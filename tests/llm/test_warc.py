from __future__ import annotations

import base64
import gzip
import hashlib
import io

import pytest
from tablegraph.llm import warc


def test_pages_come_back_from_their_archives(spark, tmp_path):
    """Made-up pages with repeats, nulls, blank lines and record-like text."""
    html = ["<p>é</p>", None, "", "a\r\n\r\nb", "WARC/1.1\r\n\r\n", "<p>é</p>", "x" * 3_000_000, "a\r\n\r\nb", "<p>é</p>"]
    rows = [(k, f"http://x.example/{k}\r\nX: y", h) for k, h in enumerate(html)] + [(None, None, "alone")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    for least in (0, 9):
        got = {r.page_id: r for r in warc.read_archives(warc.write_archives(pages, f"file://{tmp_path}/{least}", least)).collect()}
        assert len(got) == len(rows)
        for k, _, h in rows:
            data = (h or "").encode()
            same = [i for i, _, other in rows if i is not None and (other or "").encode() == data]
            holder = max(same) if same and len(data) >= least else k
            r = got[k]
            assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
            assert (r.record_type, r.refers_to) == (("response", None) if holder == k else ("revisit", holder))
            assert r.payload == (data if holder == k else None)
    assert warc.archive_pages(pages.limit(0)).count() == 0


def test_damaged_archives_are_refused():
    one = warc.pack_record("1", "http://x.example", b"payload", None, "2025-01-01T00:00:00Z")
    assert len(list(warc.read_records(io.BytesIO(one * 3)))) == 3
    with pytest.raises(ValueError, match="inside a record"):
        list(warc.read_records(io.BytesIO(one[:-9])))
    with pytest.raises(ValueError, match="digest"):
        list(warc.read_records(io.BytesIO(gzip.compress(gzip.decompress(one).replace(b"payload\r", b"Payload\r")))))
    with pytest.raises(ValueError, match="as long"):
        list(warc.read_records(io.BytesIO(gzip.compress(gzip.decompress(one)[:-6] + b"\r\n\r\n"))))
