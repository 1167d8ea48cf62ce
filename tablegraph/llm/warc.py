"""Web archives: one gzip member for each WARC record, written and read in order.

The reader decompresses piece by piece, takes each record's extent from its
Content-Length and checks its digests, so it holds one record at a time.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegraph.llm.common import stored
from tablegraph.session import work_dir

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_BYTES = 1 << 20


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _head(first: str, fields: dict[str, object]) -> bytes:
    lines = [f"{k}: {' '.join(str(v).split())}" for k, v in fields.items() if v is not None]
    return "\r\n".join([first, *lines, "", ""]).encode("utf-8", "replace")


def pack_record(page_id: str | None, url: str | None, payload: bytes, refers_to: str | None, written: str) -> bytes:
    """A response record, or a revisit of page ``refers_to`` that leaves out the payload."""
    http = _head("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=UTF-8", "Content-Length": len(payload)})
    block = http + (payload if refers_to is None else b"")
    return gzip.compress(_head("WARC/1.1", {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Target-URI": url, "WARC-Date": written,
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else SAME_PAYLOAD,
        "WARC-Payload-Digest": digest(payload), "WARC-Block-Digest": digest(block),
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block),
    }) + block + b"\r\n\r\n", mtime=0)


def _split_head(data: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields by lower-case name, and what follows the blank line."""
    head, blank, rest = data.partition(b"\r\n\r\n")
    if not blank:
        raise ValueError("a header has no end")
    fields = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {k.strip().lower(): v.strip() for k, _, v in fields}, rest


def read_members(stream) -> Iterator[bytes]:
    """The decompressed gzip members of a binary stream, one after another."""
    waiting = b""
    while waiting or (waiting := stream.read(READ_BYTES)):
        member, parts = zlib.decompressobj(wbits=31), []
        while not member.eof:
            waiting = waiting or stream.read(READ_BYTES)
            if not waiting:
                raise ValueError("the archive ends inside a record")
            parts.append(member.decompress(waiting))
            waiting = b""
        waiting = member.unused_data
        yield b"".join(parts)


def read_records(stream) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """(WARC fields, HTTP fields, payload) of each record, its digests verified."""
    for data in read_members(stream):
        fields, rest = _split_head(data)
        size = int(fields["content-length"])
        block = rest[:size]
        if len(block) < size or rest[size:] != b"\r\n\r\n":
            raise ValueError(f"record {fields.get('warc-record-id')} is not as long as it says")
        http, payload = _split_head(block)
        whole = fields["warc-type"] != "revisit"
        if fields["warc-block-digest"] != digest(block) or whole and fields["warc-payload-digest"] != digest(payload):
            raise ValueError(f"record {fields.get('warc-record-id')} does not match its digest")
        yield fields, http, payload


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0, id_col: str = "page_id",
                   url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Writes a record for each page under ``path`` and returns (archive, records).

    Of pages with equal payloads of at least ``min_revisit_bytes``, those with
    the largest id hold it and the others revisit them. A null payload is
    empty. A null id never holds a payload that a page with an id has. ``path``
    is any location that pyarrow's file systems open. Archives of tasks that
    failed are left out of the result.
    """
    written = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                        payload.alias("payload"), F.sha2(payload, 256).alias("same"))
    holders = rows.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("same").agg(
        F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("n")).where("n > 1").select("same", "holder")
    marked = rows.join(stored(holders, "warc-holders"), "same", "left").select(
        "page_id", "url", "payload", F.when(~F.col("page_id").eqNullSafe(F.col("holder")), F.col("holder")).alias("refers_to"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, folder = fs.FileSystem.from_uri(path)
        store.create_dir(folder, recursive=True)
        name, n = f"pages-{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{folder}/{name}", compression=None) as out:
            for b in batches:
                for page_id, url, text, refers_to in zip(b["page_id"], b["url"], b["payload"], b["refers_to"]):
                    out.write(pack_record(page_id, url, text.encode("utf-8", "replace"), refers_to, written))
                    n += 1
        yield pd.DataFrame({"archive": [f"{path}/{name}"], "records": [n]})

    # Ids as text, since pandas would turn long ids beside nulls into floats.
    as_text = marked.withColumns({c: F.col(c).cast("string") for c in ("page_id", "refers_to")})
    return stored(as_text.mapInPandas(write, "archive string, records long"), "warc-archives").where("records > 0")


def read_archives(archives: DataFrame) -> DataFrame:
    """(page_id, url, payload_bytes, payload_digest, record_type, refers_to, payload).

    One row per record of the files named in ``archives``. A revisit has a null
    payload; its size and digest are those of the payload it stands for. A
    damaged record raises an error.
    """

    def page(urn: str | None) -> str | None:
        return urn.strip("<>").rpartition(":")[2] or None if urn else None

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for archive in (a for b in batches for a in b["archive"]):
            store, file = fs.FileSystem.from_uri(archive)
            rows, held = [], 0
            with store.open_input_stream(file, compression=None) as stream:
                for fields, http, payload in read_records(stream):
                    kind = fields["warc-type"]
                    rows.append((page(fields["warc-record-id"]), fields.get("warc-target-uri"), int(http["content-length"]),
                                 fields["warc-payload-digest"].removeprefix("sha1:"), kind,
                                 page(fields.get("warc-refers-to")), payload if kind == "response" else None))
                    held += len(payload)
                    if held > 16 << 20:
                        yield pd.DataFrame(rows, columns=names)
                        rows, held = [], 0
            yield pd.DataFrame(rows, columns=names)

    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
    n = max(1, archives.count())
    found = archives.select("archive").repartition(n, "archive").mapInPandas(
        read, "page_id string, url string, payload_bytes long, payload_digest string, record_type string, "
        "refers_to string, payload binary")
    return found.withColumns({c: F.col(c).cast("long") for c in ("page_id", "refers_to")})


def archive_pages(pages: DataFrame, path: str | None = None) -> DataFrame:
    """Writes ``pages`` as archives, in a new folder unless ``path`` is given, and reads them back."""
    return read_archives(write_archives(pages, path or work_dir(pages.sparkSession, "warc")))
