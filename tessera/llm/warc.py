"""Web pages written to WARC archives and read back, a chunk at a time.

Payloads travel as rows of record id and chunk number. A long payload becomes a
first record and continuation records, as the format provides, so no row or
buffer ever holds more than a chunk beside the table's own value. Digests grow
with the chunks. Archives are written and read by Spark's text files with the
record separator as line end, so they may lie in any store that Spark reaches.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.storage import corpus_table
from tessera.sources.workspace import run_folder

CHUNK_CHARACTERS = 1 << 20
REVISIT_BYTES = 1000
END = b"\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK_SCHEMA = ("page_id long, url string, record_type string, refers_to long, "
                "chunk int, is_last boolean, data binary, payload_bytes long, payload_digest string")


def with_originals(pages: DataFrame, revisit_bytes: int = REVISIT_BYTES) -> DataFrame:
    """Add size, digest and ``original``: of equal large payloads, the largest page_id."""
    payload = F.coalesce("html", F.lit(""))
    sized = pages.select("page_id", "url", payload.alias("html"), F.octet_length(payload).cast("long").alias("size"),
                         F.sha1(payload).alias("digest"))
    originals = (sized.filter(F.col("size") >= revisit_bytes).groupBy("digest").agg(
        F.max("page_id").alias("original"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    return sized.join(originals, "digest", "left")


def _header(kind: str, fields: list[tuple[str, object]], length: int) -> str:
    lines = ["WARC/1.1", f"WARC-Type: {kind}", *(f"{k}: {v}" for k, v in fields if v is not None), f"Content-Length: {length}"]
    return "\r\n".join(lines) + "\r\n\r\n"


def write_archives(pages: DataFrame, path: str, chunk: int = CHUNK_CHARACTERS) -> None:
    """Write one WARC record per page (page_id, url, html) to gzip files in the new folder ``path``."""
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                page, url, html, size, digest, original = (c[row].as_py() for c in batch.columns)
                revisit = original is not None and page != original
                payload = "" if revisit else html
                # Line breaks would end a header field.
                fields = [("WARC-Target-URI", url and re.sub(r"[\r\n]", "", url)), ("Page-Id", page),
                          ("WARC-Payload-Digest", f"sha1:{digest}"), ("Payload-Length", size)]
                if revisit:
                    fields += [("WARC-Profile", PROFILE), ("Refers-To-Page-Id", original)]
                parts = max(1, -(-len(payload) // chunk))
                for part in range(parts):
                    text = payload[part * chunk:(part + 1) * chunk]
                    own = fields if part == 0 else [("Page-Id", page)]
                    if parts > 1:
                        own = own + [("WARC-Segment-Number", part + 1)]
                        if part == parts - 1:
                            own = own + [("WARC-Segment-Total-Length", size)]
                    kind = "continuation" if part else "revisit" if revisit else "response"
                    record = _header(kind, own, len(text.encode())) + text
                    yield pa.RecordBatch.from_arrays([pa.array([record])], ["value"])

    (with_originals(pages).select("page_id", "url", "html", "size", "digest", "original")
     .mapInArrow(records, "value string").write.option("lineSep", END.decode()).option("compression", "gzip").text(path))


def parse(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Records of an archive, given as the pieces between its blank lines: (header fields, content).

    A blank line inside a content splits it; its length in the header tells what belongs together.
    """
    fields, length, held, size = None, 0, [], 0
    for piece in pieces:
        if fields is not None:
            if held:
                held.append(END)
            held.append(piece)
            size += len(piece) + len(END) * (len(held) > 1)
            # The blank line that ends a record may be the one that ended this piece, or lie within what is held.
            if size != length and size < length + len(END):
                continue
            content = b"".join(held)
            yield fields, content[:length]
            piece = content[length + len(END):]
            fields = None
            if not piece:
                continue
        fields = dict(line.split(": ", 1) for line in piece.decode().split("\r\n")[1:])
        length, held, size = int(fields["Content-Length"]), [], 0
    if fields is not None:
        raise ValueError("an archive ends within a record")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The archives' payloads as chunk rows, in the columns of ``CHUNK_SCHEMA``.

    ``payload_bytes`` and ``payload_digest`` cover the payload up to and with the
    row's chunk; on the last chunk they are those of the whole. A revisit has
    one chunk without data that states the size and digest of the payload it
    repeats. A payload that doesn't match the digest stored with it is an error.
    """
    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first: dict[str, str] = {}
        digest, size, chunk = hashlib.sha1(), 0, 0
        for fields, data in parse(p.as_py().encode() for batch in batches for p in batch.column(0)):
            kind = fields["WARC-Type"]
            if kind != "continuation":
                first, digest, size, chunk = fields, hashlib.sha1(), 0, 0
            digest.update(data)
            size += len(data)
            stated = int(first["Payload-Length"]), first["WARC-Payload-Digest"].removeprefix("sha1:")
            repeated = first["WARC-Type"] == "revisit"
            last = repeated or size == stated[0]
            so_far = stated if repeated else (size, digest.hexdigest())
            if last and so_far != stated:
                raise ValueError(f"payload of page {first.get('Page-Id')} doesn't match its digest")
            number = lambda name: int(first[name]) if name in first else None
            yield pa.RecordBatch.from_pylist([{
                "page_id": number("Page-Id"), "url": first.get("WARC-Target-URI"), "record_type": first["WARC-Type"],
                "refers_to": number("Refers-To-Page-Id"), "chunk": chunk, "is_last": last, "data": data,
                "payload_bytes": so_far[0], "payload_digest": so_far[1]}], schema=pa.schema([
                    ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                    ("chunk", pa.int32()), ("is_last", pa.bool_()), ("data", pa.binary()),
                    ("payload_bytes", pa.int64()), ("payload_digest", pa.string())]))
            chunk += 1

    return spark.read.option("lineSep", END.decode()).text(path).mapInArrow(chunks, CHUNK_SCHEMA)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, read the archives back and report each page's record.

    Pages without html have an empty payload. Repeated rows of the page that
    others revisit are responses, too; a page without id never is referred to.
    """
    path = run_folder(spark, "warc")
    write_archives(corpus_table(spark, root, "pages"), path)
    return (read_archives(spark, path).filter("is_last")
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))
