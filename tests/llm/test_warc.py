import hashlib
import time
from collections import Counter

import pytest

from tessera.llm import warc

SCHEMA = "page_id long, url string, html string, digest string"


def test_round_trip(spark, scratch):
    long = "é<p>\r\n\r\n" * 300
    payloads = [None, "", "a", "a", "\r\n\r\n", "x\r\n", "y\r\n\r", long, long, long + "\r\n", "z" * 999, "z" * 999,
                "q" * 1000, "q" * 1000, "WARC/1.1\r\n\r\n"]
    rows = [(i, f"http://host/{i}\r\n", p, "clash") for i, p in enumerate(payloads)]
    rows += [(None, None, "no id", "clash"), rows[2], rows[8]]
    pages = spark.createDataFrame(rows, SCHEMA)
    warc.write_archives(pages, f"{scratch}/archive", chunk=100)
    chunks = warc.read_archives(spark, f"{scratch}/archive").collect()
    last = [c for c in chunks if c.is_last]
    assert len(last) == len(rows)
    original = {7: 8, 12: 13}
    expected = Counter()
    for page, _, html, _ in rows:
        data = (html or "").encode()
        expected[page, len(data), hashlib.sha1(data).hexdigest(),
                 "revisit" if page in original else "response", original.get(page)] += 1
    assert Counter((c.page_id, c.payload_bytes, c.payload_digest, c.record_type, c.refers_to) for c in last) == expected
    assert max(len(c.data) for c in chunks) <= 200
    parts = sorted((c.chunk, bytes(c.data)) for c in chunks if c.page_id == 9)
    assert len(parts) > 10 and b"".join(p for _, p in parts) == payloads[9].encode()


def test_empty_table(spark, scratch):
    warc.write_archives(spark.createDataFrame([], SCHEMA), f"{scratch}/none")
    assert warc.read_archives(spark, f"{scratch}/none").count() == 0


@pytest.mark.parametrize("html", ["", "abc", "abc\r\n", "\r\n", "\r\n\r\n", "\r\n\r\n\r\n", "a\r\n\r", "a\n\r\n", "\n"])
def test_archive_of_one_page(spark, scratch, html):
    warc.write_archives(spark.createDataFrame([(1, "u", html, "")], SCHEMA), f"{scratch}/one")
    assert [bytes(r.data).decode() for r in warc.read_archives(spark, f"{scratch}/one").collect()] == [html]


def test_blank_lines_take_no_more_time_than_text():
    data = b"\r\n\r\n" * 500_000
    pieces = [b"WARC/1.1\r\nContent-Length: %d" % len(data), *(data + warc.END).split(warc.END)[:-1]] * 2
    start = time.time()
    assert [c for _, c in warc.parse(iter(pieces))] == [data, data]
    assert time.time() - start < 10


def test_cut_archive_is_an_error():
    with pytest.raises(ValueError):
        list(warc.parse(iter([b"WARC/1.1\r\nContent-Length: 50", b"short"])))
