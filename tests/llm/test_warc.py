"""Web archives: exact round trip, revisits, segments and broken records. All pages are made up."""

import gzip
import hashlib

from storagebench.llm.files import write_file
from storagebench.llm.warc import archive_pages, chunked, dechunk, read_archive, write_archive
from storagebench.session import new_run_dir

PAGES = [
    (None, "http://a/", "x" * 20_000),
    (4, None, "x" * 20_000),
    (3, "http://a/b c\r\nX: 1", "x" * 20_000),
    (1, "", None),
    (2, "http://b/", "é" * 99),
    (5, "http://b/", "é" * 99),
    (6, "http://b/", "short"),
    (7, "http://b/", "short"),
    (8, "http://b/", "WARC/1.1\r\n\r\n0\r\n\r\n" * 900),
]


def test_pages_come_back_whole(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    found = {r.page_id: tuple(r)[1:] for r in archive_pages(pages).collect()}
    for page_id, _, html in PAGES:
        data = (html or "").encode()
        first = min((i for i, _, other in PAGES if i is not None and other == html), default=None)
        again = len(data) >= 100 and page_id != first
        assert found[page_id] == (len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response", first if again else None)
    assert archive_pages(pages.limit(0)).count() == 0


def test_incomplete_records_have_no_payload(spark):
    folder = new_run_dir(spark, "warc-test")
    page = spark.createDataFrame([(1, "http://a/", "".join(map(str, range(9000))))], "page_id long, url string, html string")
    write_archive(page, folder, segment_bytes=5000)
    (name,) = [r.file for r in spark.read.parquet(f"{folder}/_files").collect()]
    data = spark.read.format("binaryFile").load(f"{folder}/{name}").first()["content"]
    records = gzip.decompress(bytes(data)).split(b"WARC/1.1\r\n")[1:]
    assert len(records) > 3
    whole, cut = new_run_dir(spark, "warc-test"), new_run_dir(spark, "warc-test")
    write_file(whole, "a.warc", b"".join(b"WARC/1.1\r\n" + r for r in reversed(records)))
    write_file(cut, "a.warc", b"".join(b"WARC/1.1\r\n" + r for r in records[:1] + records[2:]))
    assert bytes(read_archive(spark, whole).first()["payload"]).decode() == page.first()["html"]
    assert read_archive(spark, cut).first()["payload"] is None


def test_chunked_framing():
    for size in (0, 1, 4096, 10_000):
        assert dechunk(chunked(b"a" * size)) == b"a" * size
    assert dechunk(b"3;name=value\r\nabc\r\n0\r\n\r\n") == b"abc"
    assert dechunk(b"5\r\nabc\r\n0\r\n\r\n") is None and dechunk(b"") is None
