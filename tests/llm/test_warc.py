"""Archives give back every page, whatever its content, and store repeated payloads once."""

from __future__ import annotations

import hashlib

import pytest

from recordflow.llm.warc import archived_pages, read_archives, write_archives
from recordflow.sources.tables import read_table


def plain_records(pages, least=1000):
    payload = [(r.page_id, (r.html or "").encode()) for r in pages]
    largest: dict[bytes, int] = {}
    for page, data in payload:
        if page is not None:
            largest[data] = max(page, largest.get(data, page))
    out = []
    for page, data in payload:
        first = largest.get(data) if len(data) >= least else None
        refers = first if first is not None and first != page else None
        out.append((page, len(data), hashlib.sha1(data).hexdigest(),
                    "response" if refers is None else "revisit", refers))
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_every_page(spark, request, folder):
    path = request.getfixturevalue(folder)
    got = archived_pages(spark, path).collect()
    assert sorted(map(tuple, got), key=repr) == plain_records(read_table(spark, path, "pages").collect())


def test_round_trip_of_odd_payloads(spark):
    # Made up: payloads that look like parts of an archive, and repeated ones.
    odd = ["", None, "\r\n", "\r\n\r\n", "x\r\n\r\n\r\n", "WARC/1.1\r\nWARC-Type: response\r\n\r\nhi\r\n\r\n",
           "WARC-Warcinfo-ID: <urn:uuid:0>\r\n", "é" * 700, "é" * 700, "long " * 50_000, "long " * 50_000]
    rows = [(i, f"http://x/{i}\r\nX: 1", html) for i, html in enumerate(odd)]
    rows += [(None, None, "é" * 700), (8, "again", "é" * 700), (-3, "u", "k" * 1000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    path = write_archives(pages)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for splits in (size, "1000"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", splits)
        got = read_archives(spark, path).collect()
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        short = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got]
        assert sorted(short, key=repr) == plain_records(pages.collect())
        html = {r.page_id: r.html for r in got if r.record_type == "response"}
        assert html == {i: h or "" for i, _, h in rows if i in html} and len(html) == 10
    none = write_archives(pages.limit(0))
    assert read_archives(spark, none).count() == 0


def test_archives_of_several_runs_and_writers_in_one_folder(spark):
    """Made up: two runs, and a file of another writer whose payload holds a whole record."""
    def page(n, text):
        return (n, f"http://x/{n}", text)
    first = spark.createDataFrame([page(n, f"a{n}") for n in range(5)], "page_id long, url string, html string")
    second = spark.createDataFrame([page(n, "b" * n) for n in range(5, 9)] + [page(9, INNER)], first.schema)
    folder = write_archives(first)
    for row in spark.read.text(write_archives(second), wholetext=True).union(
            spark.createDataFrame([(OTHER,)], "value string")).collect():
        spark.createDataFrame([row]).coalesce(1).write.mode("append").option("lineSep", "\r\n\r\n").text(folder)
    got = {(r.page_id, r.url): r.html for r in read_archives(spark, folder).collect()}
    want = {(r.page_id, r.url): r.html for r in first.union(second).collect()}
    assert got == want | {(None, "http://other"): INNER, (None, "http://last"): "z"}


INNER = "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.0\r\n\r\n"
OTHER = "\r\n\r\n".join(
    f"WARC/1.0\r\ncontent-length: {len(html) + 19}\r\nWARC-Target-URI: {url}\r\nWARC-Type: response\r\n\r\n"
    f"HTTP/1.1 200 OK\r\n\r\n{html}" for url, html in (("http://other", INNER), ("http://last", "z")))
