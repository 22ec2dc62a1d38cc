"""Archives read back as written, whole and by place."""

from __future__ import annotations

import base64
import hashlib

import zstandard

from ledgerlens.llm import warc
from ledgerlens.session import fresh_dir

# Pages made up for the test: copies, empty and null html, a null key and a long page.
PAGES = [
    (1, "http://a.example/x y", "<p>same</p>"),
    (2, None, "<p>same</p>"),
    (9, "http://b.example/", "<p>same</p>"),
    (4, "http://c.example/", None),
    (5, "http://c.example/", ""),
    (None, "http://d.example/", "WARC/1.1\r\n\r\nContent-Length: 3\r\n\r\n"),
    (7, "http://e.example/é", "é" * 3_000_000),
]


def test_round_trip_and_revisits(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    path = fresh_dir(spark, "archives")
    warc.write_archives(pages, path)
    found = {r.record_id: r for r in warc.read_archives(spark, path).collect()}
    assert len(found) == len(PAGES)
    for key, url, html in PAGES:
        row, payload = found[f"urn:page:{'' if key is None else key}"], (html or "").encode()
        assert row.payload_bytes == len(payload) and row.target_uri == url
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        response = {1: 9, 2: 9, 4: 5}.get(key)
        assert row.refers_to == (response and f"urn:page:{response}")
        assert row.payload == (None if response else payload)

    index = warc.read_archives(spark, path, payloads=False)
    chosen = warc.read_records(spark, path, index.where("record_id in ('urn:page:7', 'urn:page:2')")).collect()
    assert sorted((r.record_id, r.payload_bytes) for r in chosen) == [("urn:page:2", 11), ("urn:page:7", 6_000_000)]


def test_bundles_are_seekable_and_plain_zstandard():
    records = [warc.record(f"urn:page:{i}", None, b"x" * 700) for i in range(50)]
    data = warc.bundle(records, frame_bytes=5000)
    frames = warc.frame_table(data)
    assert len(frames) > 5
    assert b"".join(warc.read_frame(data, *f) for f in frames) == b"".join(records)
    with zstandard.ZstdDecompressor().stream_reader(data, read_across_frames=True) as reader:
        assert reader.read() == b"".join(records)


def test_no_pages(spark):
    path = fresh_dir(spark, "archives")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert warc.read_archives(spark, path).count() == 0
