"""Exact round trips through the content-addressed archive."""

from __future__ import annotations

import hashlib

import pytest

from tessera.llm.archive import archived_pages, page_records, read_headers, read_payloads, restore_records, write_archive

LONG = "é" * 60


@pytest.fixture
def pages(spark):
    rows = [(5, "http://a\r\nX: y", LONG), (3, None, LONG), (4, "u", None), (7, "u", ""), (8, "v", "s"), (9, "w", "s")]
    return spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, payload string")


def test_records_come_back_byte_for_byte(spark, pages, tmp_path):
    records = page_records(pages)
    write_archive(records, str(tmp_path / "a"))
    back = {r.record_id: (bytes(r.record), bytes(r.payload)) for r in restore_records(spark, str(tmp_path / "a")).collect()}
    for r in records.collect():
        block = b"" if b"WARC-Type: revisit" in bytes(r.header) else bytes(r.payload)
        assert back[r.record_id] == (bytes(r.header) + block + b"\r\n\r\n", bytes(r.payload))
        length = int(bytes(r.header).split(b"Content-Length: ")[1].split(b"\r\n")[0])
        assert length == len(block)
    assert len(back) == 6 and read_payloads(spark, str(tmp_path / "a")).count() == 3


def test_only_long_equal_payloads_are_revisited(spark, pages, tmp_path):
    write_archive(page_records(pages), str(tmp_path / "a"))
    got = {r.record_id: (r.record_type, r.refers_to) for r in read_headers(spark, str(tmp_path / "a")).collect()}
    assert got == {5: ("revisit", 3)} | {i: ("response", None) for i in (3, 4, 7, 8, 9)}


def test_damaged_payloads_are_refused(spark, tmp_path):
    damaged = spark.createDataFrame([(1, "00", b"h", b"p")], "record_id long, digest string, header binary, payload binary")
    write_archive(damaged, str(tmp_path / "a"))
    with pytest.raises(Exception, match="damaged payload 00"):
        read_payloads(spark, str(tmp_path / "a")).collect()


def expected_records(html: dict[int, bytes]) -> dict[int, tuple]:
    """Type and reference of every page, by looking for equal payloads among all pages."""
    first = {}
    for page in sorted(html):
        first.setdefault(html[page], page)
    revisit = lambda i: len(html[i]) >= 100 and first[html[i]] != i
    return {i: ("revisit", first[html[i]]) if revisit(i) else ("response", None) for i in html}


@pytest.mark.parametrize("copies", [0, 3])
def test_page_table(spark, small, tmp_path, copies):
    """The page table as it is, and with further pages that repeat some of its payloads."""
    pages = spark.read.parquet(f"{small}/pages.parquet").select("page_id", "url", "html")
    last = pages.agg({"page_id": "max"}).first()[0] + 1
    for i in range(1, copies + 1):
        pages = pages.union(pages.where(f"page_id < 20 * {i}").selectExpr(f"page_id + {last} * {i}", "url", "html"))
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    html = {r.page_id: (r.html or "").encode() for r in pages.collect()}
    got = archived_pages(spark, str(tmp_path)).collect()
    expected = expected_records(html)
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got} == {
        i: (len(h), hashlib.sha256(h).hexdigest(), *expected[i]) for i, h in html.items()}
    assert archived_count(spark, pages.limit(0), tmp_path) == 0


def archived_count(spark, pages, tmp_path) -> int:
    write_archive(page_records(pages), f"{tmp_path}/empty")
    return restore_records(spark, f"{tmp_path}/empty").count()
