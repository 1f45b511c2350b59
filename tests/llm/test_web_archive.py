"""The archive gives back what was put in. All pages are made up for the test."""

from __future__ import annotations

import base64
import hashlib
import tempfile

import pytest

from ballotbox.llm import web_archive


@pytest.mark.parametrize("least", [0, 3])
def test_round_trip(spark, least):
    html = [None, "", "é", "long page", "é", "long page", "long page", "ab", "ab", "x" * 100_000]
    rows = [(20 - i, f"http://a/{i}\r\nX: y" if i else None, h, "s") for i, h in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, sha256 string")
    archive = web_archive.write_archive(pages, tempfile.mkdtemp() + "/archive", revisit_from=least)
    got = {r.page_id: tuple(r)[1:] for r in web_archive.read_records(spark, archive).collect()}
    payload = {p: (h or "").encode() for p, _, h, _ in rows}
    first = {}
    for p in sorted(payload):
        first.setdefault(payload[p], p)
    revisit = {p for p, x in payload.items() if len(x) >= least and first[x] != p}
    assert got == {
        p: (len(x), base64.b32encode(hashlib.sha1(x).digest()).decode(), "revisit" if p in revisit else "response", first[x] if p in revisit else None)
        for p, x in payload.items()}
    assert spark.read.parquet(archive.payloads).count() == len(first)
    for r in web_archive.restore(spark, archive).collect():
        head, _, body = bytes(r.record).partition(b"\r\n\r\n")
        assert head.startswith(b"WARC/1.1\r\nWARC-Type: re")
        assert body == (b"" if r.page_id in revisit else payload[r.page_id]) + b"\r\n\r\n"
        assert f"Content-Length: {len(body) - 4}".encode() in head


def test_damage_is_noticed_and_empty_table(spark):
    pages = spark.createDataFrame([(1, "u", "a"), (1, "u", "a")], "page_id long, url string, html string")
    archive = web_archive.write_archive(pages, tempfile.mkdtemp() + "/archive")
    assert sorted(r.record_type for r in web_archive.read_records(spark, archive).collect()) == ["response", "revisit"]
    spark.sql("SELECT 'no digest' AS sha256, encode('a', 'UTF-8') AS payload").write.mode("append").parquet(archive.payloads)
    with pytest.raises(Exception, match="damaged payload"):
        web_archive.read_payloads(spark, archive).collect()
    empty = web_archive.write_archive(pages.limit(0), tempfile.mkdtemp() + "/archive")
    assert web_archive.read_records(spark, empty).count() == 0


@pytest.mark.parametrize("change", ["replace(header, 'Content-Length: 5', 'Content-Length: 6')", "replace(header, 'sha1:', 'sha1:A')", "header"])
def test_headers_must_fit_their_payloads(spark, change):
    """One header is deliberately damaged, or left without its payload."""
    pages = spark.createDataFrame([(1, "u", "a"), (2, "u", "other")], "page_id long, url string, html string")
    archive = web_archive.write_archive(pages, tempfile.mkdtemp() + "/archive")
    damaged = f"{archive.headers}-damaged"
    missing = "'none'" if change == "header" else "sha256"
    spark.read.parquet(archive.headers).selectExpr("page_id", f"if(page_id = 2, {missing}, sha256) AS sha256", f"{change} AS header").write.parquet(damaged)
    with pytest.raises(Exception, match="header and payload differ"):
        web_archive.read_records(spark, archive._replace(headers=damaged)).collect()
