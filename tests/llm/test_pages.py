"""Web archives as exact round trips, and url verdicts against plain rules; all urls are made up for the test."""

from __future__ import annotations

import hashlib

import pytest

from groundseg.llm.url_filter import Rule, judged
from groundseg.llm.warc import read_archives, unchunked, write_archives


def test_archives_give_the_pages_back(spark, tmp_path):
    long = "é\r\n\r\nWARC/1.1\r\n" * 9000
    rows = [(1, "http://a.example/ b", "x" * 1000), (2, None, "x" * 1000), (3, "u", "x" * 1000), (4, "u", "small"), (5, "u", "small"), (6, "u", None), (7, "u", ""), (8, "u", long), (9, "u", long + "."), (None, "u", "y" * 20_000), (10, "u", "z" * 8192), (10, "u", "z" * 8192)]
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as digest"), str(tmp_path / "warc"))
    got = sorted(((r["page_id"], r["record_type"], r["refers_to"], r["payload_bytes"], r["payload_digest"], r["payload"]) for r in read_archives(spark, str(tmp_path / "warc")).collect()), key=str)
    want = []
    for i, _, html in rows:
        data, revisit = (html or "").encode(), i in (1, 2)
        want.append(("" if i is None else str(i), "revisit" if revisit else "response", "3" if revisit else None, len(data), hashlib.sha1(data).hexdigest(), None if revisit else data))
    assert got == sorted(want, key=str)


def test_chunks_with_extensions_and_trailers():
    assert unchunked(b"3;name=x\r\nabc\r\n0A\r\n0123456789\r\n0\r\nTrailer: 1\r\n\r\n") == b"abc0123456789"
    with pytest.raises(ValueError):
        unchunked(b"5\r\nabc")


def test_empty_pages(spark, tmp_path):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "none"))
    assert read_archives(spark, str(tmp_path / "none")).count() == 0


def test_verdicts(spark):
    rules = [Rule("allow", "org/"), Rule("block", "a.org/x"), Rule("block", "com/de/")]
    urls = {
        "http://a.org/y?u=http://b.com/de/": ("a.org", "/y", "org/", "allow"),
        "HTTP://Sub.A.ORG/x1#f": ("sub.a.org", "/x1", "a.org/x", "block"),
        "http://ba.org/x": ("ba.org", "/x", "org/", "allow"),
        "http://c.com/de/1": ("c.com", "/de/1", "com/de/", "block"),
        "http://c.net/de/1": ("c.net", "/de/1", None, "block"),
        "http://q.net/en/x": ("q.net", "/en/x", None, "allow"),
        "//c.net/": ("", "", None, "allow"),
        "http://a.org": ("a.org", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    many = [(f"http://h{i}.com/de/{i}",) for i in range(60)]
    pages = spark.createDataFrame([(u,) for u in urls] + many, "url string").selectExpr("*", "'clash' as host")
    got = {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judged(pages, rules).collect()}
    assert {u: got[u] for u in urls} == urls
    assert judged(pages.limit(0), rules).count() == 0


def test_verdicts_use_the_whole_url(spark):
    deep = [(f"http://{v}.a.b.c.d.example.com/1/2/3/4/{s}?x=1&{q}", i) for i in range(40) for v, s, q in [("w", "good", "y=1"), ("w", "bad", "y=1"), ("w", "same", "y=a"), ("w", "same", "y=b")]]
    rules = [Rule("block", "w.a.b.c.d.example.com/1/2/3/4/bad"), Rule("allow", "w.a.b.c.d.example.com/1/2/3/4/good")]
    rules += [Rule("block", "spam.example.com/"), Rule("allow", "fine.example.com/")]
    asked = [(f"http://{h}.example.com/p?id={i}&sort={s}", i) for i in range(40) for h, s in (("spam", "worst"), ("fine", "best"))]
    asked += [("http://w.a.b.c.d.example.net/1/2/3/4/bad", 0), ("http://w.a.b.c.d.example.net/1/2/3/4/good", 0), ("http://other.net/?sort=worst", 0), ("http://other.net/?sort=best", 0)]
    got = {r["url"]: (r["rule"], r["verdict"]) for r in judged(spark.createDataFrame(deep + asked, "url string, n long"), rules).collect()}
    assert [got[u] for u, _ in asked[-4:]] == [(None, "block"), (None, "allow"), (None, "block"), (None, "allow")]


def test_archives_of_other_writers(spark, tmp_path):
    def record(kind, page, http, body):
        block = http.encode() + b"\r\n\r\n" + body
        return f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Page-ID: {page}\r\nWARC-Payload-Digest: sha1:stated\r\nContent-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"

    (tmp_path / "in").mkdir()
    records = record("request", 0, "GET / HTTP/1.1", b"") + record("response", 1, "HTTP/1.1 200 OK\r\ncontent-length:5", b"abcde") + record("response", 2, "HTTP/1.1 200 OK", b"xy") + record("revisit", 3, "HTTP/1.1 200 OK\r\nContent-Length: 7", b"")
    (tmp_path / "in" / "a.warc").write_bytes(records)
    got = sorted((r["page_id"], r["payload"], r["payload_bytes"], r["payload_digest"]) for r in read_archives(spark, str(tmp_path / "in")).collect())
    assert got == [("1", b"abcde", 5, hashlib.sha1(b"abcde").hexdigest()), ("2", b"xy", 2, hashlib.sha1(b"xy").hexdigest()), ("3", None, 7, "stated")]


def test_a_large_page(spark, tmp_path):
    write_archives(spark.range(1).selectExpr("id as page_id", "'u' as url", "repeat('0123456789abcdef', 1000000) as html"), str(tmp_path / "warc"))
    row = read_archives(spark, str(tmp_path / "warc")).head()
    assert row["payload"] == b"0123456789abcdef" * 1_000_000
