"""Archive derivatives of responses as crawlers store them, broken pages included."""

from __future__ import annotations

import gzip
import time
import zlib

import pytest

from curata.llm.pages import read_page
from curata.llm.web_archive import build_derivatives, derive

PAGE = b"<title>T</title><p>One<p>two"


def _response(body: bytes, *headers: str) -> bytes:
    return "\r\n".join(("HTTP/1.1 200 OK", *headers, "", "")).encode() + body


def _blocks(message: bytes, **headers: str) -> dict[str, str]:
    return {r["kind"]: r["block"].decode() for r in derive({k.replace("_", "-"): v for k, v in headers.items()}, message)}


@pytest.mark.parametrize("piece", ["<script>", "<!--", "<a ", "<a href='", '<p title="', "<title>", "<", "</", "<a b", "&#1", "<style><a href=x>", "</script", "<!", "<p '\">"])
def test_broken_markup_takes_time_in_proportion(piece):
    page = piece * (1_000_000 // len(piece))
    started = time.process_time()
    read_page(page)
    assert time.process_time() - started < 4


def test_pages_read_as_browsers_show_them():
    page = read_page(
        "<!DOCTYPE html><Title>A &amp; B</title><script>if (a<b) '</p>'</SCRIPT ><p title='x > y'>1 < 2<!-- no --> &#00065;</p><b>bo</b>ld"
        "<a class=k HREF = \"/q?a=1&amp;b=2\">go</a><a href=/q2 href=/no><a name=x><style>p{}</style>end<a href='open>rest &#" + "9" * 5000 + ";"
    )
    assert page.title == "A & B" and page.links == ["/q?a=1&b=2", "/q2", "open"]
    assert page.text == "A & B\n1 < 2 A\nboldgo end" + "rest �"
    assert read_page("").text == "" and read_page("plain").text == "plain"
    assert read_page("kept<script>never closed").text == "kept"


def test_pages_cannot_add_fields():
    # Line breaks in a link, a header and an address, made up to look like fields of their own.
    body = b"<a href='mailto:x&#10;title: forged'>x</a><a href='y&#x2028;title: forged'>y</a>"
    about = _blocks(_response(body, "X-Note: a\ntitle: forged"), WARC_Target_URI="http://a.example/\r\ntitle: forged")["metadata"]
    assert [line for line in about.splitlines() if line.startswith("title")] == ["title: "]
    assert all(": " in line for line in about.splitlines())


@pytest.mark.parametrize("headers, body", [
    (["Content-Encoding: gzip"], gzip.compress(PAGE)),
    (["Content-Encoding: gzip"], gzip.compress(PAGE[:20]) + gzip.compress(PAGE[20:])),
    (["Content-Encoding: deflate"], zlib.compress(PAGE)),
    (["Content-Encoding: deflate"], zlib.compress(PAGE)[2:-4]),
    (["Content-Encoding: gzip"], PAGE),
    (["Transfer-Encoding: chunked"], b"5\r\n" + PAGE[:5] + b"\r\n17;x=y\r\n" + PAGE[5:] + b"\r\n0\r\n\r\n"),
    (["Transfer-Encoding: chunked"], PAGE),
    (["Content-Type: text/html; charset=undefined"], PAGE),
    (["Content-Type: text/html; charset=utf-16"], PAGE.decode().encode("utf-16")),
])
def test_bodies_are_decoded(headers, body):
    assert _blocks(_response(body, *headers))["conversion"] == "T\nOne\ntwo"


def test_only_text_is_converted():
    assert set(_blocks(_response(b"\x89PNG\0", "Content-Type: image/png"))) == {"metadata"}
    assert set(_blocks(_response(b"\x89PNG\0"))) == {"metadata"}
    assert _blocks(_response(b"a <b>\n\nc", "Content-Type: text/plain"))["conversion"] == "a <b>\n\nc"


def test_ids_without_a_source_id(spark):
    schema = "headers map<string, string>, block binary, kind string"
    rows = [({"WARC-Target-URI": f"http://{host}.example/"}, _response(PAGE), "other") for host in "aabb"] + [(None, None, None)]
    found = build_derivatives(spark.createDataFrame(rows, schema)).collect()
    assert len(found) == 10 and len({r.record_id for r in found}) == 6
    assert all(r.refers_to is None and "WARC-Refers-To" not in r.headers for r in found)
    assert build_derivatives(spark.createDataFrame([], schema)).count() == 0
