"""Derivatives of archived web pages: metadata and plain-text records for each response record.

Both new records point back to their response with WARC-Refers-To and keep its address, date and
payload digest.  The metadata record lists the response's own headers, status, title and links;
the conversion record holds the page's text.  Record ids come from the response's id, so a run
that is repeated, or a task that is retried, makes the same records.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame

from curata.llm.pages import Page, read_page

#: Headers of the response that its derivatives take over.
KEPT_HEADERS = ("WARC-Target-URI", "WARC-Date", "WARC-Payload-Digest", "WARC-IP-Address")

#: Content types that hold text, and those of them that are marked up.
_TEXT_TYPE = re.compile(r"\s*(?:text/(?!css|javascript)|application/(?:[\w.-]+\+)?xml\b)", re.I)
_MARKUP_TYPE = re.compile(r"\s*(?:text/html|text/xml|application/)", re.I)
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w-]+)", re.I)
_HEAD_END = re.compile(rb"\r?\n\r?\n")
_CHUNK = re.compile(rb"\s*([0-9a-fA-F]{1,15})[^\r\n]*\r?\n")

_RECORD = "refers_to string, kind string, record_id string, headers map<string, string>, block binary"


def _digest(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def _one_line(value: str) -> str:
    """``value`` without line breaks, which would start another field."""
    return " ".join(value.splitlines())


def _split_message(message: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers and body of an HTTP message."""
    end = _HEAD_END.search(message)
    head, body = (message[: end.start()], message[end.end() :]) if end else (message, b"")
    status, *lines = re.split("\r?\n", head.decode("latin-1"))
    pairs = (line.partition(":") for line in lines if ":" in line)
    return _one_line(status), [(_one_line(name).strip().lower(), _one_line(value).strip()) for name, _, value in pairs], body


def _joined_chunks(body: bytes) -> bytes:
    """The content of a chunked body; a body that isn't chunked, as crawlers may store it, is kept."""
    parts, at = [], 0
    while size := _CHUNK.match(body, at):
        length = int(size[1], 16)
        if not length:
            return b"".join(parts)
        parts.append(body[size.end() : size.end() + length])
        at = size.end() + length
    return b"".join(parts) if parts and at >= len(body) else body


def _inflated(body: bytes) -> bytes:
    """The content of a gzip or deflate body, as far as it is intact; other bodies are kept."""
    for window in (47, -15):  # gzip and zlib by their own headers, then deflate without one
        parts, rest = [], body
        try:
            while rest:
                inflater = zlib.decompressobj(window)
                parts.append(inflater.decompress(rest))
                rest = inflater.unused_data
        except zlib.error:
            pass
        if any(parts):
            return b"".join(parts)
    return body


def _decoded(http: dict[str, str], body: bytes) -> str:
    named = _CHARSET.search(http.get("content-type", "")) or _CHARSET.search(body[:1024].decode("latin-1"))
    try:
        return body.decode(named[1] if named else "utf-8", "replace")
    except (LookupError, ValueError):  # no such encoding, or none for text
        return body.decode("utf-8", "replace")


def derive(headers: dict[str, str], message: bytes) -> list[dict]:
    """The metadata record of one response and, if it holds text, the conversion record."""
    headers = {name: _one_line(value) for name, value in headers.items() if value}
    status, fields, body = _split_message(message)
    http = dict(fields)
    if "chunked" in http.get("transfer-encoding", "").lower():
        body = _joined_chunks(body)
    kept = {name: headers[name] for name in KEPT_HEADERS if name in headers}
    kept.setdefault("WARC-Payload-Digest", _digest(body))
    source = headers.get("WARC-Record-ID")
    origin = source or "|".join(kept.get(name, "") for name in ("WARC-Target-URI", "WARC-Date", "WARC-Payload-Digest"))

    if re.search("gzip|deflate", http.get("content-encoding", ""), re.I):
        body = _inflated(body)
    kind = http.get("content-type", "")
    page = None
    if _TEXT_TYPE.match(kind) or (not kind and b"\0" not in body):
        text = _decoded(http, body)
        page = read_page(text) if not kind or _MARKUP_TYPE.match(kind) else Page(text)
    about = [("http-status", status), *((f"http-{name}", value) for name, value in fields), ("title", page.title if page else "")]
    for link in page.links if page else ():
        try:
            about.append(("outlink", urljoin(headers.get("WARC-Target-URI", ""), link)))
        except ValueError:  # an address that is none
            about.append(("outlink", link))
    made = [("metadata", "application/warc-fields", "".join(f"{name}: {_one_line(value)}\r\n" for name, value in about))]
    if page:
        made.append(("conversion", "text/plain; charset=utf-8", page.text))

    records = []
    for kind, content_type, text in made:
        block = text.encode("utf-8", "replace")
        record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind}:{origin}')}>"
        own = {
            "WARC-Type": kind, "WARC-Record-ID": record_id, **({"WARC-Refers-To": source} if source else {}), **kept,
            "WARC-Block-Digest": _digest(block), "Content-Type": content_type, "Content-Length": str(len(block)),
        }
        records.append({"refers_to": source, "kind": kind, "record_id": record_id, "headers": list(own.items()), "block": block})
    return records


def build_derivatives(responses: DataFrame) -> DataFrame:
    """The records made from each row of ``responses`` (headers: the record's WARC headers, block: the
    HTTP message): refers_to, kind, record_id, headers and block.

    Chunked and compressed bodies are decoded.  Responses that hold no text, such as images, have a
    metadata record only.  A null or empty message gives records without fields or text, and an empty
    table none.  Missing headers are left out; a response without an id has a null ``refers_to``, and
    its records' ids come from its address, date and digest.  Repeated rows give the same records again,
    very long pages are read whole, and other columns are ignored.
    """
    record = pa.schema([
        ("refers_to", pa.string()), ("kind", pa.string()), ("record_id", pa.string()), ("headers", pa.map_(pa.string(), pa.string())), ("block", pa.binary()),
    ])

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows = [
                    r for headers, block in zip(part.column("headers").to_pylist(), part.column("block").to_pylist(), strict=True)
                    for r in derive(dict(headers or ()), bytes(block or b""))
                ]
                yield pa.RecordBatch.from_pylist(rows, schema=record)

    return responses.select("headers", "block").mapInArrow(convert, _RECORD)
