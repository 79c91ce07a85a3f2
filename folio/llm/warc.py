"""Derived records of archived web pages.

Every WARC response record yields two linked records: a metadata record with
the source's HTTP status, headers and digest, and a conversion record with the
page as plain text. Both refer to the response, and the metadata record names
the conversion it was made with.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

_END = b"\r\n\r\n"
_HIDDEN = re.compile(r"<(!--|(?:script|style|noscript|template|head)\b)", re.I)
_CLOSES = {name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "noscript", "template", "head")}
_CLOSES["!--"] = re.compile("-->")
_BREAK = re.compile(r"</?(?:p|div|br|li|ul|ol|tr|table|h[1-6]|section|article|header|footer|nav|blockquote|pre|title|hr|dd|dt)\b[^>]*>", re.I)
_TAG = re.compile(r"<[a-zA-Z/!?][^>]*>")
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)

SCHEMA = ("record_id string, record_type string, refers_to string, target_uri string, warc_date string, "
          "source_digest string, block_digest string, record binary")


def split_record(data: bytes | None) -> tuple[dict[str, str], bytes] | None:
    """Named fields (lower-case names) and block of a WARC record, or None if
    it isn't one."""
    head, found, block = (data or b"").partition(_END)
    first, *lines = head.decode("utf-8", "replace").split("\r\n")
    if not found or not first.startswith("WARC/"):
        return None
    fields = _fields(lines)
    size = fields.get("content-length", "")
    return fields, block[:int(size)] if size.isdecimal() else block.removesuffix(_END)


def _fields(lines: list[str]) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines if ":" in line)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(kind: str, fields: dict[str, str], block: bytes) -> bytes:
    """A whole WARC record. Fields without a value are left out."""
    fields = {"WARC-Type": kind} | fields | {"WARC-Block-Digest": digest(block), "Content-Length": str(len(block))}
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items() if value)]
    return "\r\n".join(lines).encode() + _END + block + _END


def _shown(page: str) -> str:
    """The page without comments, scripts and other parts that aren't shown.
    One that is never closed hides nothing. Each kind of end is looked for in
    vain only once, so the time doesn't grow faster than the page."""
    shown, at, endless = [], 0, set()
    for start in iter(lambda: _HIDDEN.search(page, at), None):
        name = start[1].lower()
        end = None if name in endless else _CLOSES[name].search(page, start.end())
        if end:
            shown += [page[at:start.start()], " "]
            at = end.end()
        else:
            endless.add(name)
            shown.append(page[at:start.end()])
            at = start.end()
    return "".join([*shown, page[at:]])


def plain_text(page: str) -> str:
    """Visible text of an HTML page, one line for each block element."""
    page = _shown(page)
    last = page.rfind(">") + 1  # no tag ends beyond it
    page = _TAG.sub("", _BREAK.sub("\n", page[:last])) + page[last:]
    lines = (" ".join(line.split()) for line in html.unescape(page).split("\n"))
    return "\n".join(line for line in lines if line)


def _unchunked(body: bytes) -> bytes:
    """A body sent in chunks put together, or as it is if it isn't in chunks."""
    parts, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        size = body[at:end].partition(b";")[0].strip() if end >= 0 else b""
        if not re.fullmatch(b"[0-9a-fA-F]{1,15}", size):
            return b"".join(parts) if parts else body
        if not int(size, 16):
            return b"".join(parts)
        parts.append(body[end + 2:end + 2 + int(size, 16)])
        at = end + 4 + int(size, 16)


def _inflated(body: bytes, coding: str) -> bytes:
    """A compressed body unpacked as far as it is whole. Archives often keep the
    header of a body that they have unpacked already; that is left as it is."""
    if coding != "deflate" and not body.startswith(b"\x1f\x8b"):
        return body
    for window in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
        unpacked, parts = zlib.decompressobj(window), []
        try:
            for at in range(0, len(body), 1 << 16):
                parts.append(unpacked.decompress(body[at:at + (1 << 16)]))
        except zlib.error:
            pass
        if any(parts):
            return b"".join(parts)
    return body


def _body(headers: dict[str, str], body: bytes) -> str:
    """Decoded body. Chunks, gzip and deflate are undone; a body in any other
    encoding has no readable text and gives an empty one. An unknown character
    set is read as UTF-8."""
    if "chunked" in headers.get("transfer-encoding", "").lower():
        body = _unchunked(body)
    for coding in reversed(headers.get("content-encoding", "").lower().split(",")):
        if coding.strip() in ("gzip", "x-gzip", "deflate"):
            body = _inflated(body, coding.strip())
        elif coding.strip() not in ("", "identity"):
            return ""
    named = _CHARSET.search(headers.get("content-type", "")) or _CHARSET.search(body[:1024].decode("latin-1"))
    try:
        return body.decode(named[1] if named else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def derive(data: bytes | None) -> list[tuple]:
    """The metadata and the conversion record of one response record, as rows
    of SCHEMA; none for other or broken records."""
    parts = split_record(data)
    if not parts or parts[0].get("warc-type") != "response" or "warc-record-id" not in parts[0]:
        return []
    fields, block = parts
    head, _, body = block.partition(_END)
    status, *lines = head.decode("utf-8", "replace").split("\r\n")
    headers = _fields(lines)
    source = fields["warc-record-id"]
    source_digest = fields.get("warc-payload-digest") or digest(body)
    uri, date = fields.get("warc-target-uri", ""), fields.get("warc-date", "")
    made = {kind: f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} of {source}').urn}>" for kind in ("metadata", "conversion")}
    kind_of = lambda name, content: {
        "WARC-Record-ID": made[name], "WARC-Date": date, "WARC-Target-URI": uri, "WARC-Refers-To": source,
        "WARC-Refers-To-Target-URI": uri, "WARC-Refers-To-Date": date, "Content-Type": content}
    notes = [f"source-status: {status}", f"source-payload-digest: {source_digest}",
             *(f"source-block-digest: {fields[name]}" for name in ("warc-block-digest",) if name in fields),
             *(f"source-header: {line}" for line in lines if line)]
    blocks = {
        "metadata": record("metadata", kind_of("metadata", "application/warc-fields")
                           | {"WARC-Concurrent-To": made["conversion"]}, "\r\n".join([*notes, ""]).encode()),
        "conversion": record("conversion", kind_of("conversion", "text/plain; charset=utf-8"),
                             plain_text(_body(headers, body)).encode("utf-8", "replace")),
    }
    return [(made[kind], kind, source, uri, date, source_digest, split_record(whole)[0]["warc-block-digest"], whole)
            for kind, whole in blocks.items()]


def derivatives(responses: DataFrame, key: str) -> DataFrame:
    """Two rows for every response in `responses`: `key` and SCHEMA.

    `record` holds one whole WARC record per row. Rows that are null, broken or
    of another type have no derivatives. Record ids depend only on the source's
    id, so a repeated run makes the same records and a repeated row repeats its
    derivatives.
    """
    names = [part.split()[0] for part in SCHEMA.split(", ")]

    def convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for at in range(0, len(rows), 500):
                part = rows.iloc[at:at + 500]
                made = [(value, *row) for value, data in zip(part["_key"], part["record"]) for row in derive(data)]
                yield pd.DataFrame(made, columns=["_key", *names])

    kind = responses.schema[key].dataType.simpleString()
    return (responses.select(responses[key].alias("_key"), "record")
            .mapInPandas(convert, f"_key {kind}, {SCHEMA}").withColumnRenamed("_key", key))
