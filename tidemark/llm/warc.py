"""Derived WARC records: metadata and plain text for archived web responses.

Every response gives two records that refer to it: ``metadata`` with its source
headers, digest and links, and ``conversion`` with the text of the page.  The
metadata record names the conversion as well, so each leads to the others.

Record ids follow from the response id and the record type; the response id
follows from address and payload where the archive gives none.  A run repeated
over the same pages thus makes the same records.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The date of records made from responses without one.
NO_DATE = "1970-01-01T00:00:00Z"

_HIDDEN = re.compile(r"<!--.*?-->|<(script|style|noscript|template|head)\b.*?</\1\s*>", re.S | re.I)
_BREAK = re.compile(r"</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|section|article|nav|header|footer|blockquote|pre)\b[^>]*>", re.I)
_TAG = re.compile(r"<[/!?a-zA-Z][^>]*>")
_TITLE = re.compile(r"<title[^>]*>(.*?)</title\s*>", re.S | re.I)
_LINK = re.compile(r"""<a\b[^>]*?\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_SPACES = re.compile(r"[^\S\n]+")
_BREAKS = re.compile(r" ?\n[\s]*")

RECORDS = ("record_id string, record_type string, refers_to string, target_uri string, warc_date string, "
           "content_type string, source_digest string, block_digest string, content_length long, "
           "block string, record binary")


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_id(*parts: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, chr(10).join(parts))}>"


def plain_text(page: str) -> str:
    """The visible text of a page, one line per block element."""
    text = _TAG.sub("", _BREAK.sub("\n", _HIDDEN.sub(" ", page)))
    return _BREAKS.sub("\n", _SPACES.sub(" ", html.unescape(text))).strip()


def one_line(value: str) -> str:
    """A header value: line ends would start a new header."""
    return " ".join(value.split())


def derive(url: str | None, page: str | None, response_id: str | None = None, date: str | None = None,
           headers: str | None = None) -> list[dict]:
    """The metadata and the conversion record of one response."""
    url, page = one_line(url or ""), page or ""
    source = digest(page.encode())
    response_id = response_id or record_id(url, source)
    ids = {kind: record_id(response_id, kind) for kind in ("metadata", "conversion")}
    title = _TITLE.search(page)
    fields = [("source-payload-digest", source), ("converted-to", ids["conversion"]),
              ("title", one_line(html.unescape(title[1])) if title else "")]
    fields += [(f"source-header-{k.strip().lower()}", v) for k, _, v in (
        line.partition(":") for line in (headers or "").splitlines()) if v]
    fields += [("outlink", html.unescape(a or b or c)) for a, b, c in _LINK.findall(page)]
    blocks = {"metadata": ("application/warc-fields", "".join(f"{k}: {one_line(v)}\r\n" for k, v in fields if v)),
              "conversion": ("text/plain; charset=utf-8", plain_text(page))}
    out = []
    for kind, (content_type, block) in blocks.items():
        body = block.encode()
        head = {"WARC-Type": kind, "WARC-Record-ID": ids[kind], "WARC-Refers-To": response_id,
                "WARC-Target-URI": url, "WARC-Date": date or NO_DATE, "WARC-Block-Digest": digest(body),
                "Content-Type": content_type, "Content-Length": str(len(body))}
        lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v)
        out.append({"record_id": ids[kind], "record_type": kind, "refers_to": response_id, "target_uri": url,
                    "warc_date": date or NO_DATE, "content_type": content_type, "source_digest": source,
                    "block_digest": head["WARC-Block-Digest"], "content_length": len(body), "block": block,
                    "record": b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + body + b"\r\n\r\n"})
    return out


def derivatives(responses: DataFrame, url: str = "url", payload: str = "html", response_id: str | None = None,
                date: str | None = None, headers: str | None = None) -> DataFrame:
    """Two records per response; the arguments name the columns of ``responses``.

    ``date`` is text such as 2024-05-01T12:00:00Z and ``headers`` the response's HTTP headers,
    one a line.  A response without payload gives an empty text; repeated responses give
    repeated records.  Other columns are ignored.
    """
    given = {"url": url, "page": payload, "response_id": response_id, "date": date, "headers": headers}
    rows = responses.select(*(F.col(f"`{c}`").cast("string").alias(k) if c else
                              F.lit(None).cast("string").alias(k) for k, c in given.items()))
    names = [f.split()[0] for f in RECORDS.split(", ")]
    kinds = {"content_length": pa.int64(), "record": pa.binary()}
    layout = pa.schema([(n, kinds.get(n, pa.string())) for n in names])

    def derived(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                yield pa.RecordBatch.from_pylist(
                    [r for row in batch.slice(start, 500).to_pylist() for r in derive(**row)], layout)

    return rows.mapInArrow(derived, RECORDS)
