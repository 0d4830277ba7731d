"""Derived WARC records: metadata and plain-text conversions of web responses.

Each response gets two records that refer to it by its record id: a
``conversion`` with its readable text and a ``metadata`` record with what is
known about it. Both carry the response's target URI, date and digest, so they
can be traced and checked without the response at hand.
"""

from __future__ import annotations

import base64
import hashlib
import html as entities
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

OPENING = re.compile(r"<(?:(!--)|(script|style|noscript|template|head)\b)", re.I)
CLOSING = {kind: re.compile(rf"</{kind}\s*>", re.I) for kind in ("script", "style", "noscript", "template", "head", "title")} | {"!--": re.compile("-->")}
TITLE = re.compile(r"<title[^>]*>", re.I)
BREAK = re.compile(r"<(?:/?(?:p|div|h[1-6]|li|ul|ol|tr|table|article|section|nav|header|footer|aside|main|blockquote|pre)|br|hr)\b[^>]*>", re.I)
TAG = re.compile(r"<[a-zA-Z/!?][^>]*>")
BLANKS = re.compile(r"[ \t\r\f\v\xa0]{2,}|[\t\r\f\v\xa0]")
RECORD = T.StructType([T.StructField(c, T.StringType()) for c in (
    "record_type", "record_id", "refers_to", "target_uri", "date", "content_type", "block_digest", "source_digest", "block")]
    + [T.StructField("content_length", T.LongType())])


def _tidy(text: str) -> str:
    lines = BLANKS.sub(" ", entities.unescape(text)).split("\n")
    return "\n".join(filter(None, (line.strip(" ") for line in lines))).strip()


def _tagged_part(page: str) -> int:
    """Where a page's last tag can end; behind it, every search for the end of a tag would be in vain."""
    return page.rfind(">") + 1


def _without_hidden(page: str) -> str:
    """The page without comments, scripts and the like, in one pass; what is never closed stays."""
    kept, begin, at, unclosed = [], 0, 0, set()
    while opening := OPENING.search(page, at):
        kind, at = (opening[1] or opening[2]).lower(), opening.end()
        closing = None if kind in unclosed else CLOSING[kind].search(page, at)
        if closing:
            kept.append(page[begin:opening.start()])
            begin = at = closing.end()
        else:
            unclosed.add(kind)
    return " ".join([*kept, page[begin:]])


def plain_text(page: str) -> str:
    """The readable text of a page: a line for each block, without scripts, styles, comments and tags."""
    shown = _without_hidden(page)
    end = _tagged_part(shown)
    return _tidy(TAG.sub("", BREAK.sub("\n", shown[:end])) + shown[end:])


def page_title(page: str) -> str | None:
    """The text of the first title that is closed."""
    opening = TITLE.search(page, 0, _tagged_part(page))
    closing = opening and CLOSING["title"].search(page, opening.end())
    return _tidy(page[opening.end():closing.start()]).replace("\n", " ") if closing else None


def digest(block: bytes) -> str:
    """A block digest as WARC headers write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def record_id(*parts: object) -> str:
    """A record id that is the same whenever it is made from the same parts."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, chr(10).join(map(str, parts)))}>"


def derived_records(page: str | None, uri: str | None, source_id: str, date: str | None, headers: str | None) -> list[dict]:
    """The conversion and the metadata record of one response."""
    page, source = page or "", digest((page or "").encode("utf-8", "surrogatepass"))
    text = plain_text(page)
    facts = [("title", page_title(page)), ("text-length", len(text)), ("payload-digest", source)]
    fields = "".join(f"{k}: {v}\r\n" for k, v in facts if v is not None) + (headers or "")
    records = []
    for kind, content_type, block in (("conversion", "text/plain; charset=utf-8", text), ("metadata", "application/warc-fields", fields)):
        data = block.encode("utf-8", "replace")
        records.append({
            "record_type": kind, "record_id": record_id(kind, source_id, source), "refers_to": source_id, "target_uri": uri, "date": date,
            "content_type": content_type, "block_digest": digest(data), "source_digest": source, "block": data.decode(), "content_length": len(data)})
    return records


def serialised(record: dict) -> bytes:
    """A derived record in WARC/1.1 format."""
    names = {"record_type": "WARC-Type", "record_id": "WARC-Record-ID", "refers_to": "WARC-Refers-To", "target_uri": "WARC-Target-URI",
             "date": "WARC-Date", "block_digest": "WARC-Block-Digest", "content_type": "Content-Type", "content_length": "Content-Length"}
    head = "".join(f"{name}: {record[key]}\r\n" for key, name in names.items() if record[key] is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + record["block"].encode() + b"\r\n\r\n"


def derive(pages: DataFrame, id_column: str = "page_id", uri_column: str = "url", page_column: str = "html", source_id_column: str | None = None,
           date_column: str | None = None, headers_column: str | None = None) -> DataFrame:
    """Two rows for every response: the page's id and the fields of the derived record.

    ``source_id_column`` names the responses' record ids; without it they are
    made from id and URI. Header lines of the response (``headers_column``) are
    kept in the metadata record. A null page counts as empty, a null URI or date
    stays out of the record. Repeated rows give repeated records with equal ids.
    """
    optional = lambda c: F.col(c).cast("string") if c else F.lit(None).cast("string")
    rows = pages.select(F.col(id_column).alias("page_id"), F.col(uri_column).alias("uri"), F.col(page_column).alias("page"),
                        optional(source_id_column).alias("source"), optional(date_column).alias("date"), optional(headers_column).alias("headers"))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                out = []
                for key, uri, page, source, date, headers in zip(*(c.to_pylist() for c in part.columns)):
                    out += derived_records(page, uri, source or record_id("response", key, uri), date, headers)
                ids = part.column(0).take(pa.array([i for i in range(part.num_rows) for _ in range(2)], pa.int64()))
                columns = [pa.array([r[f.name] for r in out], pa.int64() if f.name == "content_length" else pa.string()) for f in RECORD]
                yield pa.RecordBatch.from_arrays([ids, *columns], ["page_id", *RECORD.names])

    return rows.mapInArrow(convert, T.StructType([rows.schema["page_id"], *RECORD.fields]))
