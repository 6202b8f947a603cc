"""Derivatives of WARC captures: linked metadata and plain-text conversion records."""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
import zlib
from base64 import b32encode
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

HIDDEN = re.compile(r"<!--.*?-->|<(script|style|noscript|template)\b.*?</\1\s*>", re.S | re.I)
BREAKS = re.compile(r"</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|article|section|header|footer|nav|title|body|head|blockquote|pre)\b[^>]*>", re.I)
TAG = re.compile(r"<[/!?a-zA-Z][^>]*>")
CHARSET = re.compile(r"charset=[\"']?([\w-]+)", re.I)

RECORD = T.StructType([
    T.StructField("record_id", T.StringType()), T.StructField("type", T.StringType()), T.StructField("refers_to", T.StringType()),
    T.StructField("target_uri", T.StringType()), T.StructField("payload_digest", T.StringType()), T.StructField("record", T.BinaryType()),
])


def digest(data: bytes) -> str:
    """SHA-1 in base 32, as WARC headers write it."""
    return "sha1:" + b32encode(hashlib.sha1(data).digest()).decode()


def headers_and_block(data: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """First line, header fields in order, and what follows the blank line."""
    head, _, block = data.partition(b"\r\n\r\n")
    first, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = [(name.strip(), value.strip()) for name, colon, value in (line.partition(":") for line in lines) if colon]
    return first, fields, block


def payload(fields: dict[str, str], body: bytes) -> bytes:
    """The body of an HTTP response without transfer and content encoding; a damaged body stays as it is."""
    try:
        if "chunked" in fields.get("transfer-encoding", "").lower():
            whole, rest = b"", body
            while (size := int(rest.partition(b"\r\n")[0].split(b";")[0], 16)) > 0:
                rest = rest.partition(b"\r\n")[2]
                whole, rest = whole + rest[:size], rest[size + 2 :]
            body = whole
        encoding = fields.get("content-encoding", "").lower()
        return gzip.decompress(body) if "gzip" in encoding else zlib.decompress(body) if "deflate" in encoding else body
    except (ValueError, OSError, EOFError, zlib.error):
        return body


def visible_text(html: str) -> str:
    """The text that a reader of the page sees, one line for each block."""
    text = unescape(TAG.sub("", BREAKS.sub("\n", HIDDEN.sub(" ", html))))
    return "\n".join(line for line in (" ".join(x.split()) for x in text.split("\n")) if line)


def write_record(fields: list[tuple[str, str]], block: bytes) -> bytes:
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in fields), f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def derivatives(record: bytes | None) -> list[tuple]:
    """A metadata and a conversion record for one response record; none for NULL and other record types.

    Both refer to the response and repeat its target, date and payload digest.
    The metadata block holds the status line and the headers of the source.
    """
    version, fields, http = headers_and_block(record or b"")
    source = {k.lower(): v for k, v in fields}
    if not version.startswith("WARC/") or source.get("warc-type") != "response":
        return []
    http = http[: int(source["content-length"])] if source.get("content-length", "").isdigit() else http
    status, sent, body = headers_and_block(http)
    by_name = {k.lower(): v for k, v in sent}
    content = payload(by_name, body)
    found = CHARSET.search(by_name.get("content-type", "")) or CHARSET.search(content[:1024].decode("ascii", "replace"))
    try:
        page = content.decode(found[1] if found else "utf-8", "replace")
    except LookupError:
        page = content.decode("utf-8", "replace")
    response, target = source.get("warc-record-id", ""), source.get("warc-target-uri", "")
    of_payload = source.get("warc-payload-digest") or digest(body)
    about = "\r\n".join([f"status: {status}", *(f"{k}: {v}" for k, v in sent)]) + "\r\n"
    out = []
    for kind, media, block in (("metadata", "application/warc-fields", about.encode()), ("conversion", "text/plain; charset=utf-8", visible_text(page).encode())):
        name = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{response} {target} {kind}')}>"
        linked = [
            ("WARC-Type", kind), ("WARC-Record-ID", name), ("WARC-Refers-To", response), ("WARC-Target-URI", target), ("WARC-Date", source.get("warc-date", "")),
            ("WARC-Payload-Digest", of_payload), ("WARC-Block-Digest", digest(block)), ("Content-Type", media),
        ]
        out.append((name, kind, response, target, of_payload, write_record([x for x in linked if x[1]], block)))
    return out


@F.pandas_udf(T.ArrayType(RECORD))
def _derivatives(records: pd.Series) -> pd.Series:
    names = RECORD.names
    return records.map(lambda r: [dict(zip(names, row, strict=True)) for row in derivatives(None if r is None else bytes(r))])


def derive_records(responses: DataFrame, record: str = "record") -> DataFrame:
    """Two rows, metadata and conversion, for each response record in the binary column `record`.

    Columns: record_id, type, refers_to, target_uri, payload_digest, record
    (the whole new WARC record). Records are made one by one, without a
    shuffle; reruns give the same identifiers; repeated rows repeat.
    """
    return responses.select(F.explode(_derivatives(record)).alias("r")).select("r.*")
