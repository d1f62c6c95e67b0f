"""Derived WARC records of web captures: link metadata and plain text.

Every ``response`` record gives two records that refer to it by identifier:

* ``metadata`` with the response's own WARC and HTTP headers, its digests, its title
  and its links, as JSON;
* ``conversion`` with the page's text.

The records are rows; :func:`write_records` saves them as compressed WARC files.
"""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template)\b.*?(?:</\1\s*>|\Z)", re.DOTALL | re.IGNORECASE)
BREAK = re.compile(r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|figure|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre|section|table|title|tr|ul)\b[^>]*>", re.IGNORECASE)
TAG = re.compile(r"</?[a-zA-Z][^>]*>|<[!?][^>]*>")
TITLE, TITLE_END = re.compile(r"<title\b[^>]*>", re.IGNORECASE), re.compile("</title", re.IGNORECASE)
LINKING = re.compile(r"<(a|base)\b[^>]*>", re.IGNORECASE)
HREF = re.compile(r"""\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
SCHEMA = (
    "page_id long, record_type string, record_id string, refers_to string, target_uri string, date string, "
    "content_type string, content_length long, block_digest string, source_digest string, source_headers string, block string"
)


def digest(data: bytes) -> str:
    """A WARC digest: SHA-1 in base 32."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


@lru_cache(maxsize=1)  # a page's text, title and links are taken one after another
def _markup(source: str) -> tuple[str, str]:
    """The page without comments and scripts, up to the end of its last tag, and the rest.

    In the first part every tag has an end, so that no search for one runs on to the
    end of the page.
    """
    shown = HIDDEN.sub(" ", source)
    end = shown.rfind(">") + 1
    return shown[:end], shown[end:]


def page_text(source: str) -> str:
    """The visible text of an HTML page, a line per block."""
    tagged, rest = _markup(source)
    text = TAG.sub("", BREAK.sub("\n", tagged)) + rest
    lines = (" ".join(line.split()) for line in html.unescape(text).split("\n"))
    return "\n".join(line for line in lines if line)


def page_title(source: str) -> str | None:
    """The page's title, or None where it has none."""
    tagged, _ = _markup(source)
    start = TITLE.search(tagged)
    end = start and TITLE_END.search(tagged, start.end())
    return " ".join(html.unescape(tagged[start.end() : end.start()]).split()) if end else None


def page_links(source: str, target: str) -> list[str]:
    """The addresses that a page at ``target`` links to, each once, in order.

    Relative ones start from the page's first ``<base href>``, if it has one.
    """
    found: dict[str, list[str]] = {"a": [], "base": []}
    for tag in LINKING.finditer(_markup(source)[0]):
        href = HREF.search(tag[0])
        if href:
            found[tag[1].lower()].append(next(filter(None, href.groups()), ""))
    base = _address(target, found["base"][0]) if found["base"] else target
    return list(dict.fromkeys(_address(base, link) for link in found["a"]))


def _address(base: str, link: str) -> str:
    try:
        return urljoin(base, html.unescape(link.strip()))
    except ValueError:  # not a valid address: kept as written
        return link


def responses(pages: DataFrame, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Captured pages (``page_id``, ``url``, ``html``) as response records.

    The identifier depends on the page's id and address only, so it is the same every
    time. ``date`` stands for the unknown time of capture.
    """
    key = F.md5(F.to_json(F.struct(F.lit("response"), "page_id", "url")))
    dashed = F.regexp_replace(key, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "<urn:uuid:$1-$2-$3-$4-$5>")
    length = F.octet_length(F.coalesce("html", F.lit("")))
    return pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        dashed.alias("record_id"),
        F.coalesce("url", F.lit("")).alias("target_uri"),
        F.lit(date).alias("date"),
        F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), length).alias("http_headers"),
        F.coalesce("html", F.lit("")).alias("payload"),
    )


def derived_records(captures: DataFrame) -> DataFrame:
    """A ``metadata`` and a ``conversion`` record for each response record.

    ``captures`` has the columns of :func:`responses`. ``source_digest`` is the
    payload digest of the response and ``source_headers`` its HTTP headers. Pages
    without text give an empty conversion; null columns count as empty. Repeated rows
    come back as often as they occur, an empty table gives an empty result, and other
    columns are ignored.
    """

    def derive(row) -> Iterator[tuple]:
        payload = row.payload or ""
        target, headers, source = row.target_uri or "", row.http_headers or "", row.record_id or ""
        payload_digest = digest(payload.encode("utf-8", "replace"))
        facts = {
            "warc": {"WARC-Type": "response", "WARC-Record-ID": source, "WARC-Target-URI": target, "WARC-Date": row.date, "WARC-Payload-Digest": payload_digest},
            "http": headers.split("\r\n"),
            "title": page_title(payload),
            "links": page_links(payload, target),
        }
        blocks = [("metadata", "application/json", json.dumps(facts, ensure_ascii=False)), ("conversion", "text/plain; charset=utf-8", page_text(payload))]
        for kind, content_type, block in blocks:
            data = block.encode("utf-8", "replace")
            own = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {source}')}>"
            yield (row.page_id, kind, own, source, target, row.date, content_type, len(data), digest(data), payload_digest, headers, block)

    def task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in SCHEMA.split(", ")]
        for batch in batches:
            batch = batch.assign(page_id=batch["page_id"].astype("Int64").astype(object).where(batch["page_id"].notna(), None))
            for at in range(0, len(batch), 512):
                rows = [record for row in batch.iloc[at : at + 512].itertuples(index=False) for record in derive(row)]
                yield pd.DataFrame(rows, columns=names)

    columns = ["page_id", "record_id", "target_uri", "date", "http_headers", "payload"]
    return captures.select(*columns).mapInPandas(task, SCHEMA)


def write_records(records: DataFrame, folder: str) -> None:
    """Save derived records as gzip-compressed WARC files below ``folder``."""
    header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), "record_type"),
        F.concat(F.lit("WARC-Record-ID: "), "record_id"),
        F.concat(F.lit("WARC-Refers-To: "), "refers_to"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("target_uri", r"[\r\n]+", "")),
        F.concat(F.lit("WARC-Date: "), "date"),
        F.concat(F.lit("WARC-Block-Digest: "), "block_digest"),
        F.concat(F.lit("Content-Type: "), "content_type"),
        F.concat(F.lit("Content-Length: "), F.col("content_length").cast("string")),
    )
    # Two line ends close a record; Spark's text writer puts them after each row.
    records.select(F.concat(header, F.lit("\r\n\r\n"), "block")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(folder)
