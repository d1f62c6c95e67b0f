"""Which fields a schemaless feed holds: every path and JSON type in its documents."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ESCAPES = {"'": "\\'", "\\": "\\\\", "\b": "\\b", "\t": "\\t", "\n": "\\n", "\f": "\\f", "\r": "\\r"}
_ESCAPES |= {chr(c): f"\\u{c:04x}" for c in range(32) if chr(c) not in _ESCAPES}
_ESCAPED = str.maketrans(_ESCAPES)
_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}


def document_paths(text: str) -> set[tuple[str, str]]:
    """(normalized path, JSON type) of every value in a JSON text, each once."""
    found, waiting = set(), [("$", json.loads(text, parse_int=float))]
    while waiting:
        path, value = waiting.pop()
        found.add((path, _TYPES.get(type(value), "number")))
        if isinstance(value, dict):
            waiting += [(f"{path}['{name.translate(_ESCAPED)}']", member) for name, member in value.items()]
        elif isinstance(value, list):
            waiting += [(f"{path}[*]", member) for member in value]
    return found


def schema_inventory(documents: DataFrame) -> DataFrame:
    """Per path and type: the documents that hold it and when it was first and last seen.

    ``documents`` has ``body``, a strict JSON text, and ``fetched_at``. Each task
    counts its own rows first, so what is shuffled depends on the number of
    different fields and not of documents.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            paths = batch["body"].map(lambda text: [(p.encode("utf-8", "replace").decode(), t) for p, t in document_paths(text)])
            rows = pd.DataFrame({"seen": batch["seen"], "entry": paths}).explode("entry")
            counts = rows.groupby("entry")["seen"].agg(["size", "min", "max"])
            names = pd.DataFrame(counts.index.tolist(), columns=["path", "json_type"])
            yield names.assign(n=counts["size"].to_numpy(), first=counts["min"].to_numpy(), last=counts["max"].to_numpy())

    rows = documents.select(F.unix_micros("fetched_at").alias("seen"), "body")
    counted = rows.mapInPandas(count, "path string, json_type string, n long, first long, last long")
    return counted.groupBy("path", "json_type").agg(
        F.sum("n").alias("n_documents"),
        F.timestamp_micros(F.min("first")).alias("first_seen"),
        F.timestamp_micros(F.max("last")).alias("last_seen"),
    )
