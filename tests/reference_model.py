"""A brute-force, single-process model of the landing-zone rules.

Written independently of the Spark code with Python's json module, it states
each rule plainly (strict parsing, truthiness, numeric coercion, canonical
digests, first-wins deduplication, the hash-guarded merge) so the tests can
compare the distributed jobs with it row for row on small tables.
"""

from __future__ import annotations

import hashlib
import json
import math
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

COUNTRY_FILE = re.compile(r"^pois_[A-Z]{2}\.json$")
NUMERIC_TEXT = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
INTEGER_TEXT = re.compile(r"^[+-]?[0-9]+$")
MISSING = object()


def _reject_constant(name):
    raise ValueError(name)


def strict_loads(text):
    """The value of ``text`` if it is exactly one RFC 8259 JSON value, else MISSING."""
    if text is None:
        return MISSING
    try:
        return json.loads(text, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return MISSING


def truthy(value) -> bool:
    if value is MISSING or value is None:
        return False
    if isinstance(value, bool):
        return value
    if isinstance(value, (int, float)):
        return value != 0
    return len(value) > 0


def get(value, *path):
    for p in path:
        if not isinstance(value, dict) or p not in value:
            return MISSING
        value = value[p]
    return value


def as_string(value):
    return value if isinstance(value, str) else None


def number_text(value):
    if isinstance(value, bool) or value is MISSING or value is None:
        return None
    if isinstance(value, (int, float)):
        return repr(value) if isinstance(value, float) else str(value)
    if isinstance(value, str) and NUMERIC_TEXT.match(value):
        return value
    return None


def as_double(value):
    t = number_text(value)
    return float(t) if t is not None else None


def as_rounded_int(value):
    t = number_text(value)
    if t is None:
        return None
    try:
        r = Decimal(t).quantize(Decimal(1), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    if -(2**31) <= r <= 2**31 - 1:
        return int(r)
    return None


def integer_id(value):
    if isinstance(value, bool):
        return None
    if isinstance(value, int):
        v = value
    elif isinstance(value, float) and value.is_integer():
        v = int(value)
    elif isinstance(value, str) and INTEGER_TEXT.match(value):
        v = int(value)
    else:
        return None
    return v if -(2**63) <= v <= 2**63 - 1 else None


def key_text(value):
    if isinstance(value, str):
        return value
    return canonical(value)


def es_number(x: float) -> str:
    if x == 0:
        return "0"
    if x.is_integer() and abs(x) < 1e21:
        return format(Decimal(repr(x)).normalize(), "f")
    r = repr(x)
    if "e" in r:
        m, e = r.split("e")
        e = int(e)
        if -7 < e < 21:
            return format(Decimal(r), "f")
        m = m.rstrip("0").rstrip(".") if "." in m else m
        return f"{m}e{'+' if e > 0 else '-'}{abs(e)}"
    return r


def canonical(value) -> str:
    if value is None:
        return "null"
    if value is True:
        return "true"
    if value is False:
        return "false"
    if isinstance(value, str):
        return json.dumps(value, ensure_ascii=False)
    if isinstance(value, (int, float)):
        x = float(value)
        if math.isinf(x) or math.isnan(x):
            raise ValueError("not finite")
        return es_number(x)
    if isinstance(value, list):
        return "[" + ",".join(canonical(v) for v in value) + "]"
    items = sorted(value.items(), key=lambda kv: kv[0].encode("utf-16-be"))
    return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + canonical(v) for k, v in items) + "}"


def digest(obj) -> str:
    return hashlib.sha256(canonical(obj).encode("utf-8")).hexdigest()


def file_name(path: str) -> str:
    return path.rsplit("/", 1)[-1]


def distinct_loaded_lines(rows):
    """rows: dicts with source_path, pos, fetched_at, body. One per (path, pos)."""
    seen = {}
    for r in rows:
        if COUNTRY_FILE.match(file_name(r["source_path"])):
            seen.setdefault((r["source_path"], r["pos"]), r)
    return list(seen.values())


def classify(line):
    body = line["body"]
    if body is None:
        return "null_body", None
    doc = strict_loads(body)
    if doc is MISSING:
        return "malformed", None
    if not isinstance(doc, dict):
        return "not_object", None
    if not truthy(doc.get("UUID", MISSING)):
        return "missing_uuid", doc
    return None, doc


def site_row(line, doc):
    tag = file_name(line["source_path"])[5:7]
    tagged = dict(doc)
    tagged["country_code"] = tag
    row = {
        "source_path": line["source_path"],
        "pos": line["pos"],
        "fetched_at": line["fetched_at"],
        "poi_uuid": key_text(doc["UUID"]),
        "country_code": as_string(get(doc, "AddressInfo", "Country", "ISOCode")),
        "title": as_string(get(doc, "AddressInfo", "Title")),
        "latitude": as_double(get(doc, "AddressInfo", "Latitude")),
        "longitude": as_double(get(doc, "AddressInfo", "Longitude")),
        "raw": tagged,
    }
    row["payload_hash"] = digest(
        {k: (row[k] if k != "raw_json" else tagged) for k in ["country_code", "latitude", "longitude", "poi_uuid", "title"]}
        | {"raw_json": tagged}
    )
    return row


def children(line, doc):
    conns = doc.get("Connections")
    if not isinstance(conns, list):
        return []
    out = []
    for i, c in enumerate(conns):
        if not isinstance(c, dict):
            reason = "not_object"
        elif not truthy(c.get("ID", MISSING)):
            reason = "falsy_id"
        elif integer_id(c.get("ID")) is None:
            reason = "bad_id"
        else:
            reason = None
        out.append((i, c, reason))
    return out


def connection_row(line, doc, child_pos, child):
    row = {
        "source_path": line["source_path"],
        "pos": line["pos"],
        "child_pos": child_pos,
        "fetched_at": line["fetched_at"],
        "poi_uuid": key_text(doc["UUID"]),
        "connection_id": integer_id(child.get("ID")),
        "connection_type": as_string(get(child, "ConnectionType", "Title")),
        "power_kw": as_double(child.get("PowerKW", MISSING)),
        "voltage": as_rounded_int(child.get("Voltage", MISSING)),
        "amperage": as_rounded_int(child.get("Amps", MISSING)),
        "raw": child,
    }
    row["payload_hash"] = digest(
        {k: row[k] for k in ["amperage", "connection_id", "connection_type", "poi_uuid", "power_kw", "voltage"]}
        | {"raw_json": child}
    )
    return row


def valid_sites_and_connections(rows):
    sites, conns = [], []
    for line in distinct_loaded_lines(rows):
        reason, doc = classify(line)
        if reason is not None:
            continue
        sites.append(site_row(line, doc))
        for i, c, r in children(line, doc):
            if r is None:
                conns.append(connection_row(line, doc, i, c))
    return sites, conns


def first_per(rows, key, order):
    best = {}
    for r in sorted(rows, key=lambda r: tuple(r[o] for o in order)):
        best.setdefault(tuple(r[k] for k in key), r)
    return best


def merge_sites(stored: dict, snapshots: list, batches: dict):
    """stored: poi_uuid -> row dict; batches: snapshot -> {uuid: site row}.
    Returns the final table and per-snapshot counts."""
    table = {k: dict(v) for k, v in stored.items()}
    counts = []
    for snap in snapshots:
        ins = upd = 0
        for uuid, b in batches.get(snap, {}).items():
            cur = table.get(uuid)
            values = {k: b[k] for k in ["country_code", "title", "latitude", "longitude", "payload_hash"]}
            values["raw_json"] = canonical(b["raw"])
            if cur is None:
                table[uuid] = {"poi_uuid": uuid, **values, "created_at": snap, "updated_at": snap}
                ins += 1
            elif cur.get("payload_hash") is None or cur["payload_hash"] != b["payload_hash"]:
                cur.update(values)
                upd += 1
        n = len(batches.get(snap, {}))
        counts.append((snap, n, ins, upd, n - ins - upd))
    return table, counts
