"""Landing-zone jobs compared with the brute-force model, row for row.

Runs on the small copy with nulls, repeats and repeated keys (``odd``) and on
sf0.01.
"""

from __future__ import annotations

import os

import pandas as pd
import pytest

from chargelake.plans import landing_jobs
from tests import reference_model as RM


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def base(request, data_dir):
    return os.path.join(data_dir, request.param)


def _rows(base):
    df = pd.read_parquet(os.path.join(base, "site_documents.parquet"))
    df["fetched_at"] = df["fetched_at"].astype("int64")
    return df.to_dict("records")


def _model(base):
    rows = _rows(base)
    lines = RM.distinct_loaded_lines(rows)
    return rows, lines


def test_statuses_and_reasons(spark, base):
    _, lines = _model(base)
    want = {}
    for line in lines:
        reason, _ = RM.classify(line)
        if reason is not None:
            want[(line["source_path"], line["pos"])] = reason
    got = {
        (r.source_path, r.pos): r.reason
        for r in landing_jobs.rejected_site_documents(spark, base).collect()
    }
    assert got == want


def test_site_rows_and_digests(spark, base):
    rows, _ = _model(base)
    sites, _ = RM.valid_sites_and_connections(rows)
    want = {
        (s["source_path"], s["pos"]): (
            s["poi_uuid"],
            s["country_code"],
            s["title"],
            s["latitude"],
            s["longitude"],
            RM.canonical(s["raw"]),
            s["payload_hash"],
        )
        for s in sites
    }
    df = landing_jobs.extract_pois(spark, base)
    hashes = {
        (r.source_path, r.pos): r.payload_hash for r in landing_jobs.site_payload_hashes(spark, base).collect()
    }
    got = {
        (r.source_path, r.pos): (
            r.poi_uuid,
            r.country_code,
            r.title,
            r.latitude,
            r.longitude,
            r.raw_json,
            hashes[(r.source_path, r.pos)],
        )
        for r in df.collect()
    }
    assert got.keys() == want.keys()
    bad = [k for k in want if got[k] != want[k]]
    assert not bad, (bad[:3], [got[k] for k in bad[:1]], [want[k] for k in bad[:1]])


def test_connection_rows(spark, base):
    rows, _ = _model(base)
    _, conns = RM.valid_sites_and_connections(rows)
    want = {
        (c["source_path"], c["pos"], c["child_pos"]): (
            c["poi_uuid"],
            c["connection_id"],
            c["connection_type"],
            c["power_kw"],
            c["voltage"],
            c["amperage"],
            RM.canonical(c["raw"]),
        )
        for c in conns
    }
    got = {
        (r.source_path, r.pos, r.child_pos): (
            r.poi_uuid,
            r.connection_id,
            r.connection_type,
            r.power_kw,
            r.voltage,
            r.amperage,
            r.raw_json,
        )
        for r in landing_jobs.extract_connections(spark, base).collect()
    }
    assert got.keys() == want.keys()
    bad = [k for k in want if got[k] != want[k]]
    assert not bad, (bad[:3], [got[k] for k in bad[:1]], [want[k] for k in bad[:1]])


def test_first_document_per_site(spark, base):
    rows, _ = _model(base)
    sites, _ = RM.valid_sites_and_connections(rows)
    best = RM.first_per(sites, ["fetched_at", "poi_uuid"], ["source_path", "pos"])
    got = {
        (r.poi_uuid, r.fetched_at.timestamp()): (r.source_path, r.pos)
        for r in landing_jobs.first_document_per_site(spark, base).collect()
    }
    want = {(k[1], k[0] / 1e6): (v["source_path"], v["pos"]) for k, v in best.items()}
    assert got == want


def test_overflow_fields(spark, base):
    rows, lines = _model(base)
    mapped = {"UUID", "AddressInfo", "Connections", "country_code"}
    want = {}
    for line in lines:
        reason, doc = RM.classify(line)
        if reason is None:
            extra = {k: v for k, v in doc.items() if k not in mapped}
            want[(line["source_path"], line["pos"])] = (sorted(extra), RM.canonical(extra))
    got = {
        (r.source_path, r.pos): (list(r.overflow_keys), r.overflow)
        for r in landing_jobs.overflow_fields_json(spark, base).collect()
    }
    assert got == want
