"""The job from fetched responses to tables, and adding a snapshot, against the model."""

from __future__ import annotations

import json
import os

import pandas as pd
from pyspark.sql import functions as F

from chargelake.plans import load_jobs
from chargelake.sources.tables import read_table, scan_connections, scan_pois
from tests import reference_model as RM
from tests.test_fetch_against_model import _load, _status, _worklist

VALUES = ["country_code", "title", "latitude", "longitude", "payload_hash"]


def _expected(base):
    runs, iso, responses = _load(base)
    asked = {(run, code) for run, code in _worklist(runs, iso) if code in iso}
    first = {}
    for r in sorted(responses, key=lambda r: (r["requested_at"], r["response_id"])):
        if (r["run_id"], r["country_code"]) in asked and _status(r)[0] == "ok":
            first.setdefault(r["country_code"], r)
    lines = [
        {"source_path": f"pois_{code}.json", "pos": n, "fetched_at": 1, "body": json.dumps(doc)}
        for code, r in first.items()
        for n, doc in enumerate(RM.strict_loads(r["body"]))
    ]
    sites, connections = RM.valid_sites_and_connections(lines)
    stored = pd.read_parquet(os.path.join(base, "stored_pois.parquet")).astype(object)
    stored = stored.where(stored.notna(), None).to_dict("records")
    best = {r["poi_uuid"]: r for r in RM.first_per(sites, ["poi_uuid"], ["source_path", "pos"]).values()}
    table, _ = RM.merge_sites({r["poi_uuid"]: r for r in stored}, [1], {1: best})
    children = pd.read_parquet(os.path.join(base, "stored_connections.parquet"))
    keys = {(c["poi_uuid"], c["connection_id"]) for c in connections} | set(zip(children["poi_uuid"], children["connection_id"]))
    counts = pd.Series([uuid for uuid, _ in keys]).value_counts()
    return {(uuid, *(r[v] for v in VALUES), int(counts.get(uuid, 0))) for uuid, r in table.items()}


def test_fetch_and_load(spark, sf0001):
    rows = load_jobs.fetch_and_load_sites(spark, sf0001).collect()
    assert {(r.poi_uuid, *(r[v] for v in VALUES), r.n_connections) for r in rows} == _expected(sf0001)


def test_runs_one_after_another(spark, sf0001, scratch):
    runs, iso, responses = (read_table(spark, sf0001, t) for t in ("fetch_runs", "iso_countries", "feed_responses"))
    stored = scan_pois(spark, sf0001), scan_connections(spark, sf0001)
    first = runs.select(F.min("run_id")).first()[0]
    for part in (F.col("run_id") == first, F.lit(True), F.lit(True)):
        sites, _ = load_jobs.fetch_and_load(spark, scratch, runs.where(part), iso, responses.where(part), *stored)
    found = {(r.poi_uuid, *(r[v] for v in VALUES)) for r in sites.collect()}
    assert found == {row[:-1] for row in _expected(sf0001)}
