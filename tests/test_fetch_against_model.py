"""Fetch jobs compared with a brute-force model of the work list and responses."""

from __future__ import annotations

import json
import os
from datetime import datetime, timezone

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chargelake.plans import fetch_jobs
from chargelake.sources.feed_api import CountryFeedDataSource
from chargelake.sources.landing import LandingZone
from tests import reference_model as RM


@pytest.fixture(scope="module", params=["odd", "sf0.1"])
def base(request, data_dir):
    return os.path.join(data_dir, request.param)


def _load(base):
    runs = pd.read_parquet(os.path.join(base, "fetch_runs.parquet")).to_dict("records")
    iso = set(pd.read_parquet(os.path.join(base, "iso_countries.parquet"))["country_code"])
    resp = pd.read_parquet(os.path.join(base, "feed_responses.parquet"))
    resp["max_results"] = resp["max_results"].astype("object").where(resp["max_results"].notna(), None)
    resp["http_status"] = resp["http_status"].astype("object").where(resp["http_status"].notna(), None)
    return runs, iso, resp.to_dict("records")


def _worklist(runs, iso):
    out = set()
    for r in runs:
        codes = r["requested_codes"]
        codes = sorted(iso) if codes is None else list(codes)
        for c in codes:
            if c is not None:
                out.add((r["run_id"], c.upper()))
    return out


def _status(resp):
    if resp["http_status"] is None:
        return "network_error", None
    if resp["http_status"] != 200:
        return "http_error", None
    v = RM.strict_loads(resp["body"])
    if v is RM.MISSING:
        return "invalid_json", None
    if not isinstance(v, list):
        return "not_array", None
    return ("empty" if not v else "ok"), len(v)


def test_worklist_and_validation(spark, base):
    runs, iso, _ = _load(base)
    want = {}
    for run_id, code in _worklist(runs, iso):
        want[(run_id, code)] = "bad_length" if len(code) != 2 else ("unknown" if code not in iso else "ok")
    got = {(r.run_id, r.country_code): r.status for r in fetch_jobs.validate_country_codes(spark, base).collect()}
    assert got == want


def test_response_status(spark, base):
    _, _, resp = _load(base)
    want = {r["response_id"]: _status(r) for r in resp}
    got = {r.response_id: (r.status, r.n_documents) for r in fetch_jobs.feed_response_status(spark, base).collect()}
    assert got == want


def test_pending_and_outcomes(spark, base):
    runs, iso, resp = _load(base)
    start = {r["run_id"]: r["started_at"] for r in runs}
    ok_times = {}
    for r in resp:
        if _status(r)[0] == "ok":
            ok_times.setdefault(r["country_code"], []).append(r["requested_at"])
    work = _worklist(runs, iso)
    pending = {
        (run_id, c)
        for run_id, c in work
        if len(c) == 2 and c in iso and not any(t < start[run_id] for t in ok_times.get(c, []))
    }
    got = {(r.run_id, r.country_code) for r in fetch_jobs.pending_countries(spark, base).collect()}
    assert got == pending

    outcomes = {}
    for run_id, c in work:
        own = sorted(
            (r for r in resp if r["run_id"] == run_id and r["country_code"] == c),
            key=lambda r: (r["requested_at"], r["response_id"]),
        )
        first = own[0] if own else None
        if len(c) != 2:
            o = "bad_length"
        elif c not in iso:
            o = "unknown"
        elif any(t < start[run_id] for t in ok_times.get(c, [])):
            o = "already_landed"
        elif first is None:
            o = "no_response"
        else:
            s = _status(first)[0]
            o = "landed" if s == "ok" else s
        n = _status(first)[1] if first is not None and o in ("empty", "landed") else None
        outcomes[(run_id, c)] = (o, first["response_id"] if first else None, n)
    got = {
        (r.run_id, r.country_code): (r.outcome, r.response_id, r.n_documents)
        for r in fetch_jobs.fetch_country_feeds(spark, base).collect()
    }
    assert got == outcomes


def test_landing_and_resume(spark, base):
    _, _, resp = _load(base)
    first = {}
    for r in sorted(resp, key=lambda r: (r["requested_at"], r["response_id"])):
        if _status(r)[0] == "ok":
            first.setdefault(r["country_code"], r)
    want = {}
    for c, r in first.items():
        for i, el in enumerate(json.loads(r["body"])):
            want[(c, i)] = (f"pois_{c}.json", r["response_id"], RM.canonical(el))
    for job in (fetch_jobs.land_feed_documents, fetch_jobs.resume_fetch_after_stop):
        rows = job(spark, base).collect()
        got = {
            (r.country_code, r.pos): (r.file_name, r.response_id, RM.canonical(json.loads(r.document)))
            for r in rows
        }
        assert len(rows) == len(got)
        assert got == want


def test_max_results(spark, base):
    _, _, resp = _load(base)
    want = set()
    for r in resp:
        if _status(r)[0] != "ok":
            continue
        cap = r["max_results"]
        for i, el in enumerate(json.loads(r["body"])):
            if cap is None or cap <= 0 or i < cap:
                uuid = el.get("UUID") if isinstance(el, dict) else None
                want.add((r["response_id"], i, uuid if isinstance(uuid, str) else None))
    got = {(r.response_id, r.pos, r.uuid) for r in fetch_jobs.feed_max_results(spark, base).collect()}
    assert got == want


def _scan_state(body):
    if body is None:
        return "missing", None
    v = RM.strict_loads(body)
    if v is RM.MISSING:
        return "malformed", None
    if not RM.truthy(v):
        return "empty", 0
    if not isinstance(v, list):
        return "not_array", None
    return "ok", len(v)


def test_safe_scan_and_health(spark, base):
    _, _, resp = _load(base)
    want = {r["response_id"]: _scan_state(r["body"]) for r in resp if r["http_status"] == 200}
    got = {r.response_id: (r.status, r.n_documents) for r in fetch_jobs.safe_json_scan(spark, base).collect()}
    assert got == want
    health = {}
    for r in resp:
        s, n = _status(r)
        h = health.setdefault(r["country_code"], {"requests": 0, "documents": 0, "failures": 0, "ok": 0})
        h["requests"] += 1
        h["ok"] += s == "ok"
        h["documents"] += n if s == "ok" else 0
        h["failures"] += s in ("network_error", "http_error")
    got = {r.country_code: r for r in fetch_jobs.feed_health_by_country(spark, base).collect()}
    assert got.keys() == health.keys()
    for c, h in health.items():
        g = got[c]
        assert (g.requests, g.ok, g.documents) == (h["requests"], h["ok"], h["documents"])
        assert g.network_errors + g.http_errors + g.invalid_json + g.not_array + g.empty + g.ok == g.requests
        assert abs(g.failure_rate - h["failures"] / h["requests"]) < 1e-12


def test_feed_source_answers_from_recorded_responses(spark, base):
    runs, iso, resp = _load(base)
    work = _worklist(runs, iso)
    codes = {c for _r, c in work if len(c) == 2 and c in iso}
    first = {}
    for r in sorted(resp, key=lambda r: (r["requested_at"], r["response_id"])):
        first.setdefault(r["country_code"], r)
    got = {r.country_code: (r.http_status, r.status) for r in fetch_jobs.country_feed_source(spark, base).collect()}
    assert set(got) == codes
    for c in codes:
        if c in first:
            assert got[c] == (first[c]["http_status"], _status(first[c])[0])
        else:
            assert got[c] == (None, "network_error")


def test_overlapping_runs_land_a_country_once(spark, scratch, monkeypatch):
    """Both runs start before either answer arrives; the feed is made up."""
    at = [datetime(2026, 3, 2, hour, tzinfo=timezone.utc) for hour in range(4)]
    tables = {
        "fetch_runs": ([(1, at[0], ["SE"]), (2, at[1], ["SE"])], "run_id long, started_at timestamp, requested_codes array<string>"),
        "iso_countries": ([("SE",)], "country_code string"),
        "feed_responses": (
            [(n, n, "SE", at[n + 1], 0, 200, None, f'[{{"UUID": "a{n}"}}, {{"UUID": "b"}}]') for n in (1, 2)],
            "response_id long, run_id long, country_code string, requested_at timestamp, max_results int, http_status int, error string, body string",
        ),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
    monkeypatch.setattr(fetch_jobs, "new_run_dir", lambda _spark, job: f"{scratch}/{job}")
    outcomes = fetch_jobs.fetch_country_feeds(spark, scratch).collect()
    assert [(r.outcome, r.n_documents) for r in outcomes] == [("landed", 2)] * 2
    landed = LandingZone(spark, f"{scratch}/fetch/landing").read().collect()
    assert sorted((r.pos, r.response_id, json.loads(r.document)["UUID"]) for r in landed) == [(0, 1, "a1"), (1, 1, "b")]


def test_recorded_answers_are_read_a_few_at_a_time(scratch):
    """The countries and their answers are made up; each answer has 200 kB."""
    codes = [f"{a}{b}" for a in "ABCDEFGH" for b in "ABCDEFGH"]
    rows = [
        {"country_code": c, "requested_at": datetime(2026, 3, day, tzinfo=timezone.utc), "response_id": 100 * day + n, "http_status": 200, "body": f"[{day}]".ljust(200_000), "error": None}
        for day in (6, 5, 4, 3, 2, 1)
        for n, c in enumerate(codes)
    ]
    types = [("country_code", pa.string()), ("requested_at", pa.timestamp("us", "UTC")), ("response_id", pa.int64()), ("http_status", pa.int32()), ("body", pa.string()), ("error", pa.string())]
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(types)), f"{scratch}/answers.parquet", row_group_size=8)
    del rows
    reader = CountryFeedDataSource({"countries": ",".join(codes), "transport": "recorded", "recorded_path": f"{scratch}/answers.parquet"}).reader(None)
    before, held, got = pa.total_allocated_bytes(), 0, {}
    for answer in reader.read(reader.partitions()[0]):
        held = max(held, pa.total_allocated_bytes() - before)
        got |= {r["country_code"]: r["body"].strip() for r in answer.to_pylist()}
    assert got == dict.fromkeys(codes, "[1]")
    assert held < 20_000_000  # of 77 MB
