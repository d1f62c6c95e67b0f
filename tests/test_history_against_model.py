"""Snapshot history jobs compared with the brute-force model."""

from __future__ import annotations

import os
from collections import Counter

import pandas as pd
import pytest

from chargelake.plans import history_jobs, landing_jobs
from tests import reference_model as RM


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def model(request, data_dir):
    base = os.path.join(data_dir, request.param)
    rows = pd.read_parquet(os.path.join(base, "site_documents.parquet"))
    rows["fetched_at"] = rows["fetched_at"].astype("int64")
    rows = rows.to_dict("records")
    sites, conns = RM.valid_sites_and_connections(rows)
    docs = {}
    for line in RM.distinct_loaded_lines(rows):
        reason, doc = RM.classify(line)
        if reason is None:
            docs[(line["source_path"], line["pos"])] = doc
    best = RM.first_per(sites, ["fetched_at", "poi_uuid"], ["source_path", "pos"])
    by_site = {}
    for (snap, uuid), row in sorted(best.items()):
        by_site.setdefault(uuid, []).append(row)
    return base, sites, conns, docs, best, by_site


def _us(ts):
    return int(round(ts.timestamp() * 1e6))


def test_change_history(spark, model):
    base, _, _, _, _, by_site = model
    want = set()
    for uuid, seq in by_site.items():
        starts = [r for i, r in enumerate(seq) if i == 0 or seq[i - 1]["payload_hash"] != r["payload_hash"]]
        for j, r in enumerate(starts):
            nxt = starts[j + 1]["fetched_at"] if j + 1 < len(starts) else None
            want.add((uuid, r["fetched_at"], nxt, r["payload_hash"]))
    got = {
        (r.poi_uuid, _us(r.valid_from), _us(r.valid_to) if r.valid_to else None, r.payload_hash)
        for r in history_jobs.site_change_history(spark, base).collect()
    }
    assert got == want


def test_country_and_status_changes(spark, model):
    base, _, _, docs, _, by_site = model
    want_c, want_s = set(), Counter()
    for uuid, seq in by_site.items():
        for a, b in zip(seq, seq[1:]):
            if a["country_code"] != b["country_code"]:
                want_c.add((uuid, b["fetched_at"], a["country_code"], b["country_code"]))
            sa = RM.as_string(RM.get(docs[(a["source_path"], a["pos"])], "StatusType", "Title"))
            sb = RM.as_string(RM.get(docs[(b["source_path"], b["pos"])], "StatusType", "Title"))
            if sa != sb:
                want_s[(sa, sb)] += 1
    got_c = {
        (r.poi_uuid, _us(r.fetched_at), r.old_country, r.new_country)
        for r in history_jobs.sites_changing_country(spark, base).collect()
    }
    assert got_c == want_c
    got_s = {(r.from_status, r.to_status): r.n_transitions for r in history_jobs.status_transitions(spark, base).collect()}
    assert got_s == dict(want_s)


def test_power_changes(spark, model):
    base, _, conns, _, _, _ = model
    best = RM.first_per(conns, ["fetched_at", "poi_uuid", "connection_id"], ["source_path", "pos", "child_pos"])
    seqs = {}
    for (snap, uuid, cid), row in sorted(best.items()):
        seqs.setdefault((uuid, cid), []).append(row)
    want = set()
    for (uuid, cid), seq in seqs.items():
        for a, b in zip(seq, seq[1:]):
            if a["power_kw"] != b["power_kw"]:
                want.add((uuid, cid, b["fetched_at"], a["power_kw"], b["power_kw"]))
    got = {
        (r.poi_uuid, r.connection_id, _us(r.fetched_at), r.old_kw, r.new_kw)
        for r in history_jobs.connection_power_changes(spark, base).collect()
    }
    assert got == want


def test_snapshot_diff(spark, model):
    base, _, _, _, best, _ = model
    snaps = sorted({k[0] for k in best})
    per = {s: {u: r["payload_hash"] for (ss, u), r in best.items() if ss == s} for s in snaps}
    want = {}
    for i, s in enumerate(snaps):
        cur, prev = per[s], per[snaps[i - 1]] if i else {}
        want[s] = (
            sum(u not in prev for u in cur),
            sum(u in prev and prev[u] != h for u, h in cur.items()),
            sum(u in prev and prev[u] == h for u, h in cur.items()),
            sum(u not in cur for u in prev),
        )
    got = {_us(r.fetched_at): (r.appeared, r.changed, r.unchanged, r.vanished) for r in history_jobs.snapshot_diff(spark, base).collect()}
    assert got == want


def test_vanished_and_operators(spark, model):
    base, sites, conns, docs, best, _ = model
    last = max(s["fetched_at"] for s in sites)
    stored = set(pd.read_parquet(os.path.join(base, "stored_pois.parquet")).poi_uuid)
    seen = {}
    for s in sites:
        seen[s["poi_uuid"]] = max(seen.get(s["poi_uuid"], 0), s["fetched_at"])
    in_last = {s["poi_uuid"] for s in sites if s["fetched_at"] == last}
    want = {(u, seen.get(u), u in stored) for u in stored | set(seen) if u not in in_last}
    got = {(r.poi_uuid, _us(r.last_seen) if r.last_seen else None, r.in_stored) for r in history_jobs.vanished_sites(spark, base).collect()}
    assert got == want
    op = {}
    for (snap, uuid), r in best.items():
        if snap == last:
            op[uuid] = RM.as_string(RM.get(docs[(r["source_path"], r["pos"])], "OperatorInfo", "Title"))
    kept = RM.first_per([c for c in conns if c["fetched_at"] == last], ["poi_uuid", "connection_id"], ["source_path", "pos", "child_pos"])
    n_sites, n_conns, kw = Counter(op.values()), Counter(), Counter()
    for (uuid, _cid), c in kept.items():
        n_conns[op[uuid]] += 1
        kw[op[uuid]] += c["power_kw"] or 0.0
    want_o = {o: (n_sites[o], n_conns[o], kw[o]) for o in n_sites}
    got_o = {r.operator: (r.n_sites, r.n_connections, round(r.total_kw, 6)) for r in history_jobs.operator_rollup(spark, base).collect()}
    assert got_o == {k: (a, b, round(c, 6)) for k, (a, b, c) in want_o.items()}


def test_conflicts_and_cross_country(spark, model):
    base, sites, _, docs, _, _ = model
    groups = {}
    for s in sites:
        groups.setdefault((s["fetched_at"], s["poi_uuid"]), []).append(s)
    want = {}
    for key, rows in groups.items():
        if len(rows) >= 2:
            contents = set()
            for r in rows:
                d = dict(docs[(r["source_path"], r["pos"])])
                d.pop("country_code", None)
                contents.add(RM.canonical(d))
            w = min(rows, key=lambda r: (r["source_path"], r["pos"]))
            want[key] = (len(rows), len(contents), w["source_path"], w["pos"])
    got = {
        (_us(r.fetched_at), r.poi_uuid): (r.n_documents, r.n_contents, r.winner_path, r.winner_pos)
        for r in landing_jobs.duplicate_uuid_conflicts(spark, base).collect()
    }
    assert got == want
    want_x = {
        (s["source_path"], s["pos"])
        for s in sites
        if s["country_code"] is None or s["country_code"] != s["source_path"].rsplit("/", 1)[-1][5:7]
    }
    got_x = {(r.source_path, r.pos) for r in landing_jobs.cross_country_listings(spark, base).collect()}
    assert got_x == want_x
