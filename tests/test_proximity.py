"""Proximity searches compared with brute force over every pair."""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest

from chargelake.operators import proximity as P
from chargelake.plans import proximity_jobs

R = 6371.0088


def hav(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dp, dq = p2 - p1, math.radians(b[1]) - math.radians(a[1])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dq / 2) ** 2
    return 2 * R * math.asin(min(1.0, math.sqrt(h)))


def brute_nearest(sites, fast):
    out = {}
    for u, lat, lon in sites:
        best = None
        for v, flat, flon in fast:
            if v == u:
                continue
            cand = (hav((lat, lon), (flat, flon)), v)
            if best is None or cand < best:
                best = cand
        if best is not None:
            out[u] = best
    return out


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_nearest_fast_charger_matches_brute_force(spark, data_dir, name):
    base = os.path.join(data_dir, name)
    pois = pd.read_parquet(os.path.join(base, "stored_pois.parquet"))
    conns = pd.read_parquet(os.path.join(base, "stored_connections.parquet"))
    pois = pois[pois.latitude.notna() & pois.longitude.notna()]
    fast_ids = set(conns.loc[conns.power_kw >= 50, "poi_uuid"])
    sites = list(zip(pois.poi_uuid, pois.latitude, pois.longitude))
    fast = [s for s in sites if s[0] in fast_ids]
    want = brute_nearest(sites, fast)
    got = {r.poi_uuid: (r.distance_km, r.nearest_uuid) for r in proximity_jobs.nearest_fast_charger(spark, base).collect()}
    assert got.keys() == want.keys()
    for u, (d, v) in want.items():
        assert got[u][1] == v, u
        assert abs(got[u][0] - d) < 1e-6, u


def test_nearest_across_poles_and_antimeridian(spark, scratch):
    # Made-up points placed near the poles, on both sides of the antimeridian,
    # stacked on one spot, and far from everything.
    rows = [
        ("a", 89.99, 10.0), ("b", 89.99, -170.0), ("c", 0.0, 179.999), ("d", 0.0, -179.999),
        ("e", 0.0, 0.0), ("f", 0.0, 0.0), ("g", 0.0, 0.0), ("h", -45.0, 100.0), ("i", 10.0, 10.0),
    ]
    sites = spark.createDataFrame(rows, "poi_uuid string, latitude double, longitude double")
    fast = sites.where("poi_uuid in ('b','c','d','f','g','i')")
    got = {r.poi_uuid: (r.nearest_uuid, r.distance_km) for r in P.nearest_fast(spark, sites, fast, scratch).collect()}
    want = brute_nearest(rows, [r for r in rows if r[0] in "bcdfgi"])
    assert {k: v[0] for k, v in got.items()} == {k: v[1] for k, v in want.items()}
    for k, (d, _v) in want.items():
        assert abs(got[k][1] - d) < 1e-6


def brute_clusters(points, max_km):
    parent = {p[0]: p[0] for p in points}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, a in enumerate(points):
        for b in points[i + 1 :]:
            if a[3] == b[3] and hav((a[1], a[2]), (b[1], b[2])) <= max_km:
                ra, rb = find(a[0]), find(b[0])
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for p in points:
        groups.setdefault(find(p[0]), []).append(p[0])
    out = {}
    for members in groups.values():
        if len(members) > 1:
            for m in members:
                out[m] = (min(members), len(members))
    return out


def test_clusters_chain_and_keys(spark, scratch):
    # Made-up sites: a chain of points 20 km apart (each pair beyond 25 km is
    # joined through the chain), a same-title site far away, a different
    # title close by, and a pile of sites on one spot.
    step = 20.0 / 111.19
    rows = [(f"c{i}", 50.0 + i * step, 8.0, "hub") for i in range(5)]
    rows += [("far", 10.0, 10.0, "hub"), ("other", 50.0, 8.0, "depot"), ("z1", 0.0, 0.0, "pile"), ("z2", 0.0, 0.0, "pile")]
    df = spark.createDataFrame(rows, "poi_uuid string, latitude double, longitude double, title_key string")
    got = {
        r.poi_uuid: (r.cluster_id, r.cluster_size)
        for r in P.proximity_clusters(spark, df, "title_key", 25.0, scratch).collect()
        if r.cluster_size >= 2
    }
    assert got == brute_clusters(rows, 25.0)


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_title_clusters_match_brute_force(spark, data_dir, name):
    from chargelake.functions.text import _key

    base = os.path.join(data_dir, name)
    pois = pd.read_parquet(os.path.join(base, "stored_pois.parquet"))
    pois = pois[pois.latitude.notna() & pois.longitude.notna()]
    pts = [(u, la, lo, _key(t)) for u, la, lo, t in zip(pois.poi_uuid, pois.latitude, pois.longitude, pois.title)]
    pts = [p for p in pts if p[3] is not None]
    want = brute_clusters(pts, 25.0)
    got = {r.poi_uuid: (r.cluster_id, r.cluster_size) for r in proximity_jobs.title_proximity_clusters(spark, base).collect()}
    assert got == want
