"""Tables made of key ranges: what a change writes, removes and checks.

All sites and connections are made up for the tests, some broken on purpose.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from chargelake.operators import documents as D
from chargelake.plans.ingest import SnapshotMerge
from chargelake.specs import POIS

START = datetime(2026, 3, 2, 2, tzinfo=timezone.utc)


def _valid(spark, weeks):
    """Valid documents; ``weeks`` holds one dictionary of site number to title per snapshot."""
    rows = []
    for week, sites in enumerate(weeks):
        for n, title in sites.items():
            children = [{"ID": 10 * n + i, "PowerKW": 11} for i in range(n % 3)]
            doc = {"UUID": f"site-{n:04d}", "AddressInfo": {"Title": title}, "Connections": children}
            rows.append((f"landing/{week}/a/pois_SE.json", n, START + timedelta(weeks=week), json.dumps(doc)))
    lines = spark.createDataFrame(rows, "source_path string, pos int, fetched_at timestamp, body string")
    return D.classify(lines.withColumn("country_tag", D.file_country(F.col("source_path")))).where("valid")


def _titles(sites):
    return {int(r.poi_uuid[5:]): r.title for r in sites.collect()}


def test_only_touched_ranges_are_written(spark, scratch):
    first = {n: "old" for n in range(400)}
    second = first | {n: "new" for n in range(100, 104)} | {1000: "added"}
    job = SnapshotMerge(spark, f"{scratch}/t", range_rows=50)
    job.run(None, None, _valid(spark, [first, second]))
    one, two = job.commits()
    before, after = job.sites.open(one.pois), job.sites.open(two.pois)
    assert len(before.ranges) >= 8 and before.rows == 400 and after.rows == 401
    moved = [a for b, a in zip(before.ranges, after.ranges) if a != b]
    assert len(moved) <= 3 and sum(r.rows for r in moved) < 200
    assert _titles(job.at(one)[0]) == first and _titles(job.at(two)[0]) == second
    children = [(b, a) for b, a in zip(job.children.open(one.connections).ranges, job.children.open(two.connections).ranges) if a != b]
    assert len(children) <= 1  # the added site has one connection, the changed titles none
    assert two.counts["pois"] == {"attempted": 401, "inserted": 1, "updated": 4, "skipped": 396}


def test_removed_sites_stay_in_older_versions_and_may_return(spark, scratch):
    every = {n: "a" for n in range(60)}
    without = {n: t for n, t in every.items() if n not in (7, 8)}
    weeks = [every, without, without, {**without, 8: "back"}]
    job = SnapshotMerge(spark, f"{scratch}/u", range_rows=20)
    job.run(None, None, _valid(spark, weeks), unlisted=2)
    commits = job.commits()
    assert [_titles(job.at(c)[0]) for c in commits] == [every, every, without, weeks[3]]
    gone = {r.poi_uuid: r.n_connections_deleted for r in spark.read.parquet(commits[2].removed).collect()}
    assert gone == {"site-0007": 1, "site-0008": 2} and [bool(c.removed) for c in commits] == [False, False, True, False]
    sites, children = job.latest()
    assert sites.where("poi_uuid = 'site-0008'").first().created_at == datetime(2026, 3, 23, 2)
    ids = [r.id for r in children.where("poi_uuid = 'site-0008'").collect()]
    assert len(ids) == 2 and min(ids) > job.at(commits[0])[1].agg(F.max("id")).first()[0]

    stepwise = SnapshotMerge(spark, f"{scratch}/v", range_rows=1000)
    for snapshot in job.snapshots():
        stepwise.run(None, None, _valid(spark, weeks), until=snapshot, unlisted=2)
    for one, other in zip(job.latest(), stepwise.latest()):
        assert one.exceptAll(other).count() == other.exceptAll(one).count() == 0

    removed = job.remove_sites(None, None, spark.createDataFrame([("site-0001",), ("nowhere",)], "poi_uuid string"))
    assert [tuple(r) for r in removed.collect()] == [("site-0001", 1)]
    assert job.latest()[0].count() == 58 and job.at(commits[-1])[0].count() == 59
    assert job.remove_sites(None, None, spark.createDataFrame([("nowhere",)], "poi_uuid string")).count() == 0


def test_documents_stay_in_the_batch_that_brought_them(spark, scratch):
    weeks = [{n: f"week {week}" for n in range(week, 30)} for week in range(3)]
    stored = POIS.conform(spark.createDataFrame([("kept", "own title", "{}"), ("site-0002", "old", "{}")], "poi_uuid string, title string, raw_json string"))
    job = SnapshotMerge(spark, f"{scratch}/w", range_rows=20)
    job.run(stored, None, _valid(spark, weeks))
    for week, commit in enumerate(job.commits()):
        held = job.sites.read(job.sites.open(commit.pois)).where("raw_json is not null or title is not null")
        assert [r.poi_uuid for r in held.collect()] == ["kept"]
        sites = {r.poi_uuid: r for r in job.at(commit)[0].collect()}
        assert len(sites) == 31 and (sites["kept"].title, sites["kept"].raw_json) == ("own title", "{}")
        for n in range(30):
            site = sites[f"site-{n:04d}"]
            assert site.title == json.loads(site.raw_json)["AddressInfo"]["Title"] == f"week {min(n, week)}"
    connections = job.latest()[1].collect()
    assert len(connections) == 30 and all(json.loads(r.raw_json)["ID"] == r.connection_id and r.power_kw == 11 for r in connections)
