"""Merges that restart under other settings, and inputs beyond former limits.

All documents and rows are made up for the tests.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from chargelake.operators import documents as D
from chargelake.operators import components
from chargelake.operators.components import connected_components
from chargelake.operators.proximity import proximity_clusters
from chargelake.plans.ingest import ConstraintViolation, SnapshotMerge, snapshot_instant
from chargelake.specs import CONNECTIONS, POIS

EXACT = 9007199254740993  # a double can't hold it


def _lines(spark, snapshots=2, sites=40):
    rows = []
    for week in range(snapshots):
        at = datetime(2026, 3, 2 + 7 * week, 2, tzinfo=timezone.utc)
        for n in range(sites):
            doc = {
                "UUID": f"site-{n:03d}",
                "Serial": EXACT,
                "AddressInfo": {"Title": f"Stop {n} week {week}", "Country": {"ISOCode": "SE"}},
                "Connections": [{"ID": n * 10 + 1, "PowerKW": 11 + week, "Serial": EXACT}],
            }
            rows.append((f"landing/{week}/a/pois_SE.json", n, at, json.dumps(doc)))
    lines = spark.createDataFrame(rows, "source_path string, pos int, fetched_at timestamp, body string")
    lines = lines.withColumn("country_tag", D.file_country(F.col("source_path")))
    return D.classify(lines).where("valid")


class _Stopped(Exception):
    pass


def _stop_after_first(step, index):
    if (step, index) == ("committed", 0):
        raise _Stopped


def test_restart_with_other_ranges(spark, scratch):
    valid = _lines(spark)
    with pytest.raises(_Stopped):
        SnapshotMerge(spark, f"{scratch}/a", range_rows=6).run(None, None, valid, stop_hook=_stop_after_first)
    again = SnapshotMerge(spark, f"{scratch}/a", range_rows=30)
    again.run(None, None, valid)
    sites, connections = again.latest()
    assert sites.count() == connections.count() == 40
    assert sites.where("title like '%week 1'").count() == 40
    assert {json.loads(r.raw_json)["Serial"] for r in sites.collect() + connections.collect()} == {EXACT}


def test_broken_constraint_is_not_published(spark, scratch):
    orphan = spark.createDataFrame(
        [(1, "nowhere", 5)], "id long, poi_uuid string, connection_id long"
    )
    job = SnapshotMerge(spark, f"{scratch}/b", range_rows=15)
    with pytest.raises(ConstraintViolation, match="orphan"):
        job.run(None, orphan, _lines(spark, snapshots=1))
    assert job.commits() == []


def test_snapshot_time_outside_utc(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        found = spark.range(1).select(F.unix_seconds(snapshot_instant(F.lit("20260302T020000")))).first()[0]
        assert found == datetime(2026, 3, 2, 2, tzinfo=timezone.utc).timestamp()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_long_chain_is_one_cluster(spark, scratch):
    chain = [(f"p{n:04d}", 0.2 * n - 30, 10.0, "stop") for n in range(150)]
    points = spark.createDataFrame(chain + [("z", 80.0, 10.0, "stop")], "poi_uuid string, latitude double, longitude double, key string")
    rows = proximity_clusters(spark, points, "key", 25.0, f"{scratch}/c").collect()
    assert {(r.cluster_id, r.cluster_size) for r in rows} == {("p0000", 150), ("z", 1)}


@pytest.mark.parametrize("part_edges", [10, 10_000])
def test_components(spark, part_edges, monkeypatch):
    monkeypatch.setattr(components, "PART_EDGES", part_edges)
    edges = [(i, i + 1) for i in range(100)] + [(200, 201), (300, 300), (None, 7), (201, 202), (202, 200)]
    rows = connected_components(spark, spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()
    assert {r.node: r.component for r in rows} == {i: 0 for i in range(101)} | {200: 200, 201: 200, 202: 200}
    assert connected_components(spark, spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def test_edges_of_a_large_group_are_dealt_out(spark):
    star = spark.range(1, 100_001).select(F.col("id").alias("u"), F.lit(0).cast("long").alias("v"))
    both = star.unionByName(star.select(F.col("v").alias("u"), F.col("u").alias("v")))
    dealt = both.withColumn("part", F.pmod(F.xxhash64("v"), F.lit(20)))
    assert dealt.groupBy("u", "part").count().agg(F.max("count")).first()[0] < 6_000
    rows = connected_components(spark, star, "u", "v").groupBy("component").count().collect()
    assert [tuple(r) for r in rows] == [(0, 100_001)]


def test_version_log_names_readable_versions(spark, scratch):
    job = SnapshotMerge(spark, f"{scratch}/d", range_rows=15)
    job.run(None, None, _lines(spark))
    first, second = job.version_log().orderBy("snapshot").collect()
    assert (first.n_pois, first.pois_changed, second.n_pois, second.connections_changed) == (40, 40, 40, 40)
    assert first.pois_version < second.pois_version
    assert job.at(job.commits()[0])[0].where("title like '%week 0'").count() == 40


def test_later_snapshot_joins_the_same_state(spark, scratch):
    valid = _lines(spark, snapshots=3).withColumn("week", F.split("source_path", "/")[1].cast("int"))
    early, late = valid.where("week < 2").drop("week"), valid.where("week = 2 and pos < 10").drop("week")
    empty = [spark.createDataFrame([], spec.schema) for spec in (POIS, CONNECTIONS)]
    job = SnapshotMerge(spark, f"{scratch}/e", range_rows=15)
    assert job.add(*empty, early, "early").groupBy("table_name", "action").count().count() == 2
    changed = job.add(*empty, late, "late").collect()
    assert sorted((r.table_name, r.action) for r in changed) == [("connections", "updated")] * 10 + [("pois", "updated")] * 10
    assert job.add(*empty, late, "late").count() == 0
    whole = SnapshotMerge(spark, f"{scratch}/f", range_rows=15)
    whole.run(None, None, early.unionByName(late))
    for one, other in zip(job.latest(), whole.latest()):
        assert one.exceptAll(other).count() == other.exceptAll(one).count() == 0
    with pytest.raises(ValueError, match="older"):
        job.run(None, None, early.withColumn("fetched_at", F.lit("2026-01-01").cast("timestamp")), load="too old")
