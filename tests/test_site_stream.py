"""The streaming site table; sites and titles are made up for the test."""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import functions as F

from chargelake.specs import POIS
from chargelake.streaming import landing_stream

WEEKS = [datetime(2026, 3, 2, 2), datetime(2026, 3, 9, 2), datetime(2026, 3, 16, 2)]


def _land(spark, folder, lines):
    """One file of (week, position, site, title) lines."""
    rows = []
    for week, pos, site, title in lines:
        body = json.dumps({"UUID": site, "AddressInfo": {"Title": title}})
        rows.append((f"landing/{WEEKS[week]:%Y%m%dT%H%M%S}/n1/pois_DE.json", WEEKS[week], pos, WEEKS[week], body))
    spark.createDataFrame(rows, landing_stream.LINE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_batches_write_only_the_sites_they_change(spark, scratch):
    folder, state = f"{scratch}/landing", f"{scratch}/state"
    stored = [("s0", "DE", "kept", None, None, "{}", WEEKS[0], WEEKS[0], None), ("s1", "DE", "old", None, None, "{}", WEEKS[0], WEEKS[0], None)]
    spark.createDataFrame(stored, POIS.schema).write.parquet(f"{scratch}/stored")

    def run():
        landing_stream.start_site_ingest(spark, folder, f"{scratch}/stored", state, f"{scratch}/checkpoint").awaitTermination()
        table = landing_stream.read_site_table(spark, f"{scratch}/stored", state).collect()
        assert len({r.poi_uuid for r in table}) == len(table)
        return {r.poi_uuid: (r.title, r.created_at) for r in table}

    def written():
        batches = spark.read.parquet(f"{state}/sites").select("batch", "poi_uuid").collect()
        last = max(r.batch for r in batches)
        return {r.poi_uuid for r in batches if r.batch == last}

    _land(spark, folder, [(1, 5, "s1", "second"), (1, 6, "s1", "loses"), (1, 7, "s2", "new"), (1, 8, "", "no key")])
    first = run()
    assert first == {"s0": ("kept", WEEKS[0]), "s1": ("second", WEEKS[0]), "s2": ("new", WEEKS[1])}
    # Restarted: an earlier line of the same week wins, and a late week gives way to the later one.
    _land(spark, folder, [(1, 1, "s1", "winner"), (0, 1, "s2", "late"), (2, 1, "s3", "third")])
    second = run()
    assert second == {"s0": ("kept", WEEKS[0]), "s1": ("winner", WEEKS[0]), "s2": ("new", WEEKS[0]), "s3": ("third", WEEKS[2])}
    _land(spark, folder, [(1, 1, "s1", "winner"), (2, 4, "s2", "newest")])
    assert run() == second | {"s2": ("newest", WEEKS[0])}
    assert written() == {"s2"}
    landing_stream.start_quarantine(spark, folder, f"{scratch}/bad", f"{scratch}/bad-checkpoint").awaitTermination()
    assert [r.pos for r in spark.read.parquet(f"{scratch}/bad").collect()] == [8]


def test_the_lines_of_one_file_are_parsed_by_several_tasks(spark, scratch):
    spark.createDataFrame([], POIS.schema).write.parquet(f"{scratch}/stored")
    _land(spark, f"{scratch}/landing", [(0, pos, f"s{pos}", "title") for pos in range(64)])
    landing_stream.start_site_ingest(spark, f"{scratch}/landing", f"{scratch}/stored", f"{scratch}/state", f"{scratch}/checkpoint").awaitTermination()
    written = spark.read.parquet(f"{scratch}/state/lines")
    assert written.count() == 64
    assert written.select(F.input_file_name()).distinct().count() > 1
