"""From fetched responses to the stored tables, in one job.

A state folder holds a landing zone and the merged tables. Each run lands the
countries that are still missing and merges what has landed; a stopped run is
finished by the next one, and a run that finds nothing new changes nothing.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelake.operators import documents as D
from chargelake.operators import feed as FD
from chargelake.plans.fetch_jobs import fetch_outcomes, landing_documents
from chargelake.plans.ingest import SnapshotMerge
from chargelake.session import configure, new_run_dir
from chargelake.sources.landing import LandingZone
from chargelake.sources.tables import read_table, scan_connections, scan_pois


def fetch_and_load(
    spark: SparkSession,
    state: str,
    runs: DataFrame,
    iso: DataFrame,
    responses: DataFrame,
    pois: DataFrame,
    connections: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Land the answers to ``runs`` and merge them; returns both tables.

    ``pois`` and ``connections`` are the tables before the first run. Only answers
    to requested, known countries count, and a landed country is never landed again.
    Countries without documents are written with their reason below ``not_landed``.
    Of a site listed by several countries the first country's document wins,
    whichever landed first, so every load merges the whole landing zone.
    """
    run = new_run_dir(spark, "fetched")
    outcomes = fetch_outcomes(runs, iso, responses)
    outcomes.where(~F.col("outcome").isin("landed", "already_landed")).write.parquet(f"{run}/not_landed")
    asked = FD.worklist(runs, iso).join(iso.select("country_code"), "country_code", "left_semi")
    counting = responses.join(asked, ["run_id", "country_code"], "left_semi")
    landing_documents(counting).write.parquet(f"{run}/documents")
    documents = spark.read.parquet(f"{run}/documents")
    zone = LandingZone(spark, f"{state}/landing")
    zone.land(documents, [r[0] for r in documents.select("country_code").distinct().collect()])

    lines = zone.read().select(
        F.col("file_name").alias("source_path"),
        "pos",
        F.lit(datetime.now(timezone.utc)).alias("fetched_at"),
        F.col("document").alias("body"),
        F.col("country_code").alias("country_tag"),
    )
    merge = SnapshotMerge(spark, f"{state}/tables")
    merge.run(pois, connections, D.classify(lines).where("valid"), load=f"waves-{len(zone.waves())}")
    return merge.tables(pois, connections)


def fetch_and_load_sites(spark: SparkSession, base: str) -> DataFrame:
    """Fetch, land and merge all runs; returns the sites with their number of connections."""
    configure(spark)
    inputs = [read_table(spark, base, name) for name in ("fetch_runs", "iso_countries", "feed_responses")]
    state = new_run_dir(spark, "fetch_and_load")
    sites, children = fetch_and_load(spark, state, *inputs, scan_pois(spark, base), scan_connections(spark, base))
    counts = children.groupBy("poi_uuid").agg(F.count(F.lit(1)).alias("n"))
    return sites.join(counts, "poi_uuid", "left").select(
        "poi_uuid",
        "country_code",
        "title",
        "latitude",
        "longitude",
        "payload_hash",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n_connections"),
    )
