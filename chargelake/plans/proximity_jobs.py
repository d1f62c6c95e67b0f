"""Proximity jobs over the stored sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelake.functions.text import title_key
from chargelake.operators import proximity as P
from chargelake.session import configure, new_run_dir
from chargelake.sources.tables import scan_connections, scan_pois

FAST_KW = 50.0
CLUSTER_KM = 25.0


def nearest_fast_charger(spark: SparkSession, base: str) -> DataFrame:
    """Per stored site, the nearest other site with a connection of at least 50 kW."""
    configure(spark)
    pois = scan_pois(spark, base).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    fast_ids = scan_connections(spark, base).where(F.col("power_kw") >= FAST_KW).select("poi_uuid").distinct()
    fast = pois.join(fast_ids, "poi_uuid", "left_semi").select("poi_uuid", "latitude", "longitude")
    return P.nearest_fast(spark, pois, fast, new_run_dir(spark, "nearest_fast"))


def title_proximity_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Sites sharing a normalised title within 25 km of each other, joined
    transitively; clusters of two or more sites."""
    configure(spark)
    pois = scan_pois(spark, base).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    keyed = pois.select("poi_uuid", "latitude", "longitude", title_key(F.col("title")).alias("title_key")).where(
        F.col("title_key").isNotNull()
    )
    run = new_run_dir(spark, "title_clusters")
    keyed.write.parquet(f"{run}/points")
    clusters = P.proximity_clusters(spark, spark.read.parquet(f"{run}/points"), "title_key", CLUSTER_KM, run)
    return clusters.where(F.col("cluster_size") >= 2)
