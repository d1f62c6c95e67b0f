"""Aggregate reports over the stored tables.

All are grouped aggregations with map-side partial aggregation; per-site
connection statistics are aggregated per site first, so the site table joins
one row per site rather than one per connection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargelake.functions.text import title_key

FAST_KW = 50.0


def _per_site_connections(connections: DataFrame) -> DataFrame:
    return connections.groupBy("poi_uuid").agg(
        F.count(F.lit(1)).alias("n_conn"),
        F.sum("power_kw").alias("kw"),
        F.max("power_kw").alias("max_kw"),
        F.count_if(F.col("power_kw") >= FAST_KW).alias("n_fast"),
    )


def country_charging_summary(pois: DataFrame, connections: DataFrame) -> DataFrame:
    """Per stored country_code (exact; NULL is a group): sites, sites with
    connections, connections, total and peak power, fast connections."""
    per_site = _per_site_connections(connections)
    joined = pois.select("poi_uuid", "country_code").join(per_site, "poi_uuid", "left")
    return joined.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("n_sites"),
        F.count("n_conn").alias("n_sites_with_connections"),
        F.coalesce(F.sum("n_conn"), F.lit(0)).cast("bigint").alias("n_connections"),
        F.coalesce(F.sum("kw"), F.lit(0.0)).alias("total_kw"),
        F.max("max_kw").alias("max_kw"),
        F.coalesce(F.sum("n_fast"), F.lit(0)).cast("bigint").alias("n_fast"),
    )


def exact_median(df: DataFrame, group: str, value: str, out: str) -> DataFrame:
    """Exact median of non-null ``value`` per ``group`` (mean of the two middle
    values for an even count).

    Values are first counted per (group, value) with partial aggregation, so
    the window that finds the middle rank runs over distinct values only, not
    over every row of a group.
    """
    hist = df.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hist.withColumn("_upto", F.sum("_c").over(w)).withColumn(
        "_n", F.sum("_c").over(Window.partitionBy(group))
    )
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.floor(F.col("_n") / 2) + 1
    def covers(rank):
        return (F.col("_upto") - F.col("_c") < rank) & (F.col("_upto") >= rank)

    picks = cum.groupBy(group).agg(
        F.max(F.when(covers(lo), F.col(value))).alias("_lo"),
        F.max(F.when(covers(hi), F.col(value))).alias("_hi"),
    )
    return picks.select(group, ((F.col("_lo") + F.col("_hi")) / 2).alias(out))


def power_by_connection_type(connections: DataFrame) -> DataFrame:
    """Power statistics per connection_type (NULL is a group), exact median."""
    p = F.col("power_kw")
    stats = connections.groupBy("connection_type").agg(
        F.count(F.lit(1)).alias("n_connections"),
        F.count(p).alias("n_with_power"),
        F.avg(p).alias("avg_kw"),
        F.min(p).alias("min_kw"),
        F.max(p).alias("max_kw"),
    )
    median = exact_median(connections, "connection_type", "power_kw", "median_kw")
    return stats.join(median, stats.connection_type.eqNullSafe(median.connection_type), "left").select(
        stats.connection_type, "n_connections", "n_with_power", "avg_kw", "min_kw", "max_kw", "median_kw"
    )


def grid_cell_density(pois: DataFrame, connections: DataFrame) -> DataFrame:
    """Per one-degree cell: sites, their connections and total power."""
    lat, lon = F.col("latitude"), F.col("longitude")
    sites = pois.where(lat.between(-90, 90) & lon.between(-180, 180)).select(
        "poi_uuid",
        F.floor(lat).cast("int").alias("cell_lat"),
        F.floor(lon).cast("int").alias("cell_lon"),
    )
    per_site = _per_site_connections(connections)
    return (
        sites.join(per_site, "poi_uuid", "left")
        .groupBy("cell_lat", "cell_lon")
        .agg(
            F.count(F.lit(1)).alias("n_sites"),
            F.coalesce(F.sum("n_conn"), F.lit(0)).cast("bigint").alias("n_connections"),
            F.coalesce(F.sum("kw"), F.lit(0.0)).alias("total_kw"),
        )
    )


def title_search_index(pois: DataFrame) -> DataFrame:
    """One row per normalised title key with its site count and sorted UUIDs.

    The UUID list of a key is the output row itself, so it is as large as the
    number of sites sharing the key; it is merged from per-partition partial
    lists after the shuffle.
    """
    keyed = pois.select("poi_uuid", title_key(F.col("title")).alias("title_key")).where(
        F.col("title_key").isNotNull()
    )
    return keyed.groupBy("title_key").agg(
        F.count(F.lit(1)).alias("n_sites"), F.array_sort(F.collect_list("poi_uuid")).alias("poi_uuids")
    )
