"""Change history across the weekly snapshots.

Per snapshot a site is its first valid document in ingest order and a
connection its first child per ``(poi_uuid, connection_id)``. After that
deduplication a key has at most one row per snapshot, so windows partitioned
by the key hold a handful of rows each, whatever the key skew of the raw feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargelake.functions import jsonvalue as J
from chargelake.operators import documents as D
from chargelake.operators.dedupe import first_per_key
from chargelake.session import configure
from chargelake.sources.tables import read_table, scan_pois


def _valid(spark: SparkSession, base: str) -> DataFrame:
    configure(spark)
    # Lines landed twice need no removal here: what follows counts a key once.
    lines = D.spread_lines(D.loaded_lines(read_table(spark, base, "site_documents")))
    return D.classify(lines).where(F.col("valid"))


def snapshot_sites(valid: DataFrame, digest: bool = True, extra: dict[str, Column] | None = None) -> DataFrame:
    """First site row per (snapshot, UUID), optionally with its digest and
    extra document fields (expressions over ``doc``)."""
    extra = extra or {}
    rows = D.site_rows(valid, raw_json=digest, extra=extra)
    if digest:
        rows = D.with_site_digest(rows).drop("raw_json")
    return first_per_key(rows, ["fetched_at", "poi_uuid"], ["source_path", "pos"])


def snapshot_connections(valid: DataFrame) -> DataFrame:
    rows = D.connection_rows(valid, raw_json=False)
    return first_per_key(
        rows, ["fetched_at", "poi_uuid", "connection_id"], ["source_path", "pos", "child_pos"]
    )


def site_change_history(spark: SparkSession, base: str) -> DataFrame:
    """One row per content version of each site with its validity interval."""
    sites = snapshot_sites(_valid(spark, base))
    w = Window.partitionBy("poi_uuid").orderBy("fetched_at")
    starts = sites.withColumn("_prev", F.lag("payload_hash").over(w)).where(
        F.col("_prev").isNull() | (F.col("_prev") != F.col("payload_hash"))
    )
    return starts.select(
        "poi_uuid",
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(w).alias("valid_to"),
        "country_code",
        "title",
        "latitude",
        "longitude",
        "payload_hash",
    )


def sites_changing_country(spark: SparkSession, base: str) -> DataFrame:
    """Appearances whose country differs from the site's previous appearance."""
    sites = snapshot_sites(_valid(spark, base), digest=False)
    w = Window.partitionBy("poi_uuid").orderBy("fetched_at")
    with_prev = sites.select(
        "poi_uuid",
        "fetched_at",
        F.lag("country_code").over(w).alias("old_country"),
        F.col("country_code").alias("new_country"),
        F.row_number().over(w).alias("_n"),
    )
    return with_prev.where(
        (F.col("_n") > 1) & ~F.col("old_country").eqNullSafe(F.col("new_country"))
    ).drop("_n")


def status_transitions(spark: SparkSession, base: str) -> DataFrame:
    """Counts of operational status changes between consecutive appearances."""
    status = J.as_string(J.field(F.col("doc"), "$.StatusType.Title"))
    sites = snapshot_sites(_valid(spark, base), digest=False, extra={"status": status})
    w = Window.partitionBy("poi_uuid").orderBy("fetched_at")
    pairs = sites.select(
        F.lag("status").over(w).alias("from_status"),
        F.col("status").alias("to_status"),
        F.row_number().over(w).alias("_n"),
    ).where((F.col("_n") > 1) & ~F.col("from_status").eqNullSafe(F.col("to_status")))
    return pairs.groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("n_transitions"))


def connection_power_changes(spark: SparkSession, base: str) -> DataFrame:
    """Appearances of a connection whose power differs from its previous appearance."""
    conns = snapshot_connections(_valid(spark, base))
    w = Window.partitionBy("poi_uuid", "connection_id").orderBy("fetched_at")
    with_prev = conns.select(
        "poi_uuid",
        "connection_id",
        "fetched_at",
        F.lag("power_kw").over(w).alias("old_kw"),
        F.col("power_kw").alias("new_kw"),
        F.row_number().over(w).alias("_n"),
    )
    return with_prev.where((F.col("_n") > 1) & ~F.col("old_kw").eqNullSafe(F.col("new_kw"))).drop("_n")


def snapshot_diff(spark: SparkSession, base: str) -> DataFrame:
    """Per snapshot: sites appeared, changed, unchanged and vanished against
    the snapshot before it."""
    valid = _valid(spark, base)
    sites = snapshot_sites(valid).select("fetched_at", "poi_uuid", "payload_hash")
    snaps = valid.select("fetched_at").distinct()
    order = snaps.withColumn("_i", F.row_number().over(Window.orderBy("fetched_at")))
    indexed = sites.join(F.broadcast(order), "fetched_at")
    w = Window.partitionBy("poi_uuid").orderBy("_i")
    steps = indexed.select(
        "_i",
        F.coalesce(F.lag("_i").over(w) == F.col("_i") - 1, F.lit(False)).alias("_listed_before"),
        (F.lag("payload_hash").over(w) == F.col("payload_hash")).alias("_same"),
        F.coalesce(F.lead("_i").over(w) == F.col("_i") + 1, F.lit(False)).alias("_listed_after"),
    )
    kind = (
        F.when(~F.col("_listed_before"), F.lit("appeared"))
        .when(F.col("_same"), F.lit("unchanged"))
        .otherwise(F.lit("changed"))
    )
    own = F.struct("_i", kind.alias("kind"))
    # A site that the next snapshot doesn't list vanished there.
    gone = F.struct(F.when(~F.col("_listed_after"), F.col("_i") + 1).alias("_i"), F.lit("vanished").alias("kind"))
    counts = steps.select(F.inline(F.array(own, gone))).groupBy("_i").agg(
        *[F.count_if(F.col("kind") == k).alias(k) for k in ("appeared", "changed", "unchanged", "vanished")]
    )
    return order.join(counts, "_i", "left").select(
        "fetched_at",
        *[F.coalesce(F.col(k), F.lit(0)).cast("bigint").alias(k) for k in ("appeared", "changed", "unchanged", "vanished")],
    )


def vanished_sites(spark: SparkSession, base: str) -> DataFrame:
    """Stored or fed sites that the latest snapshot does not list."""
    valid = _valid(spark, base)
    latest = valid.select(F.max("fetched_at")).scalar()
    fed = D.site_rows(valid, raw_json=False).groupBy("poi_uuid").agg(
        F.max("fetched_at").alias("last_seen"),
        F.max(F.col("fetched_at") == latest).alias("_in_latest"),
    )
    stored = scan_pois(spark, base).select("poi_uuid", F.lit(True).alias("in_stored")).distinct()
    both = fed.join(stored, "poi_uuid", "full_outer")
    return both.where(~F.coalesce("_in_latest", F.lit(False))).select(
        "poi_uuid", "last_seen", F.coalesce("in_stored", F.lit(False)).alias("in_stored")
    )


def operator_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Per operator of the latest snapshot: sites, connections, total power."""
    valid = _valid(spark, base)
    latest = valid.select(F.max("fetched_at")).scalar()
    last = valid.where(F.col("fetched_at") == latest)
    operator = J.as_string(J.field(F.col("doc"), "$.OperatorInfo.Title"))
    sites = snapshot_sites(last, digest=False, extra={"operator": operator}).select("poi_uuid", "operator")
    per_site = (
        snapshot_connections(last)
        .groupBy("poi_uuid")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("power_kw").alias("_kw"))
    )
    return (
        sites.join(per_site, "poi_uuid", "left")
        .groupBy("operator")
        .agg(
            F.count(F.lit(1)).alias("n_sites"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_connections"),
            F.coalesce(F.sum("_kw"), F.lit(0.0)).alias("total_kw"),
        )
    )
