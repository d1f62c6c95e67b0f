"""Exact proximity searches on the sphere without all-pairs comparisons.

Sites are points on a sphere of radius 6371.0088 km. Each point is also placed
on the unit sphere in 3-D, where the chord length between two points grows
with their great-circle distance, so a 3-D grid gives exact, pole- and
antimeridian-free neighbourhoods:

* :func:`nearest_fast` finds, per site, the nearest other point of a target
  set. Five grid levels run from about 3 km cells to cells covering the
  sphere; at each level a site is compared only with targets in its 3x3x3
  block of cells, and it is settled once the best target found is nearer
  than the block's boundary (any target outside the block is at least that
  far). Unsettled sites go on to the next, coarser level.
* :func:`proximity_clusters` links points sharing a key that lie within a
  distance, and labels connected components. Points in one grid cell whose
  diagonal is below the distance are linked by construction and collapse
  into one node, so only points of neighbouring cells are compared; labels
  then propagate along node links until nothing changes, each round written
  out to cut the lineage.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelake.operators.components import connected_components

EARTH_RADIUS_KM = 6371.0088
# Grid levels of the nearest search: cell edge lengths on the unit sphere,
# from about 3 km (0.0005) growing eight-fold up to 2, where one block of
# cells holds the whole sphere.
NEAREST_LEVELS = [0.0005 * 8**k for k in range(4)] + [2.0]
_OFFSETS = [(a, b, c) for a in (-1, 0, 1) for b in (-1, 0, 1) for c in (-1, 0, 1)]


def unit_vector(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    p, q = F.radians(lat), F.radians(lon)
    return F.cos(p) * F.cos(q), F.cos(p) * F.sin(q), F.sin(p)


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dq = p2 - p1, F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dq / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def chord_of_km(km: float) -> float:
    return 2 * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2)


def _with_xyz(df: DataFrame) -> DataFrame:
    x, y, z = unit_vector(F.col("latitude"), F.col("longitude"))
    return df.withColumn("_x", x).withColumn("_y", y).withColumn("_z", z)


def _cell(size: float, axis: str) -> Column:
    return F.floor((F.col(axis) + F.lit(1.0)) / F.lit(size)).cast("long")


def _neighbour_cells(df: DataFrame, size: float) -> DataFrame:
    """Each row once per cell of its 3x3x3 block (columns _ci, _cj, _ck)."""
    offsets = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.lit(c).alias("c")) for a, b, c in _OFFSETS])
    return (
        df.withColumn("_o", F.explode(offsets))
        .withColumn("_ci", _cell(size, "_x") + F.col("_o.a"))
        .withColumn("_cj", _cell(size, "_y") + F.col("_o.b"))
        .withColumn("_ck", _cell(size, "_z") + F.col("_o.c"))
        .drop("_o")
    )


def _block_margin_km(size: float) -> Column:
    """Great-circle distance below which nothing outside a point's block lies."""
    if size >= 2.0:
        return F.lit(float("inf"))
    gaps = []
    for axis in ("_x", "_y", "_z"):
        lo = (_cell(size, axis) - 1) * F.lit(size) - F.lit(1.0)
        hi = (_cell(size, axis) + 2) * F.lit(size) - F.lit(1.0)
        gaps += [F.col(axis) - lo, hi - F.col(axis)]
    chord = F.least(*gaps)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), chord / 2))


def _target_points(targets: DataFrame) -> DataFrame:
    """Targets grouped by exact position, keeping the two lowest ids of each
    position (enough to pick a nearest *other* target for every site)."""
    pos = ["latitude", "longitude"]
    first = targets.groupBy(*pos).agg(F.min("poi_uuid").alias("_u1"))
    second = (
        targets.join(first, pos)
        .where(F.col("poi_uuid") > F.col("_u1"))
        .groupBy(*pos)
        .agg(F.min("poi_uuid").alias("_u2"))
    )
    return _with_xyz(first.join(second, pos, "left"))


def nearest_fast(
    spark: SparkSession, sites: DataFrame, targets: DataFrame, work_dir: str
) -> DataFrame:
    """Per site (poi_uuid, latitude, longitude): the nearest target other than
    itself (ties: lowest id) and its distance in km; sites with no other
    target give no row. Intermediate levels are written below ``work_dir``."""
    pending = _with_xyz(sites.select("poi_uuid", "latitude", "longitude"))
    points = _target_points(targets).cache()
    settled_paths = []
    for level, size in enumerate(NEAREST_LEVELS):
        cells = points.select(
            _cell(size, "_x").alias("_ci"),
            _cell(size, "_y").alias("_cj"),
            _cell(size, "_z").alias("_ck"),
            F.col("latitude").alias("_tlat"),
            F.col("longitude").alias("_tlon"),
            "_u1",
            "_u2",
        )
        probe = _neighbour_cells(pending, size)
        pairs = probe.join(cells, ["_ci", "_cj", "_ck"])
        other = F.when(F.col("_u1") == F.col("poi_uuid"), F.col("_u2")).otherwise(F.col("_u1"))
        dist = haversine_km(F.col("latitude"), F.col("longitude"), F.col("_tlat"), F.col("_tlon"))
        cand = pairs.select("poi_uuid", other.alias("_other"), dist.alias("_d")).where(F.col("_other").isNotNull())
        best = cand.groupBy("poi_uuid").agg(F.min(F.struct("_d", "_other")).alias("_best"))
        judged = pending.join(best, "poi_uuid", "left").withColumn("_margin", _block_margin_km(size))
        done = judged.where(F.col("_best").isNotNull() & (F.col("_best._d") < F.col("_margin")))
        path = f"{work_dir}/settled_{level:02d}"
        done.select(
            "poi_uuid", F.col("_best._other").alias("nearest_uuid"), F.col("_best._d").alias("distance_km")
        ).write.mode("overwrite").parquet(path)
        settled_paths.append(path)
        if size >= 2.0:
            break
        left = judged.join(spark.read.parquet(path).select("poi_uuid"), "poi_uuid", "left_anti").select(
            "poi_uuid", "latitude", "longitude", "_x", "_y", "_z"
        )
        left.write.mode("overwrite").parquet(f"{work_dir}/pending_{level:02d}")
        pending = spark.read.parquet(f"{work_dir}/pending_{level:02d}")
        if pending.isEmpty():
            break
    points.unpersist()
    return spark.read.parquet(*settled_paths)


def proximity_clusters(
    spark: SparkSession, points: DataFrame, key: str, max_km: float, work_dir: str
) -> DataFrame:
    """Connected components of points (poi_uuid, latitude, longitude, key)
    linked when they share ``key`` and lie within ``max_km``. Returns every
    point with ``cluster_id`` (lowest poi_uuid of its component) and
    ``cluster_size``."""
    chord = chord_of_km(max_km)
    fine = chord / math.sqrt(3.0)  # cell diagonal equals the link distance
    pts = _with_xyz(points.select("poi_uuid", "latitude", "longitude", key))
    pts = pts.withColumn("_fi", _cell(fine, "_x")).withColumn("_fj", _cell(fine, "_y")).withColumn(
        "_fk", _cell(fine, "_z")
    )
    node_cols = [key, "_fi", "_fj", "_fk"]
    nodes = pts.groupBy(*node_cols).agg(F.min("poi_uuid").alias("_label"))
    nodes.write.mode("overwrite").parquet(f"{work_dir}/nodes")
    nodes = spark.read.parquet(f"{work_dir}/nodes")
    # Candidate links: distinct positions of neighbouring fine cells (a link
    # can only join cells whose indices differ by at most 2 on each axis).
    spots = pts.select(*node_cols, "_x", "_y", "_z").distinct()
    reach = 2
    offsets = [(a, b, c) for a in range(-reach, reach + 1) for b in range(-reach, reach + 1) for c in range(-reach, reach + 1) if (a, b, c) > (0, 0, 0)]
    shifted = spots.withColumn(
        "_o", F.explode(F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.lit(c).alias("c")) for a, b, c in offsets]))
    ).select(
        key,
        "_fi",
        "_fj",
        "_fk",
        (F.col("_fi") + F.col("_o.a")).alias("_gi"),
        (F.col("_fj") + F.col("_o.b")).alias("_gj"),
        (F.col("_fk") + F.col("_o.c")).alias("_gk"),
        "_x",
        "_y",
        "_z",
    )
    other = spots.select(
        F.col(key).alias("_k2"),
        F.col("_fi").alias("_gi"),
        F.col("_fj").alias("_gj"),
        F.col("_fk").alias("_gk"),
        F.col("_x").alias("_x2"),
        F.col("_y").alias("_y2"),
        F.col("_z").alias("_z2"),
    )
    close = F.pow(F.col("_x") - F.col("_x2"), 2) + F.pow(F.col("_y") - F.col("_y2"), 2) + F.pow(
        F.col("_z") - F.col("_z2"), 2
    ) <= F.lit(chord * chord)
    links = (
        shifted.join(other, (shifted[key] == other["_k2"]) & (shifted["_gi"] == other["_gi"]) & (shifted["_gj"] == other["_gj"]) & (shifted["_gk"] == other["_gk"]))
        .where(close)
        .select(
            F.struct(*[shifted[c] for c in node_cols]).alias("_a"),
            F.struct(F.col("_k2").alias(key), other["_gi"].alias("_fi"), other["_gj"].alias("_fj"), other["_gk"].alias("_fk")).alias("_b"),
        )
        .distinct()
    )
    named = nodes.select(F.struct(*node_cols).alias("_n"), "_label")
    groups = named.join(connected_components(spark, links, "_a", "_b"), F.col("_n") == F.col("node"), "left")
    groups = groups.select("_n", "_label", F.coalesce("component", "_n").alias("_group"))
    lowest = groups.groupBy("_group").agg(F.min("_label").alias("_lowest"))
    labels = groups.join(lowest, "_group").select("_n", F.col("_lowest").alias("_label"))
    labelled = pts.withColumn("_n", F.struct(*node_cols)).join(labels, "_n").select(
        "poi_uuid", F.col("_label").alias("cluster_id")
    )
    sizes = labelled.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labelled.join(sizes, "cluster_id").select("poi_uuid", "cluster_id", "cluster_size")
