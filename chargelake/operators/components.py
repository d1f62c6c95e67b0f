"""Connected components of an undirected graph whose edges are a DataFrame.

The edge list is contracted by alternating *large-star* and *small-star* steps:
each step re-hangs a node's neighbours on the smallest node it knows, so the
number of steps grows with the logarithm of the longest chain, not with its
length. Every step is a partial aggregation and a join; nothing is collected
but two counters that tell whether the edges still change.

A node in the middle of a large component has very many edges. They are dealt
out to several parts by their other end, so that no task gets all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelake.session import new_run_dir

#: Edges of one node that a single task is meant to get.
PART_EDGES = 10_000


def _store(spark: SparkSession, edges: DataFrame, path: str) -> tuple[DataFrame, tuple]:
    """Write the distinct edges; also return a digest that changes with them."""
    edges.distinct().write.parquet(path)
    stored = spark.read.parquet(path)
    digest = stored.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
    return stored, tuple(digest)


def _with_least(edges: DataFrame, parts: int) -> DataFrame:
    """Each edge with ``low``, the least ``v`` among all edges of its ``u``.

    A node has at most ``parts`` part minima, which are joined first; its edges then
    meet their minimum part by part.
    """
    if parts < 2:
        return edges.join(edges.groupBy("u").agg(F.min("v").alias("low")), "u")
    dealt = edges.withColumn("part", F.pmod(F.xxhash64("v"), F.lit(parts)))
    least = dealt.groupBy("u", "part").agg(F.min("v").alias("low"))
    low = least.select("u", "part").join(least.groupBy("u").agg(F.min("low").alias("low")), "u")
    return dealt.join(low, ["u", "part"]).drop("part")


def _large_star(edges: DataFrame, parts: int = 1) -> DataFrame:
    """Hang every larger neighbour of a node on the node's smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _with_least(both, parts).where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.least("u", "low").alias("v"))


def _small_star(edges: DataFrame, parts: int = 1) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them (u > v holds)."""
    joined = _with_least(edges, parts)
    # The edge to the smallest neighbour stands for the node itself.
    return joined.select(F.when(F.col("v") == F.col("low"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("low").alias("v"))


def connected_components(spark: SparkSession, edges: DataFrame, a: str, b: str) -> DataFrame:
    """One row per linked node: ``node`` and ``component``, its smallest reachable node.

    ``a`` and ``b`` name the edge's end columns, of one orderable type. Edges
    with a null end and loops are ignored; nodes without an edge to another
    node are not in the result. There is no limit on steps or component size.
    """
    folder = new_run_dir(spark, "components")
    ends = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"), F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
    ends = ends.where(ends[2]).select("u", "v")
    current, digest = _store(spark, ends, f"{folder}/0")
    step = 0
    while digest[0]:
        step += 1
        parts = -(-2 * digest[0] // PART_EDGES)
        current, found = _store(spark, _small_star(_large_star(current, parts), parts), f"{folder}/{step}")
        if found == digest:
            break
        digest = found
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
