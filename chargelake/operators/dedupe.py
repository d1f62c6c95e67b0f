"""First row per key in ingest order.

Written as a grouped ``min`` over a struct that leads with the ordering
columns, so Spark aggregates partially on the map side: a key carried by a
third of all rows still sends one candidate row per partition through the
shuffle, never the whole group to one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """One row per ``keys``: the row that sorts first by ``order``.

    ``order`` must make rows of one key distinct (ingest order does). Columns
    keep their names; ``count_as`` adds the number of rows the key had.
    """
    payload = [c for c in df.columns if c not in keys and c not in order]
    winner = F.min(F.struct(*[F.col(c) for c in list(order) + payload])).alias("_first")
    aggs = [winner]
    if count_as:
        aggs.append(F.count(F.lit(1)).cast("int").alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col("_first." + c).alias(c) for c in list(order) + payload]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols)


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hashes (``repeated``) of the keys that several rows have."""
    return df.groupBy(F.xxhash64(*keys).alias("repeated")).count().where("count > 1").select("repeated")


def first_per_repeated_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], repeated: DataFrame, complete: Callable[[DataFrame], DataFrame] = lambda rows: rows
) -> DataFrame:
    """The rows of :func:`first_per_key`, where only those with a repeated key are shuffled.

    ``repeated`` comes from :func:`repeated_keys`, best from storage, so that Spark knows
    its size. Keys that merely share a hash are told apart. ``complete`` adds costly columns
    once it is known which rows are compared.
    """
    same = F.xxhash64(*keys) == F.col("repeated")
    single, several = (complete(df.join(repeated, same, how)) for how in ("left_anti", "left_semi"))
    return single.unionByName(first_per_key(several, keys, order))
