"""Exact search for the greatest inner products, by a three-phase uniform threshold.

The components are cut into a few slices. A row's score is the sum of its *local
scores*, one per slice, and each slice ranks the rows in its own way. With ``m`` slices:

1. **Gather.** Every task lists the rows with the highest local scores of each slice. The
   ``k``-th best full score among all rows listed is a safe cutoff: no row below it can
   be among the best ``k`` of the whole table.
2. **Collect.** The cutoffs are sent to all tasks. A row can reach the cutoff only if at
   least one local score reaches an ``m``-th of it, so only such entries are collected.
3. **Resolve.** The scores of these entries are completed, and those that reach the
   cutoff are ranked.

Components are whole numbers, so scores and ties are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargelake.llm.storage import portions, stored

QUERIES_AT_ONCE = 256
FOUND = "query long, vec_id long, score long"
LOWEST = -(2**62)


def whole_components(vectors: DataFrame, scale: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id`` and ``v``, each component times ``scale`` and rounded down.

    Rows are left out whose id or vector is null, or that hold a null, NaN or infinite component.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("id").isNotNull() & F.coalesce(finite, F.lit(False))).select("id", F.transform("v", lambda x: F.floor(x * scale)).alias("v"))


def _local_scores(block: np.ndarray, points: np.ndarray, slices: int) -> list[np.ndarray]:
    """Per slice, the products of every point (axis 0) with every row of the block."""
    greatest = float(np.abs(block).max(initial=0)) * float(np.abs(points).sum(axis=1, dtype=float).max(initial=0))
    # Floating-point sums of whole numbers are exact up to these bounds, and much faster.
    kind = np.float32 if greatest < 2**24 else np.float64 if greatest < 2**53 else np.int64
    block, points = block.astype(kind), points.astype(kind)
    edges = [block.shape[1] * i // slices for i in range(slices + 1)]
    return [points[:, a:b] @ block[:, a:b].T for a, b in zip(edges, edges[1:])]


def _best(rows: list[np.ndarray], k: int) -> list[np.ndarray]:
    """The ``k`` best of each query among ``rows``: arrays of query, id and score."""
    query, ids, scores = rows
    order = np.lexsort((ids, -scores, query))
    query = query[order]
    kept = np.arange(len(query)) - np.searchsorted(query, query) < k
    return [query[kept], ids[order][kept], scores[order][kept]]


def _listed(local: list[np.ndarray], cutoffs: np.ndarray, k: int) -> np.ndarray:
    """The rows with the ``k`` highest local scores of each slice."""
    listed = np.zeros(local[0].shape, dtype=bool)
    for scores in local:
        top = np.argpartition(scores, -k, axis=1)[:, -k:] if k < scores.shape[1] else np.arange(scores.shape[1])[None]
        np.put_along_axis(listed, top, True, axis=1)
    return listed


def _sufficient(local: list[np.ndarray], cutoffs: np.ndarray, k: int) -> np.ndarray:
    """The rows of which a local score reaches its share of the cutoff."""
    share = -(-cutoffs // len(local))
    return np.logical_or.reduce([scores >= share[:, None].astype(scores.dtype) for scores in local])


def _scan(rows: DataFrame, sent, choose, k: int, slices: int) -> DataFrame:
    """Each task's ``k`` best full scores per query among the rows that ``choose`` picks."""

    def task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [np.empty(0, np.int64)] * 3
        for batch in batches:
            for width, same in batch.groupby(batch["v"].map(len)):
                if width not in sent.value:
                    continue
                numbers, query_ids, points, cutoffs = sent.value[width]
                ids = same["id"].to_numpy(np.int64)
                block = np.stack(same["v"].to_numpy()).astype(np.int64).reshape(len(ids), width)
                for at in range(0, len(numbers), QUERIES_AT_ONCE):
                    part = slice(at, at + QUERIES_AT_ONCE)
                    local = _local_scores(block, points[part], slices)
                    chosen = choose(local, cutoffs[part], k) & (ids != query_ids[part, None])
                    query, row = np.nonzero(chosen)
                    scores = sum(s[query, row].astype(np.int64) for s in local)
                    reached = scores >= cutoffs[part][query]
                    found = numbers[part][query[reached]], ids[row[reached]], scores[reached]
                    best = [np.concatenate(pair) for pair in zip(best, _best(found, k))]
            best = _best(best, k)
        yield pd.DataFrame(dict(zip(("query", "vec_id", "score"), best)))

    return rows.mapInPandas(task, FOUND)


def greatest_products(rows: DataFrame, queries: DataFrame, k: int = 20, slices: int = 2, queries_at_once: int = 8192) -> DataFrame:
    """The ``k`` rows with the greatest inner product with each query.

    ``rows`` and ``queries`` have whole-number vectors: ``id`` and ``v``, as made by
    :func:`whole_components`. Columns: ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``; equal scores go to the smaller id. Rows with the query's id are not ranked.

    A query is compared with vectors of its own length, and finds fewer than ``k`` rows only
    where fewer exist. Scores must fit into 64 bits. Every row is ranked, also where rows or
    ids repeat. Equal queries are
    answered once; queries that share an id but not a vector are ranked separately. An
    empty table gives an empty result. The queries are sent in portions of ``queries_at_once``.
    """
    spark = rows.sparkSession
    rows, asked = stored(rows, "product-rows"), stored(queries.distinct(), "product-queries")
    parts = [spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")]
    for portion in portions(asked, queries_at_once):
        order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")

        def send(cutoffs: np.ndarray):
            sent = {}
            for width in {len(r.v) for r in portion}:
                numbers = np.array([n for n, r in enumerate(portion) if len(r.v) == width])
                ids = np.array([portion[n].id for n in numbers], dtype=np.int64)
                points = np.array([portion[n].v for n in numbers], dtype=np.int64).reshape(len(ids), width)
                sent[width] = numbers, ids, points, cutoffs[numbers]
            return spark.sparkContext.broadcast(sent)

        cutoffs = np.full(len(portion), LOWEST)
        listed = _scan(rows, send(cutoffs), _listed, k, slices)
        for r in listed.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).where(F.col("rank") == k).collect():
            cutoffs[r.query] = r.score
        found = _scan(rows, send(cutoffs), _sufficient, k, slices)
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        names = spark.createDataFrame([(n, r.id) for n, r in enumerate(portion)], "query long, query_id long")
        parts.append(stored(ranked.join(F.broadcast(names), "query").select("query_id", "rank", "vec_id", "score"), "product-results"))
    return reduce(DataFrame.unionByName, parts)
