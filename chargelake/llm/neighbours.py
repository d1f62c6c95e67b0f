"""Approximate nearest neighbours with a forest of sorted hash strings.

Every tree cuts space by random planes, each through the middle of the data; the
sides on which a vector lies make its hash string. A tree is just the sorted array
of these strings: the vectors that share a prefix with a query are one slice of it.
A search *descends* in every tree to the longest prefix that any vector shares with
the query, then *ascends* in all trees together, one character at a time, until
enough candidates are gathered, and measures those exactly.

The rows are searched in blocks, each with its own forest, and the queries are sent
to the blocks in portions of bounded size. Only the best of each block are passed on.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargelake.llm.storage import stored

DEPTH = 32


class PrefixForest:
    """Sorted hash strings of the rows of a matrix, one array per tree."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int = 11):
        planes = np.random.default_rng(seed).standard_normal((trees, DEPTH, vectors.shape[1]))
        self.planes, self.size = planes, len(vectors)
        self.middles = np.stack([np.median(vectors @ p.T, axis=0) for p in planes])
        codes = [self._code(vectors, t) for t in range(trees)]
        self.order = [np.argsort(c, kind="stable") for c in codes]
        self.sorted = [c[o] for c, o in zip(codes, self.order)]

    def _code(self, vectors: np.ndarray, tree: int) -> np.ndarray:
        bits = vectors @ self.planes[tree].T > self.middles[tree]
        return np.packbits(bits, axis=1).view(">u4")[:, 0].astype(np.int64)

    def slices(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last place + 1 of each prefix length (axis 0), tree and query."""
        low = np.empty((DEPTH + 1, len(self.sorted), len(queries)), dtype=np.int32)
        high = np.empty_like(low)
        for tree, codes in enumerate(self.sorted):
            own = self._code(queries, tree)
            for length in range(DEPTH + 1):
                rest = (1 << DEPTH - length) - 1
                low[length, tree] = np.searchsorted(codes, own & ~rest)
                high[length, tree] = np.searchsorted(codes, own | rest, side="right")
        return low, high

    def candidates(self, low: np.ndarray, high: np.ndarray, wanted: int) -> np.ndarray:
        """Rows sharing the longest prefixes, for one query's slices."""
        sizes = high - low
        length = int(np.flatnonzero(sizes.any(axis=1))[-1])
        # Slices can overlap, so fewer rows than wanted at any level that holds fewer entries.
        length = min(length, int(np.flatnonzero(sizes.sum(axis=1) >= min(wanted, self.size))[-1]))
        taken = np.zeros(self.size, dtype=bool)
        while True:
            for tree in range(len(self.sorted)):
                taken[self.order[tree][low[length, tree] : high[length, tree]]] = True
                if tree % 8 == 7 and np.count_nonzero(taken) >= wanted:
                    return np.flatnonzero(taken)
            if length == 0 or np.count_nonzero(taken) >= wanted:
                return np.flatnonzero(taken)
            length -= 1


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    trees: int = 64,
    share: float = 0.5,
    at_least: int = 1024,
    query_rows: int = 8192,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` nearest rows found for each query, by Euclidean distance.

    Columns: ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the distance
    in double precision; equal distances go to the smaller id. A row is no neighbour
    of a query with its own id. ``share`` is the part of each block measured exactly, and
    ``at_least`` the fewest rows.
    Vectors that are null, all zero, or hold a null, NaN or infinite component take no
    part, nor do rows with a null id. A query is compared with vectors of its own length.
    A query finds fewer rows only where fewer exist. Of equal vectors the ``k + 1``
    smallest ids are searched, as no others can be among the nearest. A repeated id
    counts once. Empty tables give an empty result; other columns are ignored.
    """
    spark = vectors.sparkSession

    def valid(rows: DataFrame) -> DataFrame:
        v = F.col("v")
        rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v")).where("id is not null and size(v) > 0")
        finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return rows.where(F.coalesce(finite, F.lit(False)) & F.exists(v, lambda x: x != 0))

    rows = valid(vectors)
    asked = stored(valid(queries).dropDuplicates(["id"]), "nearest-queries")
    first = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    # One row per id and vector, then the smallest ids of each vector.
    rows = rows.dropDuplicates(["id", "v"])
    index = rows.withColumn("copy", first).where(F.col("copy") <= k + 1).select("id", "v")
    portions = asked.count() // query_rows + 1

    def search_block(ids: np.ndarray, block: np.ndarray, query_ids: np.ndarray, points: np.ndarray) -> Iterator[pd.DataFrame]:
        forest = PrefixForest(block, trees)
        repeated = len(np.unique(ids)) < len(ids)
        wanted = max(int(share * len(block)), at_least)
        for at in range(0, len(query_ids), 256):
            low, high = forest.slices(points[at : at + 256])
            found = []
            for i, query in enumerate(query_ids[at : at + 256].tolist()):
                near = forest.candidates(low[:, :, i], high[:, :, i], wanted)
                if repeated and len(np.unique(ids[near])) <= k:
                    near = np.arange(len(block))
                near = near[ids[near] != query]
                far = np.sqrt(((block[near] - points[at + i]) ** 2).sum(axis=1))
                best = np.lexsort((ids[near], far))
                if repeated:  # the nearest row of each id
                    best = best[np.sort(np.unique(ids[near][best], return_index=True)[1])]
                best = best[:k]
                found.append(pd.DataFrame({"query_id": query, "vec_id": ids[near][best], "score": far[best]}))
            yield pd.concat(found, ignore_index=True)

    parts = []
    for number in range(portions):
        portion: dict[int, list] = {}
        for r in asked.where(F.pmod(F.xxhash64("id"), F.lit(portions)) == number).orderBy("id").collect():
            portion.setdefault(len(r.v), []).append(r)
        sent = spark.sparkContext.broadcast({width: (np.array([r.id for r in same], dtype=np.int64), np.array([r.v for r in same], dtype=float)) for width, same in portion.items()})

        def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for width, same in batch.groupby(batch["v"].map(len)):
                    if width in sent.value:
                        ids, block = same["id"].to_numpy(np.int64), np.stack(same["v"].to_numpy()).astype(float)
                        yield from search_block(ids, block, *sent.value[width])

        parts.append(index.mapInPandas(search, "query_id long, vec_id long, score double"))
    found = reduce(DataFrame.unionByName, parts).groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
