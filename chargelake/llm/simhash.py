"""Near-duplicate documents by SimHash, compared through pivot distance tables.

Each document gets a 64-bit fingerprint: the majority bit over the hashes of
its word shingles. Documents are linked when their fingerprints differ in few
bits. Linked pairs are found in three steps:

1. **Blocks.** The 64 bits are cut into ``max_distance + 2`` blocks. Fingerprints
   that differ in at most ``max_distance`` bits agree on at least two whole
   blocks, so only fingerprints sharing two blocks meet in a group.
2. **Pivot tables.** For every fingerprint of a group the Hamming distances to
   many fixed reference fingerprints are tabulated. By the triangle inequality
   two fingerprints within ``max_distance`` bits have coordinates that differ by
   no more than that; pairs whose largest difference is greater are discarded.
3. **Verification** of the surviving pairs by their exact bit distance.

Equal fingerprints are merged first, so a thousand copies cost one row. A group
emits a star per set of linked members rather than its pairs, and a group of
very many different fingerprints is dealt out in tiles that together hold every
pair, so no task gets an unbounded group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargelake.llm.storage import stored
from chargelake.operators.components import connected_components

SEED = 42
PIVOTS = 32
WORDS_AT_ONCE = 1 << 17


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The unsigned 64-bit SimHash of one text.

    ASCII letters are lower-cased; words are separated by ASCII white space. A
    text with fewer words than a shingle is one shingle; without words it is 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    total = len(words) - width + 1
    ones = np.zeros(64, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, total, WORDS_AT_ONCE):
        part = words[at : min(at + WORDS_AT_ONCE, total) + width - 1]
        grams = map(b" ".join, zip(*(part[i:] for i in range(width))))
        hashes = np.array([digest(gram, SEED) for gram in grams], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(ones * 2 > total, bitorder="little")
    return int(bits.view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``id_col`` and ``fingerprint`` (the 64 bits as a signed long) of every row."""

    def task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = np.array([fingerprint(t, shingle_words) for t in batch["text"]], dtype=np.uint64)
            yield pd.DataFrame({"id": batch["id"], "fingerprint": bits.view(np.int64)})

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(task, "id long, fingerprint long").withColumnRenamed("id", id_col)


def _block_keys(max_distance: int) -> Column:
    """Keys of which two fingerprints within ``max_distance`` bits share at least one."""
    blocks = max_distance + 2
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    fp = F.col("fingerprint")
    masks = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(edges, edges[1:])]
    keys = []
    for number, (i, j) in enumerate(combinations(range(blocks), 2)):
        mask = masks[i] | masks[j]
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.struct(F.lit(number).alias("pair"), fp.bitwiseAND(F.lit(signed)).alias("bits")))
    return F.explode(F.array(*keys))


def _group_links(fps: np.ndarray, ids: np.ndarray, table: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Links between the members of one group, as stars around each smallest id."""
    order = np.argsort(table[:, 0], kind="stable")
    fps, ids, table = fps[order], ids[order], table[order]
    ends = np.searchsorted(table[:, 0], table[:, 0] + max_distance, side="right")
    parent = list(range(len(fps)))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, end in enumerate(ends):
        if end <= i + 1:
            continue
        apart = np.abs(table[i + 1 : end] - table[i]).max(axis=1)
        near = np.flatnonzero(apart <= max_distance) + i + 1
        near = near[np.bitwise_count(fps[near] ^ fps[i]) <= max_distance]
        for j in near.tolist():
            a, b = root(i), root(j)
            if a != b:
                parent[b] = a
    members: dict[int, list[int]] = {}
    for x in range(len(fps)):
        members.setdefault(root(x), []).append(int(ids[x]))
    return [(min(group), x) for group in members.values() if len(group) > 1 for x in group if x != min(group)]


def links(distinct: DataFrame, max_distance: int = 3, tile_rows: int = 4096) -> DataFrame:
    """Links ``a``, ``b`` between ids that connect all rows whose fingerprints are near.

    ``distinct`` has one row per fingerprint: ``fingerprint`` and ``id``. The
    links hold the same connected components as the full list of near pairs.
    """
    keyed = distinct.select(_block_keys(max_distance).alias("key"), "fingerprint", "id").select("key.pair", "key.bits", "fingerprint", "id")
    large = keyed.groupBy("pair", "bits").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > tile_rows)
    large = large.select("pair", "bits", F.ceil(F.col("n") / tile_rows).cast("int").alias("parts"))
    dealt = keyed.join(large, ["pair", "bits"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    dealt = dealt.withColumn("part", part).withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
    dealt = dealt.select("pair", "bits", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "fingerprint", "id")
    keys = ["pair", "bits", "low", "high"]
    grouped = dealt.repartition(*keys).sortWithinPartitions(*keys)
    pivots = np.random.default_rng(SEED).integers(0, 2**64, PIVOTS, dtype=np.uint64)

    def task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            values = rows[keys].to_numpy(np.int64)
            starts = np.flatnonzero(np.r_[True, (values[1:] != values[:-1]).any(axis=1)]) if len(rows) else np.empty(0, np.int64)
            if len(starts) < 2:
                held = rows
                continue
            held = rows.iloc[starts[-1] :]
            yield answer(rows.iloc[: starts[-1]], starts)
        if held is not None and len(held):
            yield answer(held, np.array([0, len(held)]))

    def answer(rows: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
        fps, ids = rows["fingerprint"].to_numpy(np.int64).view(np.uint64), rows["id"].to_numpy(np.int64)
        found = []
        for lo, hi in zip(starts[:-1], starts[1:]):
            if hi - lo > 1:
                table = np.bitwise_count(fps[lo:hi, None] ^ pivots).astype(np.int8)
                found += _group_links(fps[lo:hi], ids[lo:hi], table, max_distance)
        return pd.DataFrame(found, columns=["a", "b"], dtype=np.int64)

    return grouped.mapInPandas(task, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """One row per document: its id, ``fingerprint`` and ``component_id``.

    ``fingerprint`` is 16 lower-case hex digits. ``component_id`` is the smallest
    id that can be reached over links of at most ``max_distance`` differing bits,
    the document's own included. Null and empty texts have fingerprint zero and
    are linked like any other. Repeated rows come back as often as they occur; different
    texts under one id are linked each by its own fingerprint.
    Rows with a null id get a fingerprint, link nothing and have a null component.
    An empty table gives an empty result; other columns are ignored.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words).withColumnRenamed(id_col, "id"), "simhash")
    distinct = prints.where("id is not null").groupBy("fingerprint").agg(F.min("id").alias("id"))
    # Fingerprints are the nodes: different texts under one id stay apart.
    nodes = distinct.select("fingerprint", F.col("fingerprint").alias("id"))
    components = connected_components(docs.sparkSession, links(nodes, max_distance), "a", "b")
    linked = distinct.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint")
    least = linked.groupBy("component").agg(F.min("id").alias("component_id"))
    least = components.join(least, "component").select(F.col("node").alias("fingerprint"), "component_id")
    named = distinct.join(least, "fingerprint", "left").select("fingerprint", F.coalesce("component_id", "id").alias("component_id"))
    result = prints.join(named, "fingerprint", "left")
    return result.select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"),
    )


def one_per_group(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """``docs`` reduced to one document of each group, with all its columns.

    The row with the smallest id stays. Rows are grouped by their texts alone, so different
    texts under one id are told apart, and of repeated rows one stays. Null and empty
    texts form a group like any other; rows with a null id belong to no group and all stay.
    """
    rows = stored(docs.withColumn("__row", F.monotonically_increasing_id()), "simhash-documents")
    named = rows.where("doc_id is not null")
    groups = near_duplicates(named, "__row", shingle_words=shingle_words, max_distance=max_distance)
    first = groups.join(named.select("__row", "doc_id"), "__row").groupBy("component_id").agg(F.min(F.struct("doc_id", "__row"))["__row"].alias("__row"))
    return named.join(first.select("__row"), "__row", "left_semi").unionByName(rows.where("doc_id is null")).drop("__row")
