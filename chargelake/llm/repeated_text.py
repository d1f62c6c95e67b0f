"""Removing long passages that occur more than once, with a distributed suffix array.

A byte is removed when some string of ``span`` bytes that covers it also starts
anywhere else in the corpus. Sorting the suffixes of all texts would bring equal
strings together, but there are as many suffixes as bytes. Two steps keep it exact
with a small part of them:

1. **Anchors.** In every window of ``span`` bytes the 64-byte string with the least
   hash is the window's anchor. Equal windows have equal anchors at the same place, so
   only suffixes at anchors are needed, and an anchor stands for the run of windows
   that chose it. Their order is that of two leading tokens: the anchor's bytes, then
   all bytes of the run's windows. Neighbours with equal tokens are repeated runs.
2. **Windows.** Where only the first token is equal, repeats begin or end inside the
   run. The suffixes at each of its windows are compared by their two halves.

In each step sampled splitters range-partition the suffixes by their leading tokens.
Suffixes that share a very frequent token are dealt out to several buckets. A bucket
sorts locally by multikey quicksort: later tokens are looked at only where earlier ones
are equal. What a bucket can't tell about a token that other buckets hold too is compared
across the boundaries. Tokens are 64-bit hashes of their bytes; every decision rests on two.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargelake.llm.storage import stored

GRAM = 64
CHUNK = 1 << 20
#: Most suffixes with one leading token that a single bucket gets.
GROUP = 1 << 15
_PLACE = np.uint64((1 << 21) - 1)
_BASE = 0x9E3779B97F4A7C15


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random values of the bytes, powers of the base and of its inverse."""
    values = np.random.default_rng(5).integers(0, 2**64, 256, dtype=np.uint64)
    powers = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        row = np.full(CHUNK + 4096, base, dtype=np.uint64)
        row[0] = 1
        powers.append(np.multiply.accumulate(row))
    return values, *powers


class _Hashes:
    """Hashes of any substring of up to ``CHUNK`` and some bytes."""

    def __init__(self, data: np.ndarray):
        values, powers, self.inverse = _tables()
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(values[data] * powers[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        x = (self.sums[end] - self.sums[start]) * self.inverse[start]
        x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        return x ^ (x >> np.uint64(29))


def _anchored_runs(data: np.ndarray, span: int) -> tuple[np.ndarray, ...]:
    """First and last window of each run with one anchor, and the run's two tokens."""
    hashes, width = _Hashes(data), span - GRAM + 1
    at = np.arange(len(data) - GRAM + 1)
    grams = hashes.of(at, at + GRAM)
    least, reach = (grams & ~_PLACE) | at.astype(np.uint64), 1
    while reach * 2 <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < width:
        least = np.minimum(least[: reach - width], least[width - reach :])
    anchor = (least & _PLACE).astype(np.int64)
    first = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
    last = np.r_[first[1:], len(anchor)] - 1
    return first, last, grams[anchor[first]].view(np.int64), hashes.of(first, last + span).view(np.int64)


def multikey_order(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order by two tokens; the second is compared only among equal first ones.

    Also returns the number of each row's group of equal first tokens and of equal
    pairs, in that order.
    """
    order = np.argsort(first, kind="quicksort")
    token = first[order]
    new = np.r_[True, token[1:] != token[:-1]] if len(token) else np.empty(0, dtype=bool)
    group = np.cumsum(new) - 1
    tied = np.flatnonzero(np.bincount(group, minlength=1)[group] > 1) if len(token) else np.empty(0, dtype=np.int64)
    order[tied] = order[tied][np.lexsort((second[order[tied]], group[tied]))]
    later = second[order]
    pair = np.cumsum(new | np.r_[True, later[1:] != later[:-1]]) - 1 if len(token) else group
    return order, group, pair


def _whole(batches: Iterator[pd.DataFrame]) -> pd.DataFrame | None:
    parts = [batch for batch in batches if len(batch)]
    return pd.concat(parts, ignore_index=True) if parts else None


def _compare_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sort a bucket of runs: whole repeats, and one of each kind that may repeat in part."""
    rows = _whole(batches)
    if rows is None:
        return
    order, group, pair = multikey_order(rows["a"].to_numpy(), rows["b"].to_numpy())
    repeated = np.bincount(pair)[pair] > 1
    leads = np.r_[True, pair[1:] != pair[:-1]]
    variants = np.bincount(group[leads])
    unsure = leads & ((variants[group] > 1) | (group == 0) | (group == group[-1]))
    for chosen, state in ((repeated, True), (unsure, False)):
        yield rows.iloc[order[chosen]][["a", "id", "mark", "lo", "hi"]].assign(repeated=state)


def _compare_windows(span: int):
    """Sort the suffixes at every window of a bucket's runs, whole groups at a time."""
    half = span // 2

    def task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = _whole(batches)
        if rows is None:
            return
        rows = rows.sort_values(["a", "part"], ignore_index=True)
        anchors = rows["a"].to_numpy()
        starts = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
        at = 0
        while at < len(rows):  # groups are independent, so memory is bounded by the largest
            later = starts[starts > at]
            end = int(later[min(np.searchsorted(later, at + GROUP // 4), len(later) - 1)]) if len(later) else len(rows)
            yield from compare(rows.iloc[at:end])
            at = end

    def compare(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        tokens, owner, place = [], [], []
        for number, data in enumerate(rows["bytes"]):
            hashes = _Hashes(np.frombuffer(data, dtype=np.uint8))
            at = np.arange(len(data) - span + 1)
            tokens.append((hashes.of(at, at + half), hashes.of(at + half, at + span)))
            owner.append(np.full(len(at), number))
            place.append(at)
        a, b = (np.concatenate(x).view(np.int64) for x in zip(*tokens))
        owner, place = np.concatenate(owner), np.concatenate(place)
        order, _, pair = multikey_order(a, b)

        def entries(first: np.ndarray, last: np.ndarray, state: str) -> pd.DataFrame:
            source = rows.iloc[owner[first]]
            start = source["lo"].to_numpy()
            return pd.DataFrame({"a": a[first], "b": b[first], "id": source["id"].to_numpy(), "mark": source["mark"].to_numpy(), "lo": start + place[first], "hi": start + place[last], "state": state})

        repeated = np.zeros(len(a), dtype=bool)
        repeated[order] = np.bincount(pair)[pair] > 1
        found = np.flatnonzero(repeated)
        if len(found):  # windows in a row become one entry
            opens = np.r_[True, (np.diff(found) > 1) | (np.diff(owner[found]) > 0)]
            yield entries(found[opens], found[np.r_[opens[1:], True]], "repeated")
        # A group dealt out to several buckets is compared across them, by one of each window.
        leads = order[np.r_[True, pair[1:] != pair[:-1]]]
        leads = leads[rows["divided"].to_numpy()[owner[leads]]]
        if len(leads):
            yield entries(leads, leads, "edge")

    return task


def remove_repeats(docs: DataFrame, span: int = 200) -> DataFrame:
    """What is left of each document without its repeated strings of ``span`` bytes.

    Texts are taken as UTF-8 bytes. A byte goes when a string of ``span`` bytes over it
    also starts elsewhere, in the same or another document; overlapping occurrences
    count, and all are judged on the input. Columns: ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (runs of removed bytes) and ``kept``, the other bytes.
    Null texts count as empty; texts shorter than ``span`` stay whole. Repeated rows are
    repeats of each other and come back as often as they occur, a null id stays null, an
    empty table gives an empty result, and other columns are ignored.
    """
    if span < 2 * GRAM:
        raise ValueError(f"span must be at least {2 * GRAM}")
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    # The mark tells apart rows that share an id.
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("id"), F.xxhash64("text").alias("mark"), F.col("doc_id").isNull().alias("unnamed"), data.alias("data"))

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for id_, mark, value in zip(batch["id"], batch["mark"], batch["data"]):
                for start in range(0, len(value) - span + 1, CHUNK):
                    first, last, a, b = _anchored_runs(np.frombuffer(value[start : start + CHUNK + span - 1], dtype=np.uint8), span)
                    found.append((a, b, np.full(len(a), id_), np.full(len(a), mark), first + start, last + start))
            if found:
                yield pd.DataFrame(dict(zip(("a", "b", "id", "mark", "lo", "hi"), map(np.concatenate, zip(*found)))))

    suffixes = texts.where(F.octet_length("data") >= span).select("id", "mark", "data").mapInPandas(runs, "a long, b long, id long, mark long, lo int, hi int")
    buckets = suffixes.repartitionByRange("a", "b", "id", "lo")
    compared = stored(buckets.mapInPandas(_compare_runs, "a long, id long, mark long, lo int, hi int, repeated boolean"), "repeated-runs")

    key = ["id", "mark"]
    entry = F.struct("a", "lo", "hi")
    unsure_runs = compared.where("not repeated")
    unsure = unsure_runs.groupBy(*key).agg(F.collect_list(entry).alias("runs"))
    parts = texts.join(unsure, key).select("id", "mark", "data", F.explode("runs").alias("run"))
    parts = parts.select("run.a", "id", "mark", "run.lo", F.substring("data", F.col("run.lo") + 1, F.col("run.hi") - F.col("run.lo") + span).alias("bytes"))
    large = unsure_runs.groupBy("a").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > GROUP)
    parts = parts.join(large, "a", "left").withColumn("divided", F.col("n").isNotNull())
    parts = parts.withColumn("part", F.when(F.col("divided"), F.pmod(F.xxhash64("id", "mark", "lo"), F.ceil(F.col("n") / GROUP))).otherwise(0).cast("int")).drop("n")
    checked = parts.repartitionByRange("a", "part").mapInPandas(_compare_windows(span), "a long, b long, id long, mark long, lo int, hi int, state string")
    checked = stored(checked, "repeated-windows")
    place = F.struct("id", "mark", "lo", "hi")
    # Each bucket names a window at most once, so a list is no longer than the number of buckets.
    across = checked.where("state = 'edge'").groupBy("a", "b").agg(F.collect_list(place).alias("places")).where(F.size("places") > 1)
    across = across.select(F.explode("places").alias("place")).select("place.*")
    known = [compared.where("repeated"), checked.where("state = 'repeated'"), across]
    packed = F.shiftleft(F.col("lo").cast("long"), 32).bitwiseOR(F.col("hi").cast("long")).alias("run")
    repeats = known[0].select(*key, packed).unionByName(known[1].select(*key, packed)).unionByName(known[2].select(*key, packed))
    repeats = repeats.groupBy(*key).agg(F.collect_list("run").alias("runs"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for value, found in zip(batch["data"], batch["runs"]):
                removed = spans = 0
                if found is not None:
                    packed = np.sort(np.asarray(found, dtype=np.int64))
                    reach = np.maximum.accumulate((packed & 0xFFFFFFFF) + span)
                    first = (packed >> 32)[np.r_[True, (packed >> 32)[1:] > reach[:-1]]]
                    last = reach[np.r_[(packed >> 32)[1:] > reach[:-1], True]]
                    removed, spans = int((last - first).sum()), len(first)
                    edges = [0, *np.stack([first, last], axis=1).ravel().tolist(), len(value)]
                    kept = b"".join(value[lo:hi] for lo, hi in zip(edges[::2], edges[1::2]))
                rows.append((len(value), removed, spans, kept if spans else value))
            yield batch[["doc_id"]].join(pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"], index=batch.index))

    joined = texts.join(repeats, key, "left")
    named = joined.select(F.when(~F.col("unnamed"), F.col("id")).alias("doc_id"), "data", "runs")
    return named.mapInPandas(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeat_digests(docs: DataFrame, span: int = 200) -> DataFrame:
    """:func:`remove_repeats` with ``kept_sha256``, a digest, in place of the bytes."""
    kept = remove_repeats(docs, span)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
