"""Benchmark passages inside training documents, found by greedy string tiling.

A test item leaks into a document when most of its words occur there in long
runs, in any order. Documents and items that share a seed (a run of
``min_words`` words) are joined; for each such pair the longest common runs are
marked one after the other, never overlapping, by running Karp-Rabin matching.
The share of the item's words under marks is its coverage. Because the runs may
lie anywhere, passages with reordered or interleaved sentences are caught too.

The items are sent to the tasks in blocks of bounded size, so a benchmark of any
size can be used; the documents are read once per block and never shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Scripts written without spaces (Thai to Khmer, Japanese, Chinese), of which each character counts as a word.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
WORD = re.compile(rf"[{UNSPACED}]|[^\W_{UNSPACED}]+")
BASE = 1_000_003
MODULUS = (1 << 61) - 1
SCHEMA = "doc_id long, item_id long, matched_words int, item_words int, coverage double, n_tiles int"


def _grams(tokens: list[int], marked: list[bool], size: int) -> Iterator[tuple[int, int]]:
    """(start, rolling hash) of every run of ``size`` tokens without a mark."""
    power = pow(BASE, size - 1, MODULUS)
    value = run = 0
    for end, token in enumerate(tokens):
        if marked[end]:
            value = run = 0
            continue
        if run == size:
            value = (value - tokens[end - size] * power) % MODULUS
            run -= 1
        value = (value * BASE + token) % MODULUS
        run += 1
        if run == size:
            yield end - size + 1, value


def greedy_tiles(item: list[int], text: list[int], min_words: int) -> list[tuple[int, int, int]]:
    """Non-overlapping common runs (item start, text start, length), longest first.

    Tokens are positive numbers. No token of either side is used twice.
    """
    item_marks, text_marks = [False] * len(item), [False] * len(text)
    tiles: list[tuple[int, int, int]] = []
    size = max(min_words, min(len(item), len(text)) // 2)
    while True:
        table: dict[int, list[int]] = {}
        for start, value in _grams(item, item_marks, size):
            table.setdefault(value, []).append(start)
        found = []
        for at, value in _grams(text, text_marks, size) if table else ():
            for start in table.get(value, ()):
                if start and at and item[start - 1] == text[at - 1] and not item_marks[start - 1] and not text_marks[at - 1]:
                    continue  # part of the longer run that began one token earlier
                length = 0
                while start + length < len(item) and at + length < len(text) and item[start + length] == text[at + length] and not item_marks[start + length] and not text_marks[at + length]:
                    length += 1
                if length >= size:
                    found.append((length, start, at))
        again = False
        for length, start, at in sorted(found, key=lambda x: (-x[0], x[1], x[2])):
            if any(item_marks[start : start + length]) or any(text_marks[at : at + length]):
                again = True  # what is left of it may still be long enough
                continue
            item_marks[start : start + length] = text_marks[at : at + length] = [True] * length
            tiles.append((start, at, length))
        if again:
            continue
        if size == min_words:
            return tiles
        size = max(min_words, size // 2)


class _Benchmark:
    """The words and seeds of one block of items."""

    def __init__(self, items: list[tuple[int, str]], min_words: int):
        self.vocabulary: dict[str, int] = {}
        self.min_words = min_words
        self.items: list[tuple[int, list[int]]] = []
        seeds: dict[int, set[int]] = {}
        for item_id, text in items:
            tokens = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in WORD.findall((text or "").lower())]
            if len(tokens) < min_words:
                continue
            for seed in self.seeds_of(np.array(tokens, dtype=np.uint64)).tolist():
                seeds.setdefault(seed, set()).add(len(self.items))
            self.items.append((item_id, tokens))
        self.seeds = np.array(sorted(seeds), dtype=np.uint64)
        self.owners = [sorted(seeds[s]) for s in self.seeds.tolist()]

    def seeds_of(self, tokens: np.ndarray) -> np.ndarray:
        total = len(tokens) - self.min_words + 1
        value = np.zeros(max(total, 0), dtype=np.uint64)
        for i in range(self.min_words if total > 0 else 0):
            value = (value ^ tokens[i : i + total]) * np.uint64(0x9E3779B97F4A7C15)
            value ^= value >> np.uint64(29)
        return value

    def leaks(self, text: str | None, min_coverage: float) -> list[tuple[int, int, int, float, int]]:
        if not text or not len(self.seeds):
            return []
        get = self.vocabulary.get
        tokens = np.array([get(w, 0) for w in WORD.findall(text.lower())], dtype=np.uint64)
        values = self.seeds_of(tokens)
        if not len(values):
            return []
        at = np.minimum(np.searchsorted(self.seeds, values), len(self.seeds) - 1)
        hits = np.flatnonzero(self.seeds[at] == values)
        shared: dict[int, list[int]] = {}
        for hit in hits.tolist():
            for item in self.owners[at[hit]]:
                shared.setdefault(item, []).append(hit)
        found = []
        for number, starts in sorted(shared.items()):
            item_id, item = self.items[number]
            # Only words under a shared seed can be part of a tile; a zero parts them.
            near, end = [], -1
            for start in starts:
                if start > end >= 0:
                    near.append(-1)
                near.extend(range(max(start, end), start + self.min_words))
                end = start + self.min_words
            passage = [int(tokens[i]) if i >= 0 else 0 for i in near]
            tiles = greedy_tiles(item, passage, self.min_words)
            matched = sum(length for _, _, length in tiles)
            if matched >= min_coverage * len(item):
                found.append((item_id, matched, len(item), matched / len(item), len(tiles)))
        return found


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[Broadcast]:
    """The items in blocks of about ``block_bytes``, each sent to the tasks."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = size // block_bytes + 1
    for number in range(count):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == number)
        yield benchmark.sparkSession.sparkContext.broadcast([(row.item_id, row.text) for row in block.collect()])


def leaked_items(docs: DataFrame, benchmark: DataFrame, min_words: int = 5, min_coverage: float = 0.8, block_bytes: int = 8 << 20) -> DataFrame:
    """One row per document and benchmark item that leaked into it.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``. Words are compared in lower case without punctuation. A pair is
    returned when tiles of at least ``min_words`` words cover ``min_coverage`` of
    the item. Items with fewer words than a tile, null texts and empty texts never
    match. Repeated documents or items come back as often as they occur; a null id
    stays null. Empty tables give an empty result and other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text"))

    def of_block(tests: Broadcast) -> DataFrame:
        def task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            block = _Benchmark(tests.value, min_words)
            for batch in batches:
                found = [(doc, *leak) for doc, text in zip(batch["doc_id"].astype(object), batch["text"]) for leak in block.leaks(text, min_coverage)]
                yield pd.DataFrame(found, columns=["doc_id", "item_id", "matched_words", "item_words", "coverage", "n_tiles"])

        return rows.mapInPandas(task, SCHEMA)

    return reduce(DataFrame.unionByName, map(of_block, _blocks(benchmark, block_bytes)))


def without_leaks(docs: DataFrame, benchmark: DataFrame, min_words: int = 5, min_coverage: float = 0.8, block_bytes: int = 8 << 20) -> DataFrame:
    """The rows of ``docs`` into which no benchmark item leaked, with all their columns."""

    def leaked(tests: Broadcast) -> Column:
        @F.pandas_udf("boolean")
        def any_leak(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            block = _Benchmark(tests.value, min_words)
            for texts in batches:
                yield pd.Series([bool(block.leaks(text, min_coverage)) for text in texts], dtype=bool)

        return any_leak(F.col("text"))

    for tests in _blocks(benchmark, block_bytes):
        docs = docs.where(~leaked(tests))
    return docs
