"""Ranked search for words: the best documents of each query, by Block-Max MaxScore.

1. **Postings.** Each batch of documents becomes a *shard*: how often which word of the
   queries occurs in which document. Shards also add up the statistics of all documents.
2. **Index.** With these statistics each posting gets its *impact*, the word's share of the
   score before weighting. A word's postings are compressed in blocks of
   neighbouring documents, and each block keeps its greatest impact beside it.
3. **Search.** A query's lists are ordered by their greatest possible score. The first
   ones, which even together can't lift a document into the ``k`` best found so far, are
   not essential: they only add to documents found in the other lists. The maxima of
   their blocks tell which documents can still get there; where none can, the
   blocks stay compressed.

Each task keeps one list of the best per query over all its shards, and these are merged.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargelake.llm.storage import portions, stored

BYTES_AT_ONCE = 1 << 22
#: ASCII letters in lower case, digits and all bytes beyond ASCII; everything else separates words.
FOLD = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()
POSTINGS = "ids array<long>, lengths array<long>, words binary, places binary, counts binary"
INDEX = "ids array<long>, words binary, blocks binary, maxima binary, postings array<binary>"


def words(text: str | None) -> Iterator[list[bytes]]:
    """The words of a text in order, in lists of bounded length."""
    data, at = (text or "").encode("utf-8", "surrogatepass").translate(FOLD), 0
    while at < len(data):
        end = data.find(b" ", at + BYTES_AT_ONCE)
        end = len(data) if end < 0 else end
        yield data[at:end].split()
        at = end


def _arrow_schema(columns: str) -> pa.Schema:
    types = {"array<long>": pa.list_(pa.int64()), "array<binary>": pa.list_(pa.binary()), "binary": pa.binary(), "long": pa.int64()}
    return pa.schema([(name, types[kind]) for name, kind in (c.split(" ") for c in columns.split(", "))])


def _one_row(columns: str, *values) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([dict(zip(_arrow_schema(columns).names, values))], _arrow_schema(columns))


def _postings(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """One row per shard: its documents by ascending id, their lengths, and postings."""
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        for batch in batches:
            batch = batch.take(pc.sort_indices(batch, [("id", "ascending")], null_placement="at_end"))
            lengths, found, places, counts = [], [], [], []
            for place, text in enumerate(batch["text"]):
                length, seen = 0, Counter()
                for part in words(text.as_py()):
                    length += len(part)
                    seen.update(filter(known.__contains__, part))
                lengths.append(length)
                found += map(known.__getitem__, seen)
                places += [place] * len(seen)
                counts += seen.values()
            packed = (np.array(column, dtype=np.int32).tobytes() for column in (found, places, counts))
            yield _one_row(POSTINGS, batch["id"].to_pylist(), lengths, *packed)

    return docs.mapInArrow(task, POSTINGS)


def _document_frequencies(shards: DataFrame, size: int) -> np.ndarray:
    """In how many documents each of the ``size`` words stands."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            for found in batch["words"]:
                total += np.bincount(np.frombuffer(found.as_py(), dtype=np.int32), minlength=size)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["word", "n"])

    result = np.zeros(size, dtype=np.int64)
    for row in shards.select("words").mapInArrow(task, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect():
        result[row.word] = row.n
    return result


def _index(shards: DataFrame, documents: int, length: int, block_rows: int) -> DataFrame:
    """The compressed blocks of each shard, with the greatest impact of each."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (row for batch in batches for row in batch.to_pylist()):
            found, places, counts = (np.frombuffer(shard[c], dtype=np.int32).astype(np.int64) for c in ("words", "places", "counts"))
            size = 100 - 25 + 25 * np.array(shard["lengths"], dtype=np.int64) * documents // max(length, 1)
            impacts = 1_000_000_000 * counts // (1000 * counts + 12 * size[places])
            order = np.lexsort((places, found))
            found, places, impacts = found[order], places[order], impacts[order]
            blocks = places // block_rows
            starts = np.flatnonzero(np.diff(found, prepend=-1) | np.diff(blocks, prepend=-1))
            maxima = np.maximum.reduceat(impacts, starts) if len(starts) else starts
            inside, impacts = (places % block_rows).astype(np.uint32), impacts.astype(np.uint32)
            packed = [zlib.compress(inside[a:b].tobytes() + impacts[a:b].tobytes(), 1) for a, b in zip(starts, [*starts[1:], len(found)])]
            yield _one_row(INDEX, shard["ids"], *(a.astype(np.int64).tobytes() for a in (found[starts], blocks[starts], maxima)), packed)

    return shards.mapInArrow(task, INDEX)


class Shard:
    """The index of one shard, searched block by block."""

    def __init__(self, row: dict, size: int, block_rows: int):
        self.block_rows = block_rows
        found, blocks, maxima = (np.frombuffer(row[c], dtype=np.int64) for c in ("words", "blocks", "maxima"))
        ids = row["ids"]
        self.missing = np.array([i is None for i in ids], dtype=bool)
        self.ids = np.array([i or 0 for i in ids], dtype=np.int64)
        self.maxima = np.zeros((size, -(-len(ids) // block_rows)), dtype=np.int64)
        self.maxima[found, blocks] = maxima
        self.packed = dict(zip(zip(found.tolist(), blocks.tolist()), row["postings"]))
        self.open: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}

    def _add(self, scores: np.ndarray, word: int, block: int, weight: int) -> None:
        key = (word, block)
        if key not in self.open:
            if key not in self.packed:
                return
            places, impacts = np.frombuffer(zlib.decompress(self.packed[key]), np.uint32).reshape(2, -1)
            self.open[key] = places, impacts.astype(np.int64)
        places, impacts = self.open[key]
        scores[places] += weight * impacts

    def search(self, query: np.ndarray, weights: np.ndarray, best: Best) -> None:
        """Offer ``best`` every document that may belong to it."""
        tops = self.maxima[query] * weights[:, None]
        order = np.argsort(tops.max(axis=1), kind="stable")
        query, weights, tops = query[order].tolist(), weights[order].tolist(), tops[order]
        reach = np.cumsum(tops.max(axis=1))
        below = np.cumsum(tops, axis=0)
        for block in np.argsort(-below[-1], kind="stable").tolist():
            if below[-1, block] < best.floor:
                return
            essential = int(np.searchsorted(reach, best.floor))
            scores = np.zeros(self.block_rows, dtype=np.int64)
            for i in range(essential, len(query)):
                self._add(scores, query[i], block, weights[i])
            alive = np.flatnonzero(scores)
            for i in range(essential - 1, -1, -1):
                alive = alive[scores[alive] + below[i, block] >= best.floor]
                if not len(alive):
                    break
                self._add(scores, query[i], block, weights[i])
            alive = alive[scores[alive] >= best.floor]
            places = alive + block * self.block_rows
            best.offer(scores[alive], self.missing[places], self.ids[places])


class Best:
    """The ``k`` highest scores so far; ties go to the smaller id, null ids last."""

    def __init__(self, k: int):
        self.k, self.floor = k, 1
        self.rows = np.empty(0, np.int64), np.empty(0, bool), np.empty(0, np.int64)

    def offer(self, *rows: np.ndarray) -> None:
        if len(rows[0]):
            scores, missing, ids = (np.concatenate(pair) for pair in zip(self.rows, rows))
            order = np.lexsort((ids, missing, -scores))[: self.k]
            self.rows = scores[order], missing[order], ids[order]
            if len(order) == self.k:
                self.floor = int(self.rows[0][-1])


def _search(index: DataFrame, queries: list[tuple[np.ndarray, np.ndarray]], size: int, k: int, block_rows: int) -> DataFrame:
    """``query`` (its place in the list), ``doc_id`` and ``score`` of each task's best."""
    sent = index.sparkSession.sparkContext.broadcast(queries)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in sent.value]
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard(row, size, block_rows)
                for (query, weights), found in zip(sent.value, best):
                    if len(query) and len(shard.ids):
                        shard.search(query, weights, found)
        for number, found in enumerate(best):
            scores, missing, ids = found.rows
            if len(scores):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), number)), pa.array(ids, mask=missing), pa.array(scores)], ["query", "doc_id", "score"])

    return index.mapInArrow(task, "query long, doc_id long, score long")


def search(
    docs: DataFrame,
    items: DataFrame,
    k: int = 20,
    items_at_once: int = 4096,
    block_rows: int = 1024,
    doc_id: str = "doc_id",
    item_id: str = "item_id",
    text_col: str = "text",
) -> DataFrame:
    """The ``k`` documents that score highest for the words of each item.

    Columns: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``. Words are runs of
    ASCII letters and digits and of any characters beyond ASCII; only ASCII letters are
    lower-cased. A word counts as often as the item holds it, more in a document that
    repeats it, less in a long document, and less the more documents hold it. Documents
    without a word of the item are not returned; equal scores go to the smaller id.

    Null and empty texts hold no words. Each document row is a document of its own, also
    where rows or ids repeat; rows with a null id are ranked last among equals. Equal item
    rows are searched once; items that share an id but not a text are ranked separately.
    An empty table gives an empty result; other columns are ignored. The items are
    sent to the documents in portions of ``items_at_once``; a block of postings covers
    ``block_rows`` documents.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    items = stored(items.select(F.col(item_id).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).distinct(), "search-items")
    parts = [docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")]
    for portion in portions(items, items_at_once):
        asked = [Counter(word for part in words(item.text) for word in part) for item in portion]
        vocabulary = {word: number for number, word in enumerate(sorted(set().union(*asked)))}
        shards = stored(_postings(docs, vocabulary), "search-postings")
        documents, length = shards.select(F.sum(F.size(F.filter("lengths", lambda n: n > 0))), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n))).first()
        frequencies = _document_frequencies(shards, len(vocabulary))
        weight = [math.floor(1000 * math.log((2 * (documents or 0) + 2) / (2 * df + 1))) for df in frequencies.tolist()]
        queries = []
        for counts in asked:
            query = np.array([vocabulary[word] for word in counts], dtype=np.int64)
            queries.append((query, np.array([weight[vocabulary[word]] * n for word, n in counts.items()], dtype=np.int64)))
        index = stored(_index(shards, documents or 0, length or 0, block_rows), "search-index")
        found = _search(index, queries, len(vocabulary), k, block_rows)
        place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
        ranked = found.withColumn("rank", place).where(F.col("rank") <= k)
        names = docs.sparkSession.createDataFrame([(number, item.id) for number, item in enumerate(portion)], "query long, item_id long")
        parts.append(stored(ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"), "search-results"))
    return reduce(DataFrame.unionByName, parts)
