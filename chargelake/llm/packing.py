"""Packing tokenized documents into sequences of fixed length by minimum bin slack.

Documents are tokenized whole, ended by a separator token and cut only where they
are longer than a sequence. The pieces are then packed bin by bin: a bin starts
with the longest piece left, and a subset-sum table over the lengths still
available (one bit per fill level) finds the combination that leaves the least
slack, which is taken out of the stock.

Only the number of pieces per length matters for that search, so it runs on a
histogram with one entry per possible length whatever the size of the corpus; a
combination is taken as often as the stock allows at once. Spark counts and numbers
the pieces of each length and each piece looks up its place by its number.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chargelake.llm.storage import stored

#: Characters whose normal form, case and class this module knows; a text with any other is tokenized whole by the library.
UNUSUAL = re.compile(r"[^\t\n\r\x20-\x7eÀ-ÖØ-öø-ÿ]")
#: The tokenizer's own pattern for words, over those characters.
WORD = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\sa-zß-öø-ÿ0-9]+")
CACHED_WORDS = 1 << 20
SHARES = 64
_encoders: dict[int, "WordEncoder"] = {}


class WordEncoder:
    """Token ids of whole texts, as little-endian unsigned 32-bit numbers.

    Words are encoded by the library once and remembered, which is several times
    faster than encoding every text anew and gives the same ids.
    """

    def __init__(self, definition: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.library = Tokenizer.from_buffer(definition)
        self.library.no_truncation()
        self.library.no_padding()
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.last = np.zeros(self.library.get_vocab_size(), dtype=bool)
        self.last[[i for token, i in self.library.get_vocab().items() if token.endswith("</w>")]] = True
        self.words: dict[str, bytes] = {}

    def _library_ids(self, text: str) -> np.ndarray:
        return np.array(self.library.encode(text, add_special_tokens=False).ids, dtype="<u4")

    def _learn(self, words: list[str]) -> None:
        ids = self._library_ids(" ".join(words))
        ends = np.flatnonzero(self.last[ids]) + 1
        if len(ends) != len(words):
            for word in words:
                self.words[word] = self._library_ids(word).tobytes()
            return
        start = 0
        for word, end in zip(words, ends.tolist()):
            self.words[word] = ids[start:end].tobytes()
            start = end

    def encode(self, text: str) -> bytes:
        if UNUSUAL.search(text) or any(token in text for token in self.special):
            return self._library_ids(text).tobytes()
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        words = WORD.findall(text.lower())
        unknown = set(words).difference(self.words)
        if unknown:
            self._learn(sorted(unknown))
        return b"".join(map(self.words.__getitem__, words))


def _encoder(definition: bytes) -> WordEncoder:
    """One encoder per worker process and tokenizer, kept from task to task."""
    key = zlib.crc32(definition)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(definition)
    return _encoders[key]


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, separator: int = 0) -> DataFrame:
    """Each document's token sequence in pieces of at most ``capacity`` tokens.

    Columns: ``doc_id``, ``piece`` (from 0), ``start`` (tokens before it),
    ``length`` and ``ids_crc32`` over the ids as little-endian 32-bit numbers.
    """
    with open(tokenizer_file, "rb") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    ending = separator.to_bytes(4, "little")

    def task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(definition.value)
        for batch in batches:
            doc, piece, length, crc = [], [], [], []
            for number, text in enumerate(batch["text"]):
                ids = encoder.encode(text or "") + ending
                for k in range(0, len(ids), 4 * capacity):
                    part = ids[k : k + 4 * capacity]
                    doc.append(number)
                    piece.append(k // (4 * capacity))
                    length.append(len(part) // 4)
                    crc.append(zlib.crc32(part))
            rows = pd.DataFrame({"doc_id": batch["doc_id"].take(doc).array, "piece": np.array(piece, np.int32), "length": np.array(length, np.int64), "ids_crc32": np.array(crc, np.int64)})
            yield rows.assign(start=rows["piece"].astype(np.int64) * capacity)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    pieces = rows.mapInPandas(task, "doc_id long, piece int, length long, ids_crc32 long, start long")
    return pieces.select("doc_id", "piece", "start", "length", "ids_crc32")


def fullest_combination(stock: dict[int, int], capacity: int) -> Counter[int]:
    """Lengths, with repeats, that hold the longest one left and fill a bin best.

    ``reached`` has bit *i* set when a combination of the lengths looked at so far
    fills *i*; the tables before each step tell afterwards which were taken.
    """
    longest = max(stock)
    room = capacity - longest
    reached, mask, steps = 1, (1 << room + 1) - 1, []
    for length in sorted((x for x in stock if x <= room), reverse=True):
        left, copies = min(stock[length] - (length == longest), room // length), 1
        while left > 0 and not reached >> room & 1:
            taken = min(copies, left)
            steps.append((length, taken, reached))
            reached |= reached << length * taken & mask
            left -= taken
            copies *= 2
        if reached >> room & 1:
            break
    level, chosen = reached.bit_length() - 1, Counter({longest: 1})
    for length, taken, before in reversed(steps):
        if not before >> level & 1:
            chosen[length] += taken
            level -= length * taken
    return chosen


def plan_bins(stock: dict[int, int], capacity: int) -> pd.DataFrame:
    """Places for all pieces: for each run of piece numbers of one length, the
    first bin it goes to (later numbers go to the following bins) and the offset."""
    stock, used = {k: v for k, v in stock.items() if v}, Counter()
    places, bins = [], 0
    while stock:
        chosen = fullest_combination(stock, capacity)
        times = min(stock[length] // copies for length, copies in chosen.items())
        offset = 0
        for length, copies in sorted(chosen.items(), reverse=True):
            for _ in range(copies):
                places.append((length, used[length], bins, offset))
                used[length] += times
                offset += length
            stock[length] -= times * copies
            if not stock[length]:
                del stock[length]
        bins += times
    return pd.DataFrame(places, columns=["length", "first", "bin", "offset"], dtype=np.int64)


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, each bin filled from 0 without gaps."""
    spark = pieces.sparkSession
    share = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SHARES)).cast("int")
    shared = pieces.withColumn("share", share)
    counts = np.zeros((capacity + 1, SHARES), dtype=np.int64)
    for row in shared.groupBy("length", "share").count().collect():  # at most capacity x SHARES rows
        counts[row["length"], row["share"]] = row["count"]
    before = np.cumsum(counts, axis=1) - counts
    stock = {length: int(n) for length, n in enumerate(counts.sum(axis=1)) if n}
    places = plan_bins(stock, capacity).sort_values(["length", "first"])
    plan = spark.sparkContext.broadcast((before, {k: g[["first", "bin", "offset"]].to_numpy() for k, g in places.groupby("length")}))
    order = Window.partitionBy("length", "share").orderBy("doc_id", "piece", "ids_crc32")
    numbered = shared.withColumn("number", F.row_number().over(order).cast("long") - 1)

    def task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before, places = plan.value
        for batch in batches:
            length = batch["length"].to_numpy()
            number = batch["number"].to_numpy() + before[length, batch["share"].to_numpy()]
            bins, offsets = np.empty_like(number), np.empty_like(number)
            for value in np.unique(length):
                rows, table = np.flatnonzero(length == value), places[value]
                at = np.searchsorted(table[:, 0], number[rows], side="right") - 1
                bins[rows] = table[at, 1] + number[rows] - table[at, 0]
                offsets[rows] = table[at, 2]
            yield batch.drop(columns=["share", "number"]).assign(sequence_id=bins, offset=offsets)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return numbered.mapInPandas(task, schema)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048) -> DataFrame:
    """Tokenize every whole text and pack all of it; one row per piece.

    Columns: those of :func:`token_pieces`, ``sequence_id`` and ``offset``. Null
    and empty texts are one piece holding the separator only. Repeated rows are
    packed as often as they occur, a null id stays null, an empty table gives an
    empty result, and other columns are ignored.
    """
    return pack_pieces(stored(token_pieces(docs, tokenizer_file, capacity), "token-pieces"), capacity)
