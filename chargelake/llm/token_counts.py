"""Token counts by heap-driven byte-pair merging, without making any token ids.

A text's tokens under a byte-pair vocabulary follow from merging: start with its
characters, merge the adjacent pair of the best rank, repeat until no pair is left.
Each merge makes one token out of two, so the count is the number of symbols at the
start minus the number of merges. The pairs wait in a heap and the symbols form a
linked list, so a merge costs a logarithm of the length and not a scan.

White space is part of the pieces but only at their beginning, so a text falls apart
into independent words; each worker remembers the counts of short words it has seen.
Texts in scripts without spaces are long words, which hardly repeat and aren't kept.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
CACHED_WORDS = 1 << 20
#: Characters of the longest word whose count is remembered.
CACHED_LENGTH = 32
_counters: dict[int, "MergeCounter"] = {}


class MergeCounter:
    """Counts tokens as a SentencePiece byte-pair model with byte fallback gives them."""

    def __init__(self, model: bytes):
        library = SentencePieceProcessor(model_proto=model)
        ids = range(library.vocab_size())
        plain = [i for i in ids if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i))]
        self.rank = {library.id_to_piece(i): -library.get_score(i) for i in plain}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.rank):
            raise ValueError("the vocabulary has pieces that reach over white space")
        self.words: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        """Tokens of a text that white space, if any, only begins."""
        rank = self.rank
        if word in rank and len(word) == 1:
            return 1
        symbols: list[str | None] = list(word)
        after = list(range(1, len(symbols) + 1))
        before = list(range(-1, len(symbols) - 1))
        pairs = [(rank[pair], i, pair) for i, pair in enumerate(map("".join, zip(word, word[1:]))) if pair in rank]
        heapify(pairs)
        merges = 0
        while pairs:
            _, left, pair = heappop(pairs)
            right = after[left]
            if symbols[left] is None or right >= len(symbols) or symbols[left] + symbols[right] != pair:
                continue  # one of the two has since become part of another symbol
            symbols[left], symbols[right] = pair, None
            merges += 1
            after[left] = after[right]
            if after[left] < len(symbols):
                before[after[left]] = left
                joined = pair + symbols[after[left]]
                if joined in rank:
                    heappush(pairs, (rank[joined], left, joined))
            if before[left] >= 0:
                joined = symbols[before[left]] + pair
                if joined in rank:
                    heappush(pairs, (rank[joined], before[left], joined))
        # A character outside the vocabulary takes part in no merge and stands for its bytes.
        spelled = sum(len(c.encode("utf-8", "replace")) - 1 for c in word if c not in rank)
        return len(word) + spelled - merges

    def count(self, text: str | None) -> int:
        """Tokens of a whole text."""
        if not text:
            return 0
        words = (SPACE + text.replace(" ", SPACE)).split(SPACE)[1:]
        if "" in words:  # a run of white space belongs to the word after it
            words = re.findall(f"{SPACE}+[^{SPACE}]*", SPACE + text.replace(" ", SPACE))
        else:
            words = [SPACE + word for word in words]
        known = self.words
        if len(known) > CACHED_WORDS:
            known.clear()
        new = set(words).difference(known)
        for word in new:
            known[word] = self.count_word(word)
        total = sum(map(known.__getitem__, words))
        for word in new:
            if len(word) > CACHED_LENGTH:
                del known[word]
        return total


def _counter(model: bytes) -> MergeCounter:
    """One counter per worker process and model, kept from task to task."""
    key = zlib.crc32(model)
    if key not in _counters:
        _counters.clear()
        _counters[key] = MergeCounter(model)
    return _counters[key]


def token_counts(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """Per document: ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit``.

    Whole texts are counted, without begin or end tokens; the spelling of a special
    token inside a text is ordinary text. Null and empty texts have no bytes and no
    tokens. Repeated rows come back as often as they occur, a null id stays null, an
    empty table gives an empty result, and other columns are ignored.
    """
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(model.value)
        for texts in batches:
            yield pd.Series(np.array([counter.count(text) for text in texts], dtype=np.int64))

    counted = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        tokens(F.col("text")).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
