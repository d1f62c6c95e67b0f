"""Ranked search against scores computed one document at a time.

All texts are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from chargelake.llm import lexical_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
CAPITALS = {c: c + 32 for c in range(65, 91)}


def _ranked(docs, items, k):
    held = [(doc_id, Counter(WORD.findall((text or "").translate(CAPITALS)))) for doc_id, text in docs]
    held = [(doc_id, words, words.total()) for doc_id, words in held if words]
    total, frequency = sum(n for _, _, n in held), Counter(w for _, words, _ in held for w in words)
    for item_id, text in items:
        found = []
        for doc_id, words, n in held:
            size = 100 - 25 + 25 * n * len(held) // total
            score = 0
            for w in WORD.findall((text or "").translate(CAPITALS)):
                weight = math.floor(1000 * math.log((2 * len(held) + 2) / (2 * frequency[w] + 1)))
                score += weight * (1_000_000_000 * words[w] // (1000 * words[w] + 12 * size))
            if score > 0:
                found.append((-score, doc_id is None, doc_id))
        for rank, (score, _, doc_id) in enumerate(sorted(found)[:k], 1):
            yield item_id, rank, doc_id, -score


@pytest.mark.parametrize("block, at_once", [(4, 3), (1024, 4096)])
def test_scores_match_one_by_one(spark, block, at_once, monkeypatch):
    monkeypatch.setattr(lexical_search, "BYTES_AT_ONCE", 50)
    rng = random.Random(5)
    vocabulary = ["The", "the", "of", "naïve", "中文", "x1", "É", "é", *(f"w{i}" for i in range(60))]
    text = lambda n: rng.choice([" ", "_", "\x7f", "\n"]).join(rng.choices(vocabulary, range(len(vocabulary), 0, -1), k=n))
    docs = [(i, text(rng.choice([1, 5, 40, 200]))) for i in range(300)]
    docs += [(400, None), (401, ""), (402, " .,\x7f"), (403, "the " * 5000)] + [(404 + i, docs[7][1]) for i in range(30)] + [(None, docs[7][1])]
    items = [(i, text(rng.choice([1, 4, 30]))) for i in range(12)] + [(20, None), (21, ""), (22, "unknown"), (23, "w3 w3 W3"), (None, "w5"), (24, docs[7][1])]
    table = spark.createDataFrame([(i, t, 9, "x") for i, t in docs], "doc_id long, text string, score int, rank string").repartition(3)
    asked = spark.createDataFrame([(i, t, "x") for i, t in items + items[:2]], "item_id long, text string, doc_id string")
    found = lexical_search.search(table, asked, k=20, items_at_once=at_once, block_rows=block)
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(map(tuple, found.collect()), key=key) == sorted(_ranked(docs, items, 20), key=key)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0
