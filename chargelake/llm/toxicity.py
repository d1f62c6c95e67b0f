"""Toxicity scores from a factorization machine over hashed terms.

A document's terms are its lower-cased words and their first four and five
letters, so inflected forms of an insult share a term; each is hashed to 32
bits. A factorization machine adds to the linear weights of the terms a learned
interaction for every pair of them (an insult next to a mention of a group, say),
which additive weights alone cannot express:

    score = sigmoid(bias + sum w[i] + sum_{i<j} <v[i], v[j]>)

The model is fitted on the Spark driver from a bounded sample of labelled
documents (``max_rows``), reduced by Spark to the terms that tell the classes
apart (``max_terms``). Scoring maps over every document and holds no more than
those terms; a task keeps a bounded cache of the words it has seen.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelake.llm.storage import stored

WORD = re.compile(r"[^\W\d_]+")
PREFIXES = (4, 5)
CACHED_WORDS = 1 << 20


def word_terms(word: str) -> list[int]:
    """Hashes of a lower-cased word and of its leading letters."""
    stems = [f"{word[:n]}*" for n in PREFIXES if len(word) >= n]
    return [zlib.crc32(term.encode("utf-8", "surrogatepass")) for term in (word, *stems)]


def _words(text: str | None) -> set[str]:
    return set(WORD.findall(text.lower())) if text else set()


@dataclass(frozen=True)
class FactorizationMachine:
    """Fitted weights; ``terms`` is sorted and the other arrays follow its order."""

    terms: np.ndarray
    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def score(self, features: list[int]) -> float:
        """Probability for a document holding the terms at these positions."""
        v = self.factors[features]
        pairs = 0.5 * float((v.sum(axis=0) ** 2).sum() - (v**2).sum())
        logit = self.bias + float(self.linear[features].sum()) + pairs
        return float(1 / (1 + np.exp(-np.clip(logit, -30, 30))))


def fit_machine(x: np.ndarray, y: np.ndarray, terms: np.ndarray, rank: int = 4, epochs: int = 30, penalty: float = 2e-4, seed: int = 7) -> FactorizationMachine:
    """Minimise log loss by Adam over mini-batches; ``x`` is a 0/1 matrix."""
    rng = np.random.default_rng(seed)
    share = float(np.clip(y.mean() if len(y) else 0.0, 1e-3, 1 - 1e-3))
    n = x.shape[1]
    # One matrix holds linear weights (column 0) and factors; the last row holds the bias.
    weights = np.zeros((n + 1, rank + 1))
    weights[:n, 1:] = rng.normal(0, 0.01, (n, rank))
    weights[n, 0] = np.log(share / (1 - share))
    first, second, step = np.zeros_like(weights), np.zeros_like(weights), 0
    for _ in range(epochs if n else 0):
        for rows in np.array_split(rng.permutation(len(y)), max(1, len(y) // 256)):
            batch = x[rows].astype(np.float64)
            linear, factors = weights[:n, 0], weights[:n, 1:]
            sums = batch @ factors
            logit = weights[n, 0] + batch @ linear + 0.5 * ((sums**2).sum(axis=1) - batch @ (factors**2).sum(axis=1))
            error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - y[rows]) / len(rows)
            slope = np.zeros_like(weights)
            slope[:n, 0] = batch.T @ error
            slope[:n, 1:] = batch.T @ (error[:, None] * sums) - factors * slope[:n, :1]
            slope[n, 0] = error.sum()
            slope[:n] += penalty * weights[:n]
            step += 1
            first = 0.9 * first + 0.1 * slope
            second = 0.999 * second + 0.001 * slope**2
            weights -= 0.02 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return FactorizationMachine(terms, float(weights[n, 0]), weights[:n, 0].copy(), weights[:n, 1:].copy())


def is_held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document is kept for evaluation: CRC-32 of its id as text, modulo ``folds``, is 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 12_000, max_terms: int = 2048, min_docs: int = 5) -> FactorizationMachine:
    """Fit the machine on at most ``max_rows`` labelled documents outside the held-out fold.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); null labels or ids are left
    out and, where an id repeats, its highest label counts. The rows are chosen by
    a hash of their id, so they are a sample of all rows and the same every time.
    Without labels, or with one class only, the model gives the class share.
    """
    known = labels.where("doc_id is not null and toxic is not null").where(~is_held_out(F.col("doc_id")))
    chosen = known.groupBy(F.col("doc_id").cast("long").alias("id")).agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("id"), "id").limit(max_rows)

    def terms_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [sorted({term for word in _words(text) for term in word_terms(word)}) for text in batch["text"]]
            yield pd.DataFrame({"toxic": batch["toxic"], "terms": found})

    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    sample = texts.join(F.broadcast(chosen), "id").select("toxic", "text").mapInPandas(terms_of, "toxic int, terms array<long>")
    sample = stored(sample, "toxicity-sample")
    total, toxic = sample.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    share = toxic / total if total else 0.0
    if not 0 < share < 1:
        return FactorizationMachine(np.empty(0, np.int64), -6.0 if share == 0 else 6.0, np.empty(0), np.empty((0, 1)))
    counts = sample.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("k"))
    surprise = F.abs(F.col("k") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share))
    kept = counts.where(F.col("n") >= min_docs).orderBy(surprise.desc(), "term").limit(max_terms)
    terms = np.array(sorted(row.term for row in kept.select("term").collect()), dtype=np.int64)

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "at": [np.flatnonzero(np.isin(terms, row)).tolist() for row in batch["terms"]]})

    rows = sample.mapInPandas(reduce, "toxic int, at array<int>").toPandas()
    rows = rows.assign(order=rows["at"].map(lambda at: tuple(at))).sort_values(["order", "toxic"])  # the same order every time
    x = np.zeros((len(rows), len(terms)), dtype=np.uint8)
    for i, at in enumerate(rows["at"]):
        x[i, np.asarray(at, dtype=np.int64)] = 1
    return fit_machine(x, rows["toxic"].to_numpy(float), terms)


def text_scorer(spark: SparkSession, machine: FactorizationMachine) -> Callable[[Column], Column]:
    """A column function giving the score (0 to 1) of each whole text."""
    model = spark.sparkContext.broadcast(machine)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        fitted = model.value
        place = {int(term): i for i, term in enumerate(fitted.terms)}
        cache: dict[str, tuple[int, ...]] = {}

        def features(text: str | None) -> list[int]:
            found: set[int] = set()
            for word in _words(text):
                at = cache.get(word)
                if at is None:
                    at = tuple(place[t] for t in word_terms(word) if t in place)
                    if len(cache) >= CACHED_WORDS:
                        cache.clear()
                    cache[word] = at
                if at:
                    found.update(at)
            return sorted(found)

        for texts in batches:
            yield pd.Series([fitted.score(features(text)) for text in texts], dtype=float)

    return score


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, with all their columns."""
    return docs.where(text_scorer(docs.sparkSession, train(docs, labels))(F.col("text")) < threshold)


def toxic_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Every document's ``doc_id``, ``held_out``, ``score`` and ``predicted`` label.

    The score depends on the text alone. Null and empty texts are scored like a
    text without known terms; a null id is not held out. Repeated rows come back
    as often as they occur, an empty table gives an empty result, and other
    columns are ignored.
    """
    score = text_scorer(docs.sparkSession, train(docs, labels))
    scored = docs.select(F.col("doc_id").cast("long").alias("doc_id"), score(F.col("text")).alias("score"))
    return scored.select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
