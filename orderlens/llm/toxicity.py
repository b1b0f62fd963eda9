"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight per term, a factorization machine learns a small vector per term,
and the inner product of two terms' vectors scores the pair.  So it can tell an
insult next to a mention of a group from either alone, which a linear model cannot.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.common import (HashedWords, held_out, informative_terms, labelled_sample, read_table, sigmoid,
                                  texts, word_hashes, words)

FIT_ROWS = 20_000
"""Labelled documents that the model is fitted on at most; their terms are held by the Spark driver."""
TERMS = 2_048
LEAST_RATIO = 12.0
"""How much a term's presence must say about the label to become an input."""
FACTORS = 8
STEPS = 2_500
"""Gradient steps of the fit, the same for few and many documents."""
HELD_OUT_REMAINDER = 0

_PUNCTUATION = bytes(32 if chr(c) in string.punctuation else c for c in range(256))


def distinct_terms(text: bytes, hashes: HashedWords) -> np.ndarray:
    """Hashes of the distinct words of a text, punctuation cut off."""
    return np.unique(hashes.array(words(text.translate(_PUNCTUATION))))


def _terms_of_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = word_hashes()
    for batch in batches:
        terms = [distinct_terms(t, hashes).view(np.int64) for t in texts(batch.column(0))]
        yield pa.RecordBatch.from_arrays([pa.array(terms, pa.list_(pa.int64())), batch.column(1)], ["terms", "label"])


class FactorizationMachine:
    """score = sigmoid(bias + sum of weights + sum over pairs of <factors, factors>), terms being present or not."""

    def __init__(self, terms: np.ndarray, factors: int = FACTORS):
        rng = np.random.default_rng(5)
        self.terms = terms
        self.bias = 0.0
        self.weights = np.zeros(len(terms))
        self.factors = rng.normal(0, 0.01, (len(terms), factors))

    def logits(self, place: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Of ``n`` documents, given the model's terms (by place) present in each; and their factor sums."""
        sums = np.zeros((n, self.factors.shape[1]))
        np.add.at(sums, owner, self.factors[place])
        squares = np.bincount(owner, (self.factors[place] ** 2).sum(axis=1), n)
        return self.bias + np.bincount(owner, self.weights[place], n) + 0.5 * ((sums ** 2).sum(axis=1) - squares), sums

    def fit(self, place: np.ndarray, owner: np.ndarray, label: np.ndarray, steps: int = STEPS,
            rate: float = 0.1, shrink: float = 1e-4, batch: int = 256) -> FactorizationMachine:
        """AdaGrad on the logistic loss; ``owner`` is sorted."""
        n = len(label)
        share = (label.sum() + 0.5) / (n + 1)
        self.bias = float(np.log(share / (1 - share)))
        seen_w, seen_v, seen_b = np.full(len(self.terms), 1e-6), np.full(self.factors.shape, 1e-6), 1e-6
        starts = np.searchsorted(owner, np.arange(n + 1))
        rng = np.random.default_rng(6)
        for _ in range(-(-steps * batch // max(n, batch))):
            order = rng.permutation(n)
            for at in range(0, n, batch):
                rows = order[at:at + batch]
                counts = starts[rows + 1] - starts[rows]
                inside = np.repeat(starts[rows] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
                own, of = place[inside], np.repeat(np.arange(len(rows)), counts)
                logits, sums = self.logits(own, of, len(rows))
                error = (sigmoid(logits) - label[rows]) / len(rows)
                used, local = np.unique(own, return_inverse=True)
                slope_w = np.bincount(local, error[of], len(used)) + shrink * self.weights[used]
                slope_v = np.zeros((len(used), self.factors.shape[1]))
                np.add.at(slope_v, local, error[of, None] * (sums[of] - self.factors[own]))
                slope_v += shrink * self.factors[used]
                seen_b += error.sum() ** 2
                seen_w[used] += slope_w ** 2
                seen_v[used] += slope_v ** 2
                self.bias -= rate * error.sum() / np.sqrt(seen_b)
                self.weights[used] -= rate * slope_w / np.sqrt(seen_w[used])
                self.factors[used] -= 0.3 * rate * slope_v / np.sqrt(seen_v[used])
        return self


def _present(terms: list[np.ndarray], known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``known`` of the terms that it holds, and the row each stands in."""
    owner = np.repeat(np.arange(len(terms)), [len(t) for t in terms])
    every = np.concatenate(terms) if terms else np.zeros(0, np.int64)
    if not len(known):
        return np.zeros(0, int), np.zeros(0, int)
    place = np.minimum(np.searchsorted(known, every), len(known) - 1)
    hit = known[place] == every
    return place[hit], owner[hit]


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> FactorizationMachine:
    """Fit on up to ``rows`` labelled documents that are not held out."""
    sample = labelled_sample(docs.select("doc_id", "text"), labels, "toxic", rows,
                             ~held_out(F.col("doc_id"), HELD_OUT_REMAINDER))
    found = (sample.select("text", "_label").mapInArrow(_terms_of_rows, "terms array<long>, label int").toArrow())
    label = found["label"].to_numpy().astype(float)
    column = found["terms"].combine_chunks()
    terms = column.flatten().to_numpy()
    owner = np.repeat(np.arange(len(label)), np.diff(column.offsets.to_numpy())) if len(label) else np.zeros(0, int)
    known = informative_terms(terms, owner, label, TERMS, LEAST_RATIO) if len(terms) else np.zeros(0, np.int64)
    place, of = _present([terms], known)
    if len(known):
        hit = np.isin(terms, known)
        of = owner[hit]
    return FactorizationMachine(known).fit(place, of, label)


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """(doc_id, score) of every row: how likely its whole text is toxic, from 0 to 1.

    Null and empty texts get the score of a text without any known term.  Repeated rows
    stay; other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = word_hashes()
        for batch in batches:
            present = [np.intersect1d(distinct_terms(t, hashes).view(np.int64), model.terms, assume_unique=True)
                       for t in texts(batch.column(1))]
            place, owner = _present(present, model.terms)
            scores = sigmoid(model.logits(place, owner, batch.num_rows)[0])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    schema = docs.select("doc_id", F.lit(0.0).alias("score")).schema
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the labelled ones is held out from fitting."""
    docs = read_table(spark, data_dir, "documents")
    scores = score_toxicity(docs, fit_toxicity(docs, read_table(spark, data_dir, "labels")))
    return scores.select("doc_id", held_out(F.col("doc_id"), HELD_OUT_REMAINDER).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
