"""Document quality by co-training two classifiers on separate views.

One classifier sees the content (which terms and symbols a text uses), the other the
page's metadata and form (source, language, length, line lengths, shares of capitals,
digits and symbols).  In each round, each scores all unlabelled documents and labels those
that it is most sure of for the other.  The scores are calibrated on labelled documents and
combined.

The views of all unlabelled documents are stored once.  Each Newton step is a pass over
them in which tasks add up slopes and curvatures, so no document leaves its task.
"""

from __future__ import annotations

import copy
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.common import informative_terms, labelled_sample, read_table, sigmoid, stored, texts, word_hashes
from orderlens.llm.whitening import _matrix, _summed

FIT_ROWS = 10_000
"""Labelled documents that the classifiers are fitted on at most; all without a label take part."""
CONTENT_TERMS = 128
LEAST_RATIO = 12.0
ROUNDS = 4
SHARE_PER_ROUND = 0.05
"""Share of the unlabelled documents that a classifier labels for the other in a round."""
NEWTON_STEPS = 12
SETTLED = 1e-3
"""Newton's method over all documents ends when no weight moves by more."""
HASHED_NAMES = 32
MIN_SCORE = 0.5
TIE = 1e-6
"""Equal documents differ by less than this when the surest are picked, so that a share can be met."""

_TERM = re.compile(rb"[0-9a-z\x80-\xff]+|[^\s0-9a-z\x80-\xff]+")
_CAPITALS, _DIGITS = bytes(range(65, 91)), bytes(range(48, 58))
_SYMBOLS = bytes(c for c in range(33, 127) if not chr(c).isalnum())


def term_counts(text: bytes) -> Counter:
    """How often a text uses each word and each run of symbols."""
    return Counter(_TERM.findall(text.lower()))


def form(text: bytes, lang: str | None, source: str | None, hashed) -> np.ndarray:
    """Metadata view: length, lines, character shares, and language and source as hashed indicators."""
    n, lines = len(text), text.count(b"\n") + 1
    values = np.zeros(6 + 2 * HASHED_NAMES)
    values[:6] = (np.log1p(n), np.log1p(lines), np.log1p(n / lines),
                  *((n - len(text.translate(None, kind))) / max(n, 1) for kind in (_CAPITALS, _DIGITS, _SYMBOLS)))
    for at, name in ((6, lang), (6 + HASHED_NAMES, source)):
        values[at + (hashed((name or "").encode()) % HASHED_NAMES)] = 1
    return values


def _views(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Both views of documents (text, lang, source, label) to fit on."""
    import xxhash

    hashes = word_hashes()
    for batch in batches:
        terms, counts, forms = [], [], []
        for text, lang, source in zip(texts(batch.column(0)), batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            own = term_counts(text)
            terms.append(hashes.array(list(own)).view(np.int64))
            counts.append(np.fromiter(own.values(), np.int64, len(own)))
            forms.append(form(text, lang, source, xxhash.xxh64_intdigest))
        yield pa.RecordBatch.from_arrays(
            [pa.array(terms, pa.list_(pa.int64())), pa.array(counts, pa.list_(pa.int64())),
             pa.array(forms, pa.list_(pa.float64())), batch.column(3)], ["terms", "counts", "form", "label"])


class Logistic:
    """Ridge logistic regression by Newton's method, on standardized inputs."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray):
        self.mean, self.scale = mean, scale + 1e-6
        self.weights = np.zeros(len(mean) + 1)

    def inputs(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.ones(len(x)), np.clip((x - self.mean) / self.scale, -20, 20)])

    def logits(self, x: np.ndarray) -> np.ndarray:
        return self.inputs(x) @ self.weights

    def sums(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """What documents add to the curvature, with their slope as last column."""
        x = self.inputs(x)
        p = sigmoid(x @ self.weights)
        return np.column_stack([(x * (p * (1 - p))[:, None]).T @ x, x.T @ (p - y)])

    def move(self, sums: np.ndarray, ridge: float = 1.0) -> float:
        """Take one Newton step; returns the largest change of a weight."""
        penalty = np.full(len(sums), ridge)
        penalty[0] = 1e-3
        step = np.linalg.solve(sums[:, :-1] + np.diag(penalty), sums[:, -1] + penalty * self.weights)
        self.weights = self.weights - step * min(1.0, 5 / (np.abs(step).max() + 1e-12))
        return float(np.abs(step).max())

    def fit(self, x: np.ndarray, y: np.ndarray) -> Logistic:
        for _ in range(NEWTON_STEPS):
            if self.move(self.sums(x, y)) < 1e-6:
                break
        return self


def _fitted(x: np.ndarray, y: np.ndarray) -> Logistic:
    return Logistic(x.mean(axis=0), x.std(axis=0)).fit(x, y)


class Teacher:
    """One round's labels from one view: 0 for logits up to ``low``, 1 from ``high`` on, else none (-1)."""

    def __init__(self, model: Logistic, low: float, high: float):
        self.model, self.low, self.high = copy.copy(model), low, high

    def labels(self, view: np.ndarray, tie: np.ndarray) -> np.ndarray:
        sure = self.model.logits(view) + tie
        return np.where(sure <= self.low, 0, np.where(sure >= self.high, 1, -1))


def _taught(teachers: list[Teacher], view: np.ndarray, tie: np.ndarray) -> np.ndarray:
    """The first label that any round's teacher gives."""
    label = np.full(len(view), -1)
    for teacher in teachers:
        label = np.where(label < 0, teacher.labels(view, tie), label)
    return label


class QualityModel:
    """The two classifiers, their calibration and the content terms they use."""

    def __init__(self, terms: np.ndarray):
        self.terms = terms

    def content(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Content view: root share of a document's terms that each known term makes up."""
        values = np.zeros(len(self.terms))
        if len(self.terms) and len(terms):
            place = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
            hit = self.terms[place] == terms
            values[place[hit]] = np.sqrt(counts[hit] / counts.sum())
        return values

    def split(self, x: np.ndarray) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]:
        """Tie-breakers, and the content and metadata views, of stored rows."""
        x = x.astype(float)
        return x[:, 0] * TIE, (x[:, 1:len(self.terms) + 1], x[:, len(self.terms) + 1:])

    def fit(self, views: tuple[np.ndarray, np.ndarray], label: np.ndarray, pool: DataFrame) -> QualityModel:
        """``views`` and ``label`` (0 or 1) of labelled rows, a third of which only calibrates; ``pool`` has the others (x)."""
        rows = np.arange(len(label))
        calibrate, learn = rows[::3], rows[rows % 3 > 0]
        own = [view[learn] for view in views]
        whole = np.column_stack([np.zeros(len(learn)), *own])
        sums = np.stack([whole.sum(axis=0), (whole * whole).sum(axis=0)])
        added = _summed(pool, lambda x: np.stack([x.sum(axis=0, dtype=float), (x.astype(float) ** 2).sum(axis=0), np.ones(x.shape[1]) * len(x)]), "double")
        added = added.reshape(3, -1) if len(added) else np.zeros((3, whole.shape[1]))
        others = added[2, 0]
        mean, squares = (sums + added[:2]) / (len(learn) + others)
        scale = np.sqrt(np.maximum(squares - mean * mean, 0))
        _, means = self.split(mean[None])
        _, scales = self.split(scale[None])
        self.views = [Logistic(m[0], s[0]).fit(x, label[learn]) for m, s, x in zip(means, scales, own)]
        if others:
            # All others together weigh no more than the labelled rows, however many they are.
            self._co_train(own, label[learn], pool, min(1.0, len(learn) / others))
        logits = np.column_stack([m.logits(v[calibrate]) for m, v in zip(self.views, views)])
        self.calibration = [_fitted(column[:, None], label[calibrate]) for column in logits.T]
        self.combined = _fitted(self._calibrated(logits), label[calibrate])
        return self

    def _co_train(self, own: list[np.ndarray], label: np.ndarray, pool: DataFrame, weight: float) -> None:
        teachers: tuple[list[Teacher], list[Teacher]] = ([], [])
        # The surest of both kinds, in the proportion that the labelled rows have.
        good = float(label.mean())
        shares = [SHARE_PER_ROUND * (1 - good), 1 - SHARE_PER_ROUND * good]

        def sure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    tie, views = self.split(_matrix(batch.column(0)))
                    yield pa.RecordBatch.from_arrays([pa.array(m.logits(v) + tie) for m, v in zip(self.views, views)], ["content", "form"])

        def sums(x: np.ndarray) -> np.ndarray:
            tie, views = self.split(x)
            found = []
            for k in (0, 1):
                taught = _taught(teachers[1 - k], views[1 - k], tie)
                some = taught >= 0
                found.append(self.views[k].sums(views[k][some], taught[some]).ravel())
            return np.concatenate(found)

        for _ in range(ROUNDS):
            bounds = pool.select("x").mapInArrow(sure, "content double, form double").agg(
                *(F.percentile_approx(name, shares) for name in ("content", "form"))).first()
            for own_teachers, model, (low, high) in zip(teachers, self.views, bounds):
                own_teachers.append(Teacher(model, low, high))
            for _ in range(NEWTON_STEPS):
                added = _summed(pool, sums, "double") * weight
                moved = 0.0
                for model, x in zip(self.views, own):
                    total = model.sums(x, label)
                    moved = max(moved, model.move(total + added[:total.size].reshape(total.shape)))
                    added = added[total.size:]
                if moved < SETTLED:
                    break

    def _calibrated(self, logits: np.ndarray) -> np.ndarray:
        return np.column_stack([np.clip(c.logits(column[:, None]), -10, 10)
                                for c, column in zip(self.calibration, logits.T)])

    def scores(self, content: np.ndarray, forms: np.ndarray) -> np.ndarray:
        """Columns: content score, metadata score, combined score (likelihood of good quality)."""
        each = self._calibrated(np.column_stack([self.views[0].logits(content), self.views[1].logits(forms)]))
        return sigmoid(np.column_stack([each, self.combined.logits(each)]))


def _pool(model: QualityModel):
    """Stored form of documents (doc_id, tie, text, lang, source): a tie-breaker, then both views."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for views in _views(iter([batch.select(["text", "lang", "source", "tie"])])):
                rows = np.zeros((len(batch), 1 + len(model.terms) + 6 + 2 * HASHED_NAMES), np.float32)
                rows[:, 0] = views.column(3).to_numpy()
                for row, terms, counts, values in zip(rows, *(views.column(k) for k in range(3))):
                    row[1:len(model.terms) + 1] = model.content(terms.values.to_numpy(), counts.values.to_numpy())
                    row[len(model.terms) + 1:] = values.values.to_numpy()
                ends = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1])
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.ListArray.from_arrays(ends, pa.array(rows.ravel()))], ["doc_id", "x"])

    return run


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> QualityModel | None:
    """Co-train on up to ``rows`` labelled and all other documents; None without labels of both kinds."""
    columns = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "lang", "source")
    found = labelled_sample(columns, labels, "quality", rows).select("text", "lang", "source", "_label").mapInArrow(
        _views, "terms array<long>, counts array<long>, form array<double>, label int").toArrow()
    label = found["label"].to_numpy()
    if len(np.unique(label)) < 2:
        return None
    terms = [t.values.to_numpy() for t in found["terms"]]
    counts = [c.values.to_numpy() for c in found["counts"]]
    owner = np.repeat(np.arange(len(label)), [len(t) for t in terms])
    model = QualityModel(informative_terms(np.concatenate(terms), owner, label.astype(float), CONTENT_TERMS, LEAST_RATIO))
    content = np.stack([model.content(t, c) for t, c in zip(terms, counts)])
    forms = np.stack([f.values.to_numpy() for f in found["form"]])
    # Views are far smaller than texts, so they are what the join with the labels may move.
    tie = (F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) / (1 << 20)).alias("tie")
    known = labels.where(F.col("quality").isin(0, 1)).select(F.col("doc_id").cast("long").alias("doc_id"))
    pool = stored(columns.select("doc_id", tie, "text", "lang", "source").mapInArrow(_pool(model), "doc_id long, x array<float>")
                  .join(known, "doc_id", "left_anti").select("x"), "views")
    return model.fit((content, forms), label, pool)


def _score_column(model: QualityModel | None):
    def score(text: pd.Series, lang: pd.Series, source: pd.Series) -> pd.DataFrame:
        import xxhash

        if model is None:
            return pd.DataFrame(np.ones((len(text), 3)), columns=["content", "metadata", "score"])
        if "hashes" not in held:
            held["hashes"] = word_hashes()
        content, forms = np.zeros((len(text), len(model.terms))), []
        for row, (t, l, s) in enumerate(zip(text, lang, source)):
            t = (t or "").encode()
            own = term_counts(t)
            content[row] = model.content(held["hashes"].array(list(own)).view(np.int64),
                                         np.fromiter(own.values(), np.int64, len(own)))
            forms.append(form(t, l, s, xxhash.xxh64_intdigest))
        return pd.DataFrame(model.scores(content, np.stack(forms)), columns=["content", "metadata", "score"])

    held: dict = {}
    return F.pandas_udf(score, "content double, metadata double, score double")


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """Add ``_quality`` (content, metadata, score: each from 0 to 1, higher is better) to every row.

    Null texts count as empty and null names as a name of their own; without a model every
    document scores 1.  ``docs`` needs ``text``, ``lang`` and ``source``; other columns stay.
    """
    return docs.withColumn("_quality", _score_column(model)("text", "lang", "source"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document by content, by metadata and combined, and whether it is kept."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(docs, fit_quality(docs, read_table(spark, data_dir, "labels")))
    return scored.select("doc_id", F.col("_quality.content").alias("content_score"),
                         F.col("_quality.metadata").alias("metadata_score"), F.col("_quality.score").alias("score"),
                         (F.col("_quality.score") >= MIN_SCORE).alias("kept"))
