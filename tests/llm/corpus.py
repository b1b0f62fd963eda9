"""Small corpora for the operator tests; all texts are made up for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, label string"


def invented_words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(3, 8))) for _ in range(n)]


def documents(spark, texts, sources=None):
    """Documents numbered from 0, with extra columns whose names operators use themselves."""
    sources = sources or ["web"] * len(texts)
    rows = [(i, t, "en", s, len(t or ""), 7, "x") for i, (t, s) in enumerate(zip(texts, sources))]
    return spark.createDataFrame(rows, SCHEMA)


def odd_documents(spark):
    """Null id, null text, empty text, blank text, a long text and repeated rows."""
    rows = [(None, "some words here", None, None, None, None, None), (1, None, None, None, None, None, None),
            (2, "", "en", "a", 0, 0, ""), (3, " \t\n", "en", "a", 3, 0, ""), (4, "word " * 60_000, "en", "b", 300_000, 1, ""),
            (5, "Twice the same", "en", "b", 14, 1, ""), (5, "Twice the same", "en", "b", 14, 1, "")]
    return spark.createDataFrame(rows, SCHEMA)
