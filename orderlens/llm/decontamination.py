"""Benchmark decontamination by greedy string tiling.

A document leaks a benchmark item when matching word runs (tiles) cover most of the
item, in whatever order they stand.  Karp-Rabin hashes of five-word windows find the
places where an item and a document agree; neighbouring places join into maximal
matches, and the longest match that overlaps no earlier tile is marked again and
again until none of five words or more is left.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.common import read_table, texts, words

MIN_TILE = 5
"""Words in the shortest match that counts; items with fewer words match nothing."""
MIN_COVERAGE = 0.8
"""Share of an item's words that tiles must cover for the document to leak it."""
BLOCK_CHARS = 16_000_000
"""Benchmark text that workers hold at a time; a larger benchmark is tested block by block."""


def _rolling(tokens: np.ndarray) -> np.ndarray:
    """Karp-Rabin hash of every window of MIN_TILE tokens."""
    n = len(tokens) - MIN_TILE + 1
    with np.errstate(over="ignore"):
        h = np.zeros(max(n, 0), np.uint64)
        for t in range(MIN_TILE):
            h = h * np.uint64(0x100000001B3) + tokens[t:t + len(h)].astype(np.uint64)
    return h


def tile(item: np.ndarray, doc: np.ndarray, i: np.ndarray, j: np.ndarray) -> list[tuple[int, int, int]]:
    """Tiles (place in item, place in doc, length) from the places where windows agree."""
    order = np.lexsort((i, j - i))
    i, j = i[order], j[order]
    breaks = np.flatnonzero((np.diff(j - i) != 0) | (np.diff(i) != 1)) + 1
    starts = np.concatenate([[0], breaks])
    lengths = np.diff(np.concatenate([starts, [len(i)]])) + MIN_TILE - 1
    matches = [(-int(n), int(a), int(b)) for n, a, b in zip(lengths, i[starts], j[starts])]
    heapq.heapify(matches)
    item_used, doc_used, tiles = np.zeros(len(item), bool), np.zeros(len(doc), bool), []
    while matches and not item_used.all():
        length, a, b = heapq.heappop(matches)
        used = item_used[a:a - length] | doc_used[b:b - length]
        if not used.any():
            item_used[a:a - length] = doc_used[b:b - length] = True
            tiles.append((a, b, -length))
            continue
        # What is left of the match goes back among the candidates, by its new length.
        edges = np.flatnonzero(np.diff(np.concatenate([[True], used, [True]]).astype(np.int8)))
        for start, end in zip(edges[::2], edges[1::2]):
            if end - start >= MIN_TILE:
                heapq.heappush(matches, (int(start - end), a + int(start), b + int(start)))
    return tiles


class Benchmark:
    """Items as token ids, with the places of every five-word window."""

    def __init__(self, items: list[tuple[int | None, str | None]], min_coverage: float = MIN_COVERAGE):
        self.vocabulary: dict[bytes, int] = {}
        self.ids, self.tokens, self.min_coverage = [], [], min_coverage
        for item_id, text in items:
            found = words((text or "").encode())
            if len(found) >= MIN_TILE:
                self.ids.append(item_id)
                self.tokens.append(np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in found]))
        hashes = [_rolling(t) for t in self.tokens]
        every = np.concatenate(hashes or [np.zeros(0, np.uint64)])
        order = np.argsort(every, kind="stable")
        self.hashes = every[order]
        self.item = np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])[order] if hashes else order
        self.place = np.concatenate([np.arange(len(h)) for h in hashes] or [order])[order]

    def leaks(self, text: bytes) -> list[tuple[int | None, int, int, float]]:
        """(item id, tiles, words covered, share covered) of every item that ``text`` leaks."""
        found = words(text)
        doc = np.fromiter(map(self.vocabulary.get, found, repeat(0)), np.int64, len(found))
        if len(doc) < MIN_TILE or not len(self.hashes):
            return []
        unknown = np.concatenate([[0], np.cumsum(doc == 0)])
        j = np.flatnonzero(unknown[MIN_TILE:] == unknown[:-MIN_TILE])
        if not len(j):
            return []
        hashes = _rolling(doc)[j]
        first = np.searchsorted(self.hashes, hashes)
        counts = np.searchsorted(self.hashes, hashes, side="right") - first
        if not counts.any():
            return []
        seed = np.repeat(first, counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        j, item, i = np.repeat(j, counts), self.item[seed], self.place[seed]
        out = []
        for own in np.unique(item):
            here, tokens = item == own, self.tokens[own]
            i_own, j_own = i[here], j[here]
            touched = np.unique(np.unique(i_own)[:, None] + np.arange(MIN_TILE))
            if len(touched) < self.min_coverage * len(tokens):
                continue
            same = (tokens[i_own[:, None] + np.arange(MIN_TILE)] == doc[j_own[:, None] + np.arange(MIN_TILE)]).all(axis=1)
            tiles = tile(tokens, doc, i_own[same], j_own[same]) if same.any() else []
            covered = sum(t[2] for t in tiles)
            if covered >= self.min_coverage * len(tokens):
                out.append((self.ids[own], len(tiles), covered, covered / len(tokens)))
        return out


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple]]:
    items = benchmark.select("item_id", "text").where("text is not null")
    blocks = int((items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS) + 1
    for block in range(blocks):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()]


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """(doc_id, item_id, tiles, words, coverage): one row for each item that a document leaks.

    Case of A-Z is ignored.  Null and empty texts, and items of fewer than MIN_TILE words,
    match nothing.  Repeated documents or items each give their own rows.
    """
    schema = docs.select("doc_id").schema.add("item_id", benchmark.schema["item_id"].dataType)
    schema = schema.add("tiles", "integer").add("words", "integer").add("coverage", "double")
    item_type = pa.int64()

    def search(items: list[tuple]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = Benchmark(items, min_coverage)
            for batch in batches:
                rows, hits = [], []
                for row, text in enumerate(texts(batch.column(1))):
                    for hit in known.leaks(text):
                        rows.append(row)
                        hits.append(hit)
                if rows:
                    ids, tiles, covered, share = zip(*hits)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(rows)), pa.array(ids, item_type), pa.array(tiles, pa.int32()),
                         pa.array(covered, pa.int32()), pa.array(share, pa.float64())],
                        ["doc_id", "item_id", "tiles", "words", "coverage"])

        return run

    found = None
    for items in _blocks(benchmark):
        part = docs.select("doc_id", "text").mapInArrow(search(items), schema)
        found = part if found is None else found.union(part)
    return found


def _leak_test(items: list[tuple], min_coverage: float):
    held: dict[str, Benchmark] = {}

    def test(column: pd.Series) -> pd.Series:
        if not held:
            held["items"] = Benchmark(items, min_coverage)
        return pd.Series([bool(held["items"].leaks((t or "").encode())) for t in column], dtype=bool)

    return F.pandas_udf(test, "boolean")


def leaks_benchmark(text: Column, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE) -> Column:
    """Whether ``text`` leaks any item of ``benchmark``; false for null."""
    any_leak = F.lit(False)
    for items in _blocks(benchmark):
        any_leak = any_leak | _leak_test(items, min_coverage)(text)
    return any_leak


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document contains."""
    return benchmark_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
