"""Language-model scores: interpolated modified Kneser-Ney over word pairs.

Spark counts the training words and word pairs in shards.  Each shard is a sorted
array on the shared folder: word hashes, whose place is the word's id, and pairs of
ids.  Tasks that score text memory-map these arrays, so the model may exceed a
worker's memory.  A pair's probability is its discounted count over its first
word's, plus the freed mass times a word's share of distinct predecessors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.arrays import map_array, save_array
from orderlens.llm.common import held_out, read_table, stored, texts, word_hashes, words
from orderlens.session import fresh_path

HELD_OUT_REMAINDER = 1
SHARD_CHARS = 32_000_000
"""Training text per shard of the model; bounds what one task merges."""
CHUNK = 2_000_000
"""Tokens that a task gathers before it counts them."""
RANGE = 1_000_000
"""Word ids per file of word statistics."""
END_WORD = b"\n"
"""Stands for the end of a text, and before its first word; no word can equal it."""


def _chunks(batches: Iterator[pa.RecordBatch], column: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Token hashes of many texts, each text followed by its end; and the number of tokens of each text."""
    hashes = word_hashes()
    end = np.array([hashes.hash_word(END_WORD)], np.uint64)
    held, sizes, total = [], [], 0
    for batch in batches:
        for text in texts(batch.column(column)):
            held += [hashes.array(words(text)), end]
            sizes.append(len(held[-2]) + 1)
            total += sizes[-1]
            if total >= CHUNK:
                yield np.concatenate(held), np.array(sizes)
                held, sizes, total = [], [], 0
    if held:
        yield np.concatenate(held), np.array(sizes)


def _previous(tokens: np.ndarray, sizes: np.ndarray, end) -> np.ndarray:
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[np.cumsum(sizes) - sizes] = end
    return before


def _planes(values: np.ndarray) -> bytes:
    """Bytes of equal significance together, which compresses sorted values well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def _values(planes: bytes, dtype) -> np.ndarray:
    width = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(width, -1).T).view(dtype).ravel()


def _by_part(part: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The places that belong to each part."""
    order = np.argsort(part, kind="stable")
    bounds = np.flatnonzero(np.diff(part[order])) + 1
    for own in np.split(order, bounds) if len(order) else []:
        yield int(part[own[0]]), own


def _merged(keys: list[np.ndarray], *columns: list[np.ndarray]) -> list[np.ndarray]:
    """Sum the columns of equal keys; keys come out sorted."""
    keys = np.concatenate(keys)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return [keys[starts], *(np.add.reduceat(np.concatenate(c)[order].astype(np.int64), starts) for c in columns)]


def discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Kneser-Ney discounts of counts 1, 2 and 3 or more from how many items occur 1 to 4 times."""
    n1, n2, n3, n4 = (max(float(n), 0.5) for n in counts_of_counts)
    y = n1 / (n1 + 2 * n2)
    raw = np.array([1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3])
    return np.clip(raw, [0.1, 0.1, 0.1], [0.95, 1.9, 2.9])


def _low_counts(counts: np.ndarray) -> list[int]:
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5].tolist()


class Model:
    """Where the arrays lie, and the totals that scoring needs."""

    def __init__(self, folder: str, shards: int):
        self.folder, self.shards = folder, shards
        self.offsets = np.zeros(shards + 1, np.int64)
        self.train_tokens = self.predecessors = 0
        self.freed = 1.0
        self.hot = np.zeros(0, np.int64)
        self.pair_discounts = self.word_discounts = np.zeros(3)
        self.maps: dict[str, np.ndarray] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"maps": {}}

    def array(self, name: str, dtype) -> np.ndarray:
        if name not in self.maps:
            self.maps[name] = map_array(self.folder, name, dtype)
        return self.maps[name]

    @property
    def vocabulary(self) -> int:
        return int(self.offsets[-1])

    def word_shard(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> np.uint64(32)) * np.uint64(self.shards) >> np.uint64(32)).astype(np.int64)

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        """Ids of words, -1 for those that training never saw."""
        out = np.full(len(hashes), -1, np.int64)
        for shard, own in _by_part(self.word_shard(hashes)):
            known = self.array(f"words-{shard}", np.uint64) if self.offsets[shard + 1] > self.offsets[shard] else []
            if len(known):
                place = np.minimum(np.searchsorted(known, hashes[own]), len(known) - 1)
                out[own] = np.where(known[place] == hashes[own], place + self.offsets[shard], -1)
        return out

    def pair_shard(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Pairs are kept by first word; those of very frequent first words are spread by the second."""
        spread = np.where(np.isin(first, self.hot), second + self.vocabulary, first).astype(np.uint64)
        with np.errstate(over="ignore"):
            return ((spread * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) % np.uint64(self.shards)).astype(np.int64)

    def stats(self, ids: np.ndarray, name: str, dtype) -> np.ndarray:
        """A word statistic for ids, 0 for unknown words."""
        out = np.zeros(len(ids))
        for part, own in _by_part(np.where(ids < 0, -1, ids // RANGE)):
            if part >= 0:
                out[own] = self.array(f"{name}-{part}", dtype)[ids[own] - part * RANGE]
        return out

    def pair_counts(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        out = np.zeros(len(first), np.int64)
        seen = np.flatnonzero((first >= 0) & (second >= 0))
        for shard, own in _by_part(self.pair_shard(first[seen], second[seen])):
            keys = self.array(f"pairs-{shard}", np.uint64)
            if len(keys):
                own = seen[own]
                wanted = (first[own] << 32 | second[own]).astype(np.uint64)
                order = np.argsort(wanted)
                own, wanted = own[order], wanted[order]
                place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                hit = keys[place] == wanted
                out[own[hit]] = self.array(f"counts-{shard}", np.uint32)[place[hit]]
        return out

    def log10(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """log10 P(second | first) of word ids."""
        spread = self.stats(second, "predecessors", np.uint32)
        total = max(self.predecessors, 1)
        taken = self.word_discounts[np.clip(spread, 1, 3).astype(int) - 1] * (spread > 0)
        lower = (spread - taken) / total + self.freed / (self.vocabulary + 1)
        count, follows = self.pair_counts(first, second), self.stats(first, "follows", np.uint32)
        kept = count - self.pair_discounts[np.clip(count, 1, 3) - 1] * (count > 0)
        backoff = np.where(follows > 0, self.stats(first, "backoff", np.float32), 1.0)
        return np.log10(kept / np.maximum(follows, 1) + backoff * lower)


def _count_words(train: DataFrame, model: Model) -> None:
    """Sorted word hashes and counts of each shard; totals and frequent words into ``model``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens, _ in _chunks(batches):
            keys, counts = np.unique(tokens, return_counts=True)
            parts = list(_by_part(model.word_shard(keys)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([k for k, _ in parts], pa.int32()), pa.array([_planes(keys[own]) for _, own in parts]),
                 pa.array([_planes(counts[own].astype(np.uint32)) for _, own in parts])], ["shard", "keys", "counts"])

    frequent = 1 / (4 * model.shards)

    def merge(table: pa.Table) -> pa.Table:
        shard = table["shard"][0].as_py()
        keys, counts = _merged([_values(k.as_py(), np.uint64) for k in table["keys"]],
                               [_values(c.as_py(), np.uint32) for c in table["counts"]])
        save_array(model.folder, f"words-{shard}", keys)
        save_array(model.folder, f"word-counts-{shard}", counts.astype(np.uint64))
        # No more than 4 x shards words can hold this share of all tokens, or of their shard's.
        often = np.flatnonzero(counts >= frequent * counts.sum())
        return pa.table({"shard": [shard], "size": [len(keys)], "tokens": [int(counts.sum())],
                         "places": pa.array([often], pa.list_(pa.int64())),
                         "often": pa.array([counts[often]], pa.list_(pa.int64()))})

    found = (train.mapInArrow(count, "shard int, keys binary, counts binary").groupBy("shard")
             .applyInArrow(merge, "shard long, size long, tokens long, places array<long>, often array<long>").collect())
    sizes = np.zeros(model.shards, np.int64)
    for row in found:
        sizes[row.shard] = row.size
        model.train_tokens += row.tokens
    model.offsets = np.concatenate([[0], np.cumsum(sizes)])
    model.hot = np.array(sorted(model.offsets[r.shard] + p for r in found for p, c in zip(r.places, r.often)
                                if c >= frequent * model.train_tokens), np.int64)


def _count_pairs(train: DataFrame, model: Model) -> None:
    """Sorted pairs and counts of each shard, then what each word needs from all shards."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens, sizes in _chunks(batches):
            ids = model.ids(tokens)
            first = _previous(ids, sizes, ids[-1])
            keys, counts = np.unique((first << 32 | ids).astype(np.uint64), return_counts=True)
            shard = model.pair_shard((keys >> np.uint64(32)).astype(np.int64), (keys & np.uint64(0xFFFFFFFF)).astype(np.int64))
            parts = list(_by_part(shard))
            yield pa.RecordBatch.from_arrays(
                [pa.array([k for k, _ in parts], pa.int32()), pa.array([_planes(keys[own]) for _, own in parts]),
                 pa.array([_planes(counts[own].astype(np.uint32)) for _, own in parts])], ["shard", "keys", "counts"])

    def merge(table: pa.Table) -> pa.Table:
        """Save a shard; return its words' distinct predecessors and successors, by range of ids."""
        shard = table["shard"][0].as_py()
        keys, counts = _merged([_values(k.as_py(), np.uint64) for k in table["keys"]],
                               [_values(c.as_py(), np.uint32) for c in table["counts"]])
        save_array(model.folder, f"pairs-{shard}", keys)
        save_array(model.folder, f"counts-{shard}", np.minimum(counts, 2**32 - 1).astype(np.uint32))
        first, second = (keys >> np.uint64(32)).astype(np.uint32), keys.astype(np.uint32)
        out: dict[str, list] = {name: [] for name in ("part", "kind", "ids", "values", "low")}
        columns = [("predecessors", *np.unique(second, return_counts=True))]
        names, place = np.unique(first, return_inverse=True)
        columns.append(("follows", names, np.bincount(place, counts)))
        columns += [(f"kind{k}", names, np.bincount(place, (counts == k) if k < 3 else (counts >= 3))) for k in (1, 2, 3)]
        for kind, ids, values in columns:
            keep = values > 0
            ids, values = ids[keep], values[keep]
            for part, own in _by_part(ids // RANGE):
                for name, value in zip(out, (part, kind, _planes(ids[own]), _planes(values[own].astype(np.uint32)), None)):
                    out[name].append(value)
        out["low"][0] = _low_counts(counts)
        return pa.table(out, schema=pa.schema([("part", pa.int32()), ("kind", pa.string()), ("ids", pa.binary()),
                                               ("values", pa.binary()), ("low", pa.list_(pa.int64()))]))

    parts = stored(train.mapInArrow(count, "shard int, keys binary, counts binary").groupBy("shard")
                   .applyInArrow(merge, "part int, kind string, ids binary, values binary, low array<long>"), "word-links")
    low = np.array([r.low for r in parts.where("low is not null").select("low").collect()] or [[0] * 4]).sum(axis=0)
    model.pair_discounts = discounts(low)

    def gather(table: pa.Table) -> pa.Table:
        """Dense statistics of one range of word ids."""
        part, dense = table["part"][0].as_py(), {}
        for kind, ids, values in zip(table["kind"].to_pylist(), table["ids"], table["values"]):
            place = _values(ids.as_py(), np.uint32).astype(np.int64) - part * RANGE
            dense.setdefault(kind, np.zeros(RANGE, np.int64))[place] += _values(values.as_py(), np.uint32)
        empty = np.zeros(RANGE, np.int64)
        freed = sum(d * dense.get(f"kind{k}", empty) for k, d in zip((1, 2, 3), model.pair_discounts))
        follows, predecessors = dense.get("follows", empty), dense.get("predecessors", empty)
        save_array(model.folder, f"follows-{part}", follows.astype(np.uint32))
        save_array(model.folder, f"predecessors-{part}", predecessors.astype(np.uint32))
        save_array(model.folder, f"backoff-{part}", (freed / np.maximum(follows, 1)).astype(np.float32))
        kinds = [int((predecessors == k).sum()) for k in (1, 2)] + [int((predecessors >= 3).sum())]
        return pa.table({"total": [int(predecessors.sum())], "low": pa.array([_low_counts(predecessors)], pa.list_(pa.int64())),
                         "kinds": pa.array([kinds], pa.list_(pa.int64()))})

    found = (parts.drop("low").groupBy("part")
             .applyInArrow(gather, "total long, low array<long>, kinds array<long>").collect())
    model.predecessors = sum(r.total for r in found)
    model.word_discounts = discounts(np.sum([r.low for r in found] or [[0] * 4], axis=0))
    kinds = np.sum([r.kinds for r in found] or [[0] * 3], axis=0)
    model.freed = float(model.word_discounts @ kinds / model.predecessors) if model.predecessors else 1.0


def fit_language_model(train: DataFrame) -> Model:
    """Count all of ``train``'s texts; null texts count as empty, each text adds one end token."""
    chars = train.agg(F.sum(F.length("text"))).first()[0] or 0
    model = Model(fresh_path(train.sparkSession, "language-model"), int(chars // SHARD_CHARS) + 1)
    texts_only = train.select("text")
    _count_words(texts_only, model)
    _count_pairs(texts_only, model)
    return model


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, n_tokens, n_known, base_score, score) of every row, as log10 probabilities.

    ``score`` is the model's, ``base_score`` that of smoothed single-word counts.  Null and
    empty texts consist of their end only; repeated rows stay; other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for tokens, sizes in _chunks(iter([batch]), 1):
                ids = model.ids(tokens)
                end = model.ids(np.array([word_hashes().hash_word(END_WORD)], np.uint64))[0]
                counts = np.zeros(len(ids))
                for shard, own in _by_part(np.where(ids < 0, -1, np.searchsorted(model.offsets, ids, side="right") - 1)):
                    if shard >= 0:
                        counts[own] = model.array(f"word-counts-{shard}", np.uint64)[ids[own] - model.offsets[shard]]
                starts = np.cumsum(sizes) - sizes
                base = np.log10((counts + 0.5) / (model.train_tokens + 0.5 * (model.vocabulary + 1)))
                scores = model.log10(_previous(ids, sizes, end), ids)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(sizes)), pa.array(sizes), pa.array(np.add.reduceat((counts > 0).astype(np.int64), starts)),
                     pa.array(np.add.reduceat(base, starts)), pa.array(np.add.reduceat(scores, starts))],
                    ["doc_id", "n_tokens", "n_known", "base_score", "score"])
                at += len(sizes)

    zero = F.lit(0).cast("long")
    schema = docs.select("doc_id", zero.alias("n_tokens"), zero.alias("n_known"), F.lit(0.0).alias("base_score"),
                         F.lit(0.0).alias("score")).schema
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model of the four fifths that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    out = held_out(F.col("doc_id"), HELD_OUT_REMAINDER)
    model = fit_language_model(docs.where(~out))
    return score_texts(docs, model).select(
        "doc_id", out.alias("held_out"), "n_tokens", "n_known", F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score", "score")
