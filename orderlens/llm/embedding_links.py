"""Near-duplicate embeddings by spherical-cap filters.

A filter is a direction; a vector passes it when its inner product with the
direction exceeds a threshold, that is, when it lies in the cap around it.  Close
vectors share caps, distant ones rarely do.  Directions come from a random product
code: one codeword for each half of the (randomly rotated) dimensions, so the caps
that a vector lies in are listed from two short score lists instead of testing all
directions.  Vectors meet in the caps they share, where exact cosines decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.common import by_cell, local_roots, pair_cells, read_table, sorted_runs, stored
from orderlens.llm.components import connected_components

MIN_COSINE = 0.93
CODEWORDS = 256
"""Codewords for each half of the dimensions; there are so many squared filters."""
CODES = 6
CAPS_PER_VECTOR = 12
"""How many filters of each of the CODES independent codes a random vector passes on average.
More find more of the close pairs; of random pairs at a cosine of 0.93 about one in a
thousand shares no cap of any code."""
BLOCK = 1_000
SMALL_CELL = 32


class ProductCode:
    """Random directions built from one codeword for each half of ``size`` dimensions."""

    def __init__(self, size: int, codewords: int = CODEWORDS, caps: float = CAPS_PER_VECTOR, seed: int = 11):
        rng = np.random.default_rng([seed, size])
        self.rotation = np.linalg.qr(rng.standard_normal((size, size)))[0]
        self.halves = [h for h in np.array_split(np.arange(size), 2) if len(h)]
        self.codes = []
        for half in self.halves:
            code = rng.standard_normal((codewords, len(half)))
            code /= np.linalg.norm(code, axis=1, keepdims=True)
            self.codes.append(np.unique(code.round(12), axis=0))
        if len(self.codes) == 1:
            self.codes.append(np.zeros((1, 0)))
            self.halves.append(np.zeros(0, int))
        trial = rng.standard_normal((20, size))
        first, second = self._scores(trial / np.linalg.norm(trial, axis=1, keepdims=True))
        share = min(1.0, caps / (first.shape[1] * second.shape[1]))
        self.threshold = np.quantile(first[:, :, None] + second[:, None, :], 1 - share)

    def _scores(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        turned = unit @ self.rotation
        return tuple(turned[:, half] @ code.T for half, code in zip(self.halves, self.codes))

    def caps(self, unit: np.ndarray) -> list[np.ndarray]:
        """Numbers of all filters that each row of ``unit`` passes; at least its best one."""
        found = []
        for first, second in zip(*self._scores(unit)):
            order = np.argsort(-second)
            ranked = -second[order]
            least = min(self.threshold, first.max() - ranked[0])
            rows = np.flatnonzero(first - ranked[0] >= least)
            counts = np.searchsorted(ranked, first[rows] - least, side="right")
            partner = order[np.concatenate([np.arange(c) for c in counts])]
            found.append(np.sort(np.repeat(rows, counts) * len(second) + partner).astype(np.int32))
        return found


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _matrix(column: pa.ChunkedArray | pa.Array, rows: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(rows, -1)


def _add_caps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codes: dict[int, list[ProductCode]] = {}
    for batch in batches:
        sizes = batch["dims"].to_numpy()
        for size in np.unique(sizes).tolist():
            own = batch.filter(pa.array(sizes == size))
            if size not in codes:
                codes[size] = [ProductCode(size, seed=s) for s in range(CODES)]
            for at in range(0, own.num_rows, 1000):
                part = own.slice(at, 1000)
                unit = _unit(_matrix(part["embedding"], part.num_rows))
                listed = [code.caps(unit) for code in codes[size]]
                caps = [np.concatenate([c + k * CODEWORDS**2 for k, c in enumerate(own)]).astype(np.int32)
                        for own in zip(*listed)]
                yield pa.RecordBatch.from_arrays([part["rep"], pa.array(caps, pa.list_(pa.int32()))], ["rep", "caps"])


def _pairs_of_small(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of all pairs within each of many small groups."""
    left, right = [np.zeros(0, int)], [np.zeros(0, int)]
    for size in np.unique(sizes).tolist():
        i, j = np.triu_indices(size, 1)
        own = starts[sizes == size][:, None]
        left.append((own + i).ravel())
        right.append((own + j).ravel())
    return np.concatenate(left), np.concatenate(right)


def _met_before(i: np.ndarray, j: np.ndarray, cap: np.ndarray, caps: pa.ListArray) -> np.ndarray:
    """Whether rows i and j share a cap with a smaller number than the one they meet in."""
    ends = caps.offsets.to_numpy()
    ends, values = ends - ends[0], caps.flatten().to_numpy().astype(np.int64)
    keys = np.repeat(np.arange(len(caps)), np.diff(ends)) << 32 | values
    counts = np.searchsorted(keys, i << 32 | cap) - ends[i]
    of = np.repeat(np.arange(len(i)), counts)
    own = values[np.repeat(ends[i] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())]
    wanted = j[of] << 32 | own
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.bincount(of, keys[place] == wanted, len(i)) > 0


def _links_in_block(unit: np.ndarray, copies: np.ndarray, left: np.ndarray, right: np.ndarray, cap: int,
                    caps: pa.ListArray, min_cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Large cell: linked rows, the smallest row each is connected to here, and new links of each."""
    n = len(unit)
    close = unit[left] @ unit[right].T >= min_cosine
    close &= left[:, None] != right[None]
    i, j = np.nonzero(close)
    linked = np.zeros(n, bool)
    linked[left[i]] = linked[right[j]] = True
    owner = np.repeat(np.arange(n), np.diff(caps.offsets.to_numpy()))
    earlier = caps.flatten().to_numpy()
    keep = (earlier < cap) & linked[owner]
    names, place = np.unique(earlier[keep], return_inverse=True)
    passes = np.zeros((n, len(names)), np.float32)
    passes[owner[keep], place] = 1
    first = close & (passes[left] @ passes[right].T == 0)
    links = np.zeros(n, np.int64)
    links[left] += first @ copies[right]
    if left[0] != right[0]:
        links[right] += copies[left] @ first
    out = np.flatnonzero(linked)
    return out, local_roots(n, left[i], right[j])[out], links[out]


def _links_in_cells(min_cosine: float):
    """(a, b, links): connected vectors of each cell, and how many vectors ``a`` is newly linked
    to.  Two vectors count as linked in the first cap that they share, so once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in sorted_runs(batches, ["label", "dims", "cap", "lo", "hi"]):
            rep, copies, cap, mine, lo, hi, dims = (
                table[c].to_numpy() for c in ("rep", "copies", "cap", "mine", "lo", "hi", "dims"))
            caps = table["caps"].combine_chunks()
            starts, sizes = bounds[:-1], np.diff(bounds)
            small = (sizes <= SMALL_CELL) & (lo[starts] == hi[starts])
            found = []
            for size in np.unique(dims).tolist():
                rows = np.flatnonzero(dims == size)
                unit = np.zeros((len(dims), size))
                unit[rows] = _unit(_matrix(table["embedding"].take(pa.array(rows)), len(rows)))
                own = dims[starts] == size
                i, j = _pairs_of_small(starts[small & own], sizes[small & own])
                close = np.concatenate([np.einsum("ij,ij->i", unit[i[k:k + 50_000]], unit[j[k:k + 50_000]]) >= min_cosine
                                        for k in range(0, len(i), 50_000)] or [np.zeros(0, bool)])
                i, j = i[close], j[close]
                for k in range(0, len(i), 50_000):
                    a, b = i[k:k + 50_000], j[k:k + 50_000]
                    new = ~_met_before(a, b, cap[a].astype(np.int64), caps)
                    found += [(a[new], b[new], copies[b[new]]), (b[new], a[new], copies[a[new]])]
                for start, n in zip(starts[~small & own].tolist(), sizes[~small & own].tolist()):
                    part = slice(start, start + n)
                    a, b, links = _links_in_block(
                        unit[part], copies[part], np.flatnonzero(mine[part] == lo[start]),
                        np.flatnonzero(mine[part] == hi[start]), cap[start], caps.slice(start, n), min_cosine)
                    found.append((start + a, start + b, links))
            a, b, links = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int),) * 3
            yield pa.RecordBatch.from_arrays([pa.array(rep[a]), pa.array(rep[b]), pa.array(links)], ["a", "b", "links"])

    return run


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, label, embedding).

    Vectors with equal, non-null labels link at a cosine of ``min_cosine`` or more.
    ``n_links`` counts the rows that a vector links to, ``component_id`` is the smallest id
    reachable, and ``kept`` marks the vector that represents its component.  A row whose id,
    label or embedding is null, or whose embedding is empty, zero or not finite throughout,
    links with nothing.  Vectors of different lengths never link.  Extra columns are ignored.
    """
    value = F.col("embedding")
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size(value) > 0)
              & F.forall(value, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
              & F.exists(value, lambda x: x != 0))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding",
                          F.coalesce(usable, F.lit(False)).alias("usable"))
    # Equal vectors are compared once.
    distinct = stored(rows.where("usable").groupBy("label", "embedding")
                      .agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"))
                      .select(F.xxhash64("label").alias("label"), "embedding", "rep", "copies",
                              F.size("embedding").alias("dims"), F.col("label").alias("own_label")), "vectors")
    caps = stored(distinct.select("rep", "dims", "embedding").mapInArrow(_add_caps, "rep long, caps array<int>"), "caps")
    keys = ["label", "dims", "cap"]
    members = distinct.select("rep", "label", "dims").join(caps, "rep").select(
        "rep", "label", "dims", F.explode("caps").alias("cap"))
    cells = (pair_cells(members, keys, "rep", BLOCK)
             .join(distinct.select("rep", "copies", "embedding").join(caps, "rep"), "rep"))
    found = stored(by_cell(cells, keys).select(*keys, "lo", "hi", "mine", "rep", "copies", "embedding", "caps")
                   .mapInArrow(_links_in_cells(min_cosine), "a long, b long, links long"), "cap-links")
    links = found.groupBy(F.col("a").alias("linked")).agg(F.sum("links").alias("links"))
    known = (distinct.join(connected_components(found), F.col("rep") == F.col("node"), "left")
             .join(links, F.col("rep") == F.col("linked"), "left")
             .select(F.col("own_label").alias("label"), "embedding",
                     (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                     F.coalesce("root", "rep").alias("component_id")))
    placed = (rows.where("usable").join(known, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
              .union(rows.where("not usable").select("vec_id", F.lit(0).cast("long"), "vec_id")))
    return placed.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links and component of every embedding."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
