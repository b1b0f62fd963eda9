"""SimHash near-duplicates, found with vantage-point trees over the fingerprints.

Two fingerprints that differ in at most 4 of 64 bits differ in at most one bit in
some 16-bit quarter.  For each quarter a vantage-point tree splits the space of
its values: every node has a vantage value and a radius, values within the radius
go inside and the others outside, and by the triangle inequality only values at
exactly the radius can have a neighbour across, so those go to both sides.  The
leaves are the shards in which fingerprints are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.common import by_cell, local_roots, pair_cells, read_table, sorted_groups, stored, texts, words
from orderlens.llm.components import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42

QUARTERS = 4
QUARTER_BITS = 16
LEAF_SIZE = 2_000
"""Fingerprints that a shard may hold before its node is split further, where it can be."""

HASHES_AT_ONCE = 65_536


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Bit i is set if it is set in over half of the shingles' XXH64 values; no words: zero."""
    import xxhash

    found = words(text)
    if not found:
        return 0
    joined = b" ".join(found)
    lengths = np.fromiter(map(len, found), np.int64, len(found))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    last = min(shingle_words, len(found)) - 1
    starts, ends = starts[: len(found) - last].tolist(), ends[last:].tolist()
    hashed = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), HASHES_AT_ONCE):
        part = slice(at, at + HASHES_AT_ONCE)
        values = np.array([hashed(joined[a:b], SEED) for a, b in zip(starts[part], ends[part])], "<u8")
        bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fp) of every row; ``fp`` holds the 64 bits as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.array([fingerprint(t, shingle_words) for t in texts(batch.column(1))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps.view(np.int64))], ["doc_id", "fp"])

    return docs.select("doc_id", "text").mapInArrow(run, docs.select("doc_id", F.lit(0).cast("long").alias("fp")).schema)


def grow_tree(values: np.ndarray, weights: np.ndarray, reach: int, leaf_size: int, seed: int = 0) -> list[tuple]:
    """Vantage-point tree over distinct ``values``: nodes (vantage, radius, inside, outside).

    Children are node numbers; a leaf is (None, leaf number, 0, 0).  The radius is the one
    that leaves the larger child smallest, values that go to both sides counted twice.
    """
    rng = np.random.default_rng(seed)
    nodes: list[tuple] = [()]
    todo, leaves = [(0, np.arange(len(values)))], 0
    while todo:
        at, own = todo.pop()
        total = weights[own].sum()
        best = None
        if total > leaf_size and len(own) > 1:
            for vantage in rng.choice(values[own], min(4, len(own)), replace=False):
                mass = np.bincount(np.bitwise_count(values[own] ^ vantage), weights[own], QUARTER_BITS + 1)
                below = np.cumsum(mass)
                for radius in range(QUARTER_BITS):
                    first_outside = max(0, radius - reach + 1)
                    outside = total - (below[first_outside - 1] if first_outside else 0)
                    larger = max(below[radius], outside)
                    if larger < 0.9 * total and (best is None or below[radius] ** 2 + outside ** 2 < best[0]):
                        best = (below[radius] ** 2 + outside ** 2, int(vantage), radius)
        if best is None:
            nodes[at] = (None, leaves, 0, 0)
            leaves += 1
            continue
        _, vantage, radius = best
        distance = np.bitwise_count(values[own] ^ values.dtype.type(vantage))
        nodes[at] = (vantage, radius, len(nodes), len(nodes) + 1)
        todo += [(len(nodes), own[distance <= radius]), (len(nodes) + 1, own[distance > radius - reach])]
        nodes += [(), ()]
    return nodes


def route(nodes: list[tuple], values: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and leaves: every leaf that can hold a value within ``reach`` of another's value."""
    rows, leaves, todo = [], [], [(0, np.arange(len(values)))]
    while todo:
        at, own = todo.pop()
        vantage, radius, inside, outside = nodes[at]
        if not len(own):
            continue
        if vantage is None:
            rows.append(own)
            leaves.append(np.full(len(own), radius, np.int32))
            continue
        distance = np.bitwise_count(values[own] ^ values.dtype.type(vantage))
        todo += [(inside, own[distance <= radius]), (outside, own[distance > radius - reach])]
    return np.concatenate(rows or [np.zeros(0, int)]), np.concatenate(leaves or [np.zeros(0, np.int32)])


def _quarter(fps: np.ndarray, quarter: int) -> np.ndarray:
    return ((fps.view(np.uint64) >> np.uint64(QUARTER_BITS * quarter)) & np.uint64(0xFFFF)).astype(np.uint16)


def _links_in_cells(max_bits: int):
    """Each row's smallest partner by place, for all pairs of a cell within ``max_bits``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in sorted_groups(batches, ["shard", "lo", "hi"]):
            fps, mine = cell["fp"].to_numpy(), cell["mine"].to_numpy()
            lo, hi = cell["lo"][0].as_py(), cell["hi"][0].as_py()
            left, right = np.flatnonzero(mine == lo), np.flatnonzero(mine == hi)
            bits = fps.view(np.uint64)
            a, b = [], []
            for at in range(0, len(left), 256):
                close = np.bitwise_count(bits[left[at:at + 256], None] ^ bits[None, right]) <= max_bits
                i, j = np.nonzero(close)
                keep = left[at + i] != right[j]
                a.append(left[at + i[keep]])
                b.append(right[j[keep]])
            a, b = np.concatenate(a or [left]), np.concatenate(b or [left])
            if len(a):
                root = local_roots(len(fps), a, b)
                linked = np.flatnonzero(root != np.arange(len(fps)))
                yield pa.RecordBatch.from_arrays([pa.array(fps[linked]), pa.array(fps[root[linked]])], ["a", "b"])

    return run


def near_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b): enough pairs within ``max_bits`` to connect all fingerprints that such pairs connect.

    ``distinct`` has one row per fingerprint ``fp``.  Exact: no pair is missed.
    """
    reach = max_bits // QUARTERS
    spark = distinct.sparkSession
    quarters = [F.shiftrightunsigned("fp", QUARTER_BITS * q).bitwiseAND(0xFFFF) for q in range(QUARTERS)]
    # At most 4 x 65,536 counts, whatever the input.
    counts = (distinct.select(F.posexplode(F.array(*quarters)).alias("quarter", "value"))
              .groupBy("quarter", "value").count().toPandas())
    trees = []
    for q in range(QUARTERS):
        own = counts[counts["quarter"] == q].sort_values("value")
        trees.append(grow_tree(own["value"].to_numpy().astype(np.uint16), own["count"].to_numpy(), reach, LEAF_SIZE, q))

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = batch.column(0).to_numpy()
            for q, tree in enumerate(trees):
                rows, leaves = route(tree, _quarter(fps, q), reach)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(fps[rows]), pa.array(leaves.astype(np.int32) * QUARTERS + q, pa.int32())], ["fp", "shard"])

    placed = distinct.select("fp").mapInArrow(shards, "fp long, shard int")
    cells = by_cell(pair_cells(placed, ["shard"], "fp", LEAF_SIZE), ["shard"])
    return cells.select("shard", "lo", "hi", "mine", "fp").mapInArrow(_links_in_cells(max_bits), "a long, b long")


def simhash_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fp, root, component_id) of every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked, and linked
    ones share ``root`` (a fingerprint) and ``component_id``, the smallest id among them
    (null where none has an id).  Null and empty texts have fingerprint zero and are linked
    like any other.  Repeated rows stay.  An empty table gives an empty one.
    """
    marked = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(marked.groupBy("fp").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = connected_components(near_fingerprints(distinct, max_bits))
    placed = distinct.join(roots, F.col("fp") == F.col("node"), "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root"))
    lowest = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    members = placed.select("fp", "root").join(lowest, "root")
    return marked.join(members, "fp").select("doc_id", "fp", "root", "component_id")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
