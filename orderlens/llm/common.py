"""Helpers shared by the corpus operators: tables on the shared folder, words, Arrow streams."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.session import fresh_path

WORD = r"[^\x20\x09-\x0D]+"
"""A word: a run of anything but ASCII white space."""

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the session's shared folder and read it back.

    Later steps scan the stored columns instead of recomputing them, and a lost
    executor costs only its running tasks.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def held_out(doc_id: Column, remainder: int) -> Column:
    """True for rows whose id's checksum leaves ``remainder`` modulo 5; null ids are not held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == remainder, F.lit(False))


def lower_ascii(text: Column) -> Column:
    return F.translate(text, UPPER, LOWER)


def texts(column: pa.Array) -> Iterator[bytes]:
    """UTF-8 bytes of a string column, null as empty, one value at a time."""
    for value in column.cast(pa.binary()):
        yield value.as_py() or b""


def words(text: bytes) -> list[bytes]:
    """Words with A-Z lower-cased; other letters stay as they are."""
    return text.lower().split()


class HashedWords(dict):
    """Word to 64-bit hash, remembered for the words seen most recently."""

    def __init__(self, hash_word: Callable[[bytes], int], limit: int = 400_000):
        super().__init__()
        self.hash_word, self.limit = hash_word, limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = self.hash_word(word)
        return value

    def array(self, found: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, found), np.uint64, len(found))


def word_hashes() -> HashedWords:
    import xxhash

    return HashedWords(xxhash.xxh64_intdigest)


def mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One 64-bit hash of two, order kept."""
    with np.errstate(over="ignore"):
        h = left * np.uint64(0x9E3779B97F4A7C15) + right
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


_SPACE = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def hashed_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words (A-Z lower-cased) of all texts, and the number of words of each.

    Eight bytes of every word are mixed at a time, straight from the column's buffer.
    """
    import xxhash

    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    size = int(bounds[-1] - bounds[0])
    text = (data.slice(int(bounds[0]), size).to_pybytes().lower() if size else b"") + bytes(8)
    bounds = bounds - bounds[0]
    inside = np.zeros(size + 1, bool)
    inside[:-1] = ~_SPACE[np.frombuffer(text, np.uint8, size)]
    starts, ends = inside[:-1].copy(), inside[:-1] & ~inside[1:]
    starts[1:] &= ~inside[:-2]
    edges = bounds[(bounds > 0) & (bounds < size)]
    starts[edges], ends[edges - 1] = inside[edges], inside[edges - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    eight = np.ndarray(size + 1, "<u8", text, strides=(1,))
    left = ends - starts
    hashes = mix(eight[starts] & _FIRST_BYTES[np.minimum(left, 8)], left.astype(np.uint64))
    longer = np.flatnonzero(left > 8)
    for done in range(8, 64, 8):
        rest = left[longer] - done
        hashes[longer] = mix(hashes[longer], eight[starts[longer] + done] & _FIRST_BYTES[np.minimum(rest, 8)])
        longer = longer[rest > 8]
    for k in longer.tolist():
        hashes[k] = xxhash.xxh64_intdigest(text[starts[k]:ends[k]])
    return hashes, np.diff(np.searchsorted(starts, bounds))


def sorted_runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Whole groups of rows that arrive sorted by integer ``keys``, and where each group starts and ends.

    Only the group that is still open is held, so memory follows the largest group.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        if held and all(batch[k][-1] == held[0][k][0] for k in keys):
            held.append(batch)
            continue
        table = pa.Table.from_batches([*held, batch]).combine_chunks()
        change = np.zeros(table.num_rows - 1, bool)
        for key in keys:
            values = table[key].to_numpy()
            change |= values[1:] != values[:-1]
        bounds = np.concatenate([[0], np.flatnonzero(change) + 1])
        if len(bounds) > 1:
            yield table.slice(0, bounds[-1]), bounds
        held = table.slice(bounds[-1]).to_batches()
    if held:
        table = pa.Table.from_batches(held).combine_chunks()
        yield table, np.array([0, table.num_rows])


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Like :func:`sorted_runs`, one group at a time."""
    for table, bounds in sorted_runs(batches, keys):
        for a, b in zip(bounds[:-1], bounds[1:]):
            yield table.slice(a, b - a)


def pair_cells(rows: DataFrame, keys: list[str], member: str, block: int) -> DataFrame:
    """Lay out the rows of each key so that any two of them meet in a bounded cell.

    A key's rows are dealt to blocks of about ``block`` rows; cell (lo, hi) gets two
    blocks, so no task ever holds a whole hot key.  Rows alone in their key are left out.
    Adds ``lo``, ``hi`` and ``mine`` (the row's own block).
    """
    sizes = rows.groupBy(*keys).agg(F.count("*").alias("_n")).where("_n > 1")
    blocks = F.ceil(F.col("_n") / F.lit(block)).cast("int")
    return (rows.join(sizes, keys)
            .withColumn("_blocks", blocks)
            .withColumn("mine", F.pmod(F.xxhash64(member, F.lit(7)), F.col("_blocks")).cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
            .withColumn("lo", F.least("mine", "_other"))
            .withColumn("hi", F.greatest("mine", "_other"))
            .drop("_n", "_blocks", "_other"))


def by_cell(cells: DataFrame, keys: list[str]) -> DataFrame:
    """Bring each cell's rows together, in order, for :func:`sorted_groups`."""
    return cells.repartition(*keys, "lo", "hi").sortWithinPartitions(*keys, "lo", "hi")


def local_roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest index reachable from each of ``n`` nodes over the given links."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, usable: Column | None = None) -> DataFrame:
    """Up to ``rows`` labelled documents, picked by a hash of their id; adds ``_label`` (0 or 1)."""
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
    known = known if usable is None else known.where(usable)
    picked = (known.groupBy("doc_id").agg(F.max(label).cast("int").alias("_label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return docs.drop("_label").join(F.broadcast(picked), "doc_id")


def informative_terms(terms: np.ndarray, owner: np.ndarray, label: np.ndarray, most: int, least: float) -> np.ndarray:
    """Terms whose presence says most about a 0/1 label (likelihood ratio of at least ``least``).

    ``terms`` and ``owner`` list each document's distinct terms; ``label`` is by document.
    """
    names, place = np.unique(terms, return_inverse=True)
    n, positive = len(label), label.sum()
    with_term = np.bincount(place, minlength=len(names)).astype(float)
    both = np.bincount(place, label[owner], len(names))

    def part(seen: np.ndarray, expected: np.ndarray) -> np.ndarray:
        return seen * np.log(np.maximum(seen, 1e-12) / np.maximum(expected, 1e-12))

    ratio = 2 * (part(both, with_term * positive / n) + part(with_term - both, with_term * (n - positive) / n)
                 + part(positive - both, (n - with_term) * positive / n)
                 + part(n - positive - with_term + both, (n - with_term) * (n - positive) / n))
    best = np.argsort(-ratio, kind="stable")[:most]
    return np.sort(names[best[ratio[best] >= least]])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))
