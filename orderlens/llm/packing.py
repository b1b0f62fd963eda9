"""Tokenizing documents and packing them into fixed-length training rows.

Documents become token ids closed by an end token.  Those longer than a row are cut
into row-length pieces; all pieces are packed by best-fit decreasing: the longest
first, each into the fullest row that still has room, which a segment tree over the
rows' free capacities finds.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from orderlens.llm.common import HashedWords, read_table, texts

ROW_LENGTH = 2048
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
END_TOKEN = 50256
"""Closes every document and fills the rest of a row; free in the vocabulary above."""
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PACK_TOKENS = 4_000_000
"""Tokens that a task gathers and packs at a time; bounds its memory."""


class Tokenizer:
    """Byte-level BPE that remembers the tokens of frequent words.

    A single space before a word always starts a new piece of the split pattern, so
    encoding word by word gives the same ids as encoding the whole text.  Texts with
    several spaces in a row are encoded whole.
    """

    def __init__(self, ranks: bytes):
        import tiktoken

        pairs = (line.split() for line in ranks.splitlines() if line)
        self.encoding = tiktoken.Encoding("documents", pat_str=SPLIT_PATTERN, special_tokens={},
                                          mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs})
        encode = self.encoding.encode_ordinary
        self.cached = HashedWords(lambda word: encode(" " + word), 300_000)

    def encode(self, text: str) -> np.ndarray:
        first, *rest = text.split(" ")
        if "" in rest:
            return np.array(self.encoding.encode_ordinary(text), np.int32)
        ids = chain(self.encoding.encode_ordinary(first), chain.from_iterable(map(self.cached.__getitem__, rest)))
        return np.fromiter(ids, np.int32)


class Capacities:
    """Open rows by free capacity, with a segment tree that finds the least one of at least n."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _add(self, free: int, change: int) -> None:
        node = free + self.leaves
        while node:
            self.count[node] += change
            node >>= 1

    def put(self, free: int, row: int) -> None:
        self.rows[free].append(row)
        self._add(free, 1)

    def take(self, least: int) -> tuple[int, int] | None:
        """Remove and return (free, row) of a row with the least free capacity >= ``least``."""
        node = least + self.leaves
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        free = node - self.leaves
        self._add(free, -1)
        return free, self.rows[free].pop()


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Pieces (by index) of each row; every length is between 1 and ``capacity``."""
    open_rows, rows = Capacities(capacity), []
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        found = open_rows.take(length)
        if found is None:
            found = capacity, len(rows)
            rows.append([])
        free, row = found
        rows[row].append(piece)
        if free > length:
            open_rows.put(free - length, row)
    return rows


def _packed(ids: list, tokens: list[np.ndarray], row_length: int) -> pa.RecordBatch:
    document, offset, lengths = [], [], []
    for d, own in enumerate(tokens):
        for at in range(0, len(own), row_length):
            document.append(d)
            offset.append(at)
            lengths.append(min(row_length, len(own) - at))
    columns: list[list] = [[], [], [], [], []]
    for pieces in best_fit_decreasing(np.array(lengths), row_length):
        matrix_row = np.full(row_length, END_TOKEN, "<u2")
        position = np.zeros(row_length, "<u2")
        ends = np.cumsum([lengths[p] for p in pieces])
        for p, end in zip(pieces, ends.tolist()):
            at, n = offset[p], lengths[p]
            matrix_row[end - n:end] = tokens[document[p]][at:at + n]
            position[end - n:end] = np.arange(n)
        for column, value in zip(columns, (matrix_row.tobytes(), position.tobytes(), [0, *ends.tolist()],
                                           [ids[document[p]] for p in pieces], [offset[p] for p in pieces])):
            column.append(value)
    kinds = (pa.binary(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int64()))
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], PACKED_COLUMNS)


PACKED_COLUMNS = ["input_ids", "position_ids", "cu_seqlens", "doc_ids", "doc_offsets"]
PACKED_SCHEMA = ("input_ids binary, position_ids binary, cu_seqlens array<int>, "
                 "doc_ids array<long>, doc_offsets array<long>")


def pack_documents(docs: DataFrame, vocabulary: str | None = None, row_length: int = ROW_LENGTH) -> DataFrame:
    """One training row of ``row_length`` tokens for each row returned.

    ``input_ids`` and ``position_ids`` are little-endian 16-bit values, so stacked rows are a
    matrix.  ``cu_seqlens`` holds the cumulative segment lengths from 0; positions restart
    at 0 with each segment.  ``doc_ids`` and ``doc_offsets`` say which document, and which
    token of it, a segment starts at, so that every text can be restored.
    Null and empty texts give a segment with only the end token; repeated rows each have
    their own segments.  ``row_length`` is at most 65,535.  ``vocabulary`` is the path of a
    rank file, by default
    :data:`VOCABULARY` in the folder that TOKENIZER_DIR names.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        ranks = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(ranks)
        ids, tokens, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), texts(batch.column(1))):
                ids.append(doc_id)
                tokens.append(np.append(tokenizer.encode(text.decode()), END_TOKEN).astype(np.uint16))
                held += len(tokens[-1])
                if held >= PACK_TOKENS:
                    yield _packed(ids, tokens, row_length)
                    ids, tokens, held = [], [], 0
        if ids:
            yield _packed(ids, tokens, row_length)

    return docs.select("doc_id", "text").mapInArrow(run, PACKED_SCHEMA)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as packed token rows."""
    return pack_documents(read_table(spark, data_dir, "documents"))
