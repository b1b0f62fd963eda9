"""Passages that repeat across documents, found by collinear chaining.

Every window of four words is a seed: when one word in five is replaced, a passage of 50
words still has seven of them.  Seeds, and keys that join several of them, are matched
with the first document that has them, which keeps the matches of a passage that
thousands of documents share proportional to their number.  Common phrases have many
owners; a key for each two seeds near each other, and one for each whole window of 50
words, find the document that holds them together.  The matches of two documents are
chained in order, gaps costing score, with a Fenwick tree that holds the best chain by
place; chains are then aligned word by word and give the passages.

The keys that recur lie as sorted arrays on the shared folder, where tasks look them up.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.arrays import map_array, save_array
from orderlens.llm.common import hashed_words, mix, read_table, sorted_groups, stored
from orderlens.llm.language_model import _by_part, _planes, _values
from orderlens.session import fresh_path

SEED_WORDS = 4
MIN_WORDS = 50
MIN_SIMILARITY = 0.8
LEAST_CHAIN = 10
"""Words that a chain spans at least: seven neighbouring seeds."""
NEAR, FAR = 12, 28
"""How far after a seed the one lies that is joined with it."""
GAP_COST = 0.25
"""Matched words that a chain gives up for each word it skips in either document."""
MERGE_GAP = 32
MARGIN = 56
"""Words around a chain into which its alignment may grow."""
LONGEST_TABLE = 40_000
"""Cells of the table in which the words between two seeds are compared; more would take long."""
SHARD_CHARS = 16_000_000
"""Text per shard of the keys; bounds what one task merges."""
CHUNK = 1_000_000
"""Words that a task gathers before it sorts their keys."""
PIECE_BYTES = 4_000_000
"""Text that a task hashes at a time."""
GRID = 32
"""Windows around chains start and end at multiples of this, so that many chains share one."""
NONE = np.uint64(2**64 - 1)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of bounded text; a longer text comes alone."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + PIECE_BYTES, side="right")))
            yield batch.slice(start, end - start)
            start = end


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, word hashes and numbers of words of whole texts."""
    held, total = [], 0
    for batch in _pieces(batches):
        held.append((batch["doc_id"].to_numpy(zero_copy_only=False), *hashed_words(batch["text"])))
        total += len(held[-1][1])
        if total >= CHUNK:
            yield tuple(np.concatenate(c) for c in zip(*held))
            held, total = [], 0
    if total:
        yield tuple(np.concatenate(c) for c in zip(*held))


def _packed(values: np.ndarray, ascending: bool = False) -> bytes:
    planes = _planes(np.diff(values, prepend=values.dtype.type(0)) if ascending else values)
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpacked(packed: bytes, dtype, ascending: bool = False) -> np.ndarray:
    values = _values(pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True), dtype)
    return np.cumsum(values, dtype=dtype) if ascending else values


def _ahead(values: np.ndarray, n: int) -> np.ndarray:
    """The value ``n`` places further on, 0 beyond the end."""
    return np.concatenate([values[n:], np.zeros(min(n, len(values)), values.dtype)])


def _seeds(tokens: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word: its place in its text, the words from there to the end, and the hash of the seed."""
    place = np.arange(len(tokens)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    hashes = tokens
    for k in range(1, SEED_WORDS):
        hashes = mix(hashes, _ahead(tokens, k))
    return place, np.repeat(sizes, sizes) - place, hashes


class Keys:
    """Sorted arrays of the seeds that recur, and of the keys with their first documents."""

    def __init__(self, folder: str, shards: int):
        self.folder, self.shards = folder, shards
        self.maps: dict[str, np.ndarray] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"maps": {}}

    def array(self, name: str, dtype) -> np.ndarray:
        if name not in self.maps:
            self.maps[name] = map_array(self.folder, name, dtype)
        return self.maps[name]

    def by_shard(self, keys: np.ndarray, dtype) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each shard, the places of its keys and the bits that it keeps of them, sorted."""
        shift = np.uint64(32 if dtype == np.uint32 else 16)
        order = np.argsort(keys)
        shard = ((keys[order] & np.uint64(0xFFFF)) * np.uint64(self.shards) >> np.uint64(16)).astype(np.int64)
        for k, own in _by_part(shard):
            yield k, order[own], (keys[order[own]] >> shift).astype(dtype)

    def find(self, name: str, keys: np.ndarray, dtype) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each shard, the places of keys that it holds, and where it holds them."""
        for shard, own, wanted in self.by_shard(keys, dtype):
            known = self.array(f"{name}-{shard}", dtype)
            if len(known):
                at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
                hit = known[at] == wanted
                yield shard, own[hit], at[hit]

    def of(self, tokens: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Keys of texts: the word each starts at, its place in the text, its hash, and how far its last seed lies."""
        place, left, hashes = _seeds(tokens, sizes)
        inside, recurs = np.flatnonzero(left >= SEED_WORDS), np.zeros(len(tokens), bool)
        for _, own, _ in self.find("recurring", hashes[inside], np.uint32):
            recurs[inside[own]] = True
        seeds = np.flatnonzero(recurs)
        found = [(seeds, hashes[seeds], np.zeros(len(seeds), np.int64))]
        text = np.repeat(np.arange(len(sizes)), sizes)
        found += [_once(text, place, *joined) for joined in (_joined(seeds, hashes, recurs, left), _whole(hashes, recurs, left))]
        at, keys, reach = (np.concatenate(c) for c in zip(*found))
        return at, place[at], keys, reach


def _once(text: np.ndarray, place: np.ndarray, at: np.ndarray, keys: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, ...]:
    """Of equal keys in one stretch of a text only the first and last: in "la la la" they cover those between."""
    stretch = mix(keys, (text[at] << 32 | place[at] // MIN_WORDS).astype(np.uint64))
    order = np.argsort(stretch, kind="stable")
    change = np.flatnonzero(np.diff(stretch[order]) != 0)
    keep = np.unique(order[np.concatenate([[0], change, change + 1, [len(order) - 1]])]) if len(order) else order
    return at[keep], keys[keep], reach[keep]


def _joined(seeds: np.ndarray, hashes: np.ndarray, recurs: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each seed with the one of least hash among those that follow at some distance; edits between them do not matter."""
    after = np.concatenate([np.where(recurs, hashes, NONE), np.full(FAR, NONE)])
    least, reach = np.full(len(seeds), NONE), np.zeros(len(seeds), np.int64)
    for distance in range(NEAR, FAR):
        other = after[seeds + distance]
        better = (other < least) & (left[seeds] >= distance + SEED_WORDS)
        least[better], reach[better] = other[better], distance
    some = reach > 0
    return seeds[some], mix(hashes[seeds[some]], least[some]), reach[some]


def _whole(hashes: np.ndarray, recurs: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, ...]:
    """Every window of MIN_WORDS words whose seeds all recur."""
    reach = MIN_WORDS - SEED_WORDS
    before = np.concatenate([[0], np.cumsum(recurs)])
    start = np.flatnonzero(left >= MIN_WORDS)
    start = start[before[start + reach + 1] - before[start] == reach + 1]
    width = SEED_WORDS
    while width < MIN_WORDS:
        step = min(width, MIN_WORDS - width)
        hashes, width = mix(hashes, _ahead(hashes, step)), width + step
    return start, hashes[start], np.full(len(start), reach)


def _save_recurring(docs: DataFrame, keys: Keys) -> None:
    """Save the seeds that occur more than once, by 32 bits in each shard; a few others that agree in these do no harm."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tokens, sizes in _chunks(batches):
            _, left, hashes = _seeds(tokens, sizes)
            found, counts = np.unique(hashes[left >= SEED_WORDS], return_counts=True)
            parts = list(keys.by_shard(np.repeat(found, np.minimum(counts, 2)), np.uint32))
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _, _ in parts], pa.int32()),
                                              pa.array([_packed(kept, True) for _, _, kept in parts], pa.binary())], ["shard", "keys"])

    def merge(table: pa.Table) -> pa.Table:
        found = np.sort(np.concatenate([_unpacked(k.as_py(), np.uint32, True) for k in table["keys"]]))
        again = np.unique(found[1:][found[1:] == found[:-1]])
        save_array(keys.folder, f"recurring-{table['shard'][0].as_py()}", again)
        return pa.table({"size": [len(again)]})

    docs.mapInArrow(gather, "shard int, keys binary").groupBy("shard").applyInArrow(merge, "size long").collect()


OWNER = {"keys": np.uint64, "docs": np.int64, "more": np.int64, "places": np.int32, "reach": np.uint8}
"""What is kept of a key: its first document, how far the last one's id lies from it, and the place in the first."""


def _save_owners(docs: DataFrame, keys: Keys) -> None:
    """Save the first document, and the place in it, of every key that several documents have."""

    def first(found: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        order = np.lexsort((found["places"], found["docs"], found["keys"]))
        found = {name: values[order] for name, values in found.items()}
        starts = np.flatnonzero(np.concatenate([[True], found["keys"][1:] != found["keys"][:-1]])[:len(order)])
        last = found["docs"] + found["more"]
        last = np.maximum.reduceat(last, starts) if len(starts) else last
        found = {name: values[starts] for name, values in found.items()}
        return found | {"more": last - found["docs"]}

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, tokens, sizes in _chunks(batches):
            at, place, hashes, reach = keys.of(tokens, sizes)
            doc = np.repeat(ids, sizes)[at]
            out: dict[str, list] = {name: [] for name in ("shard", *OWNER)}
            for shard, own, kept in keys.by_shard(hashes, np.uint64):
                found = first({"keys": kept, "docs": doc[own], "more": np.zeros(len(own), np.int64), "places": place[own], "reach": reach[own]})
                out["shard"].append(shard)
                for name, dtype in OWNER.items():
                    out[name].append(_packed(found[name].astype(dtype), name == "keys"))
            yield pa.RecordBatch.from_arrays([pa.array(out["shard"], pa.int32()), *(pa.array(out[n], pa.binary()) for n in OWNER)],
                                             list(out))

    def merge(table: pa.Table) -> pa.Table:
        found = first({n: np.concatenate([_unpacked(v.as_py(), t, n == "keys") for v in table[n]]) for n, t in OWNER.items()})
        shared = found.pop("more") > 0
        for name, values in found.items():
            save_array(keys.folder, f"{name}-{table['shard'][0].as_py()}", values[shared])
        return pa.table({"size": [int(shared.sum())]})

    schema = "shard int, " + ", ".join(f"{name} binary" for name in OWNER)
    docs.mapInArrow(gather, schema).groupBy("shard").applyInArrow(merge, "size long").collect()


class BestBefore:
    """Fenwick tree: the best (score, chain end) among places up to a given one."""

    def __init__(self, size: int):
        self.best = [(-np.inf, -1)] * (size + 1)

    def put(self, place: int, value: tuple[float, int]) -> None:
        place += 1
        while place < len(self.best):
            self.best[place] = max(self.best[place], value)
            place += place & -place

    def get(self, place: int) -> tuple[float, int]:
        place, found = place + 1, (-np.inf, -1)
        while place:
            found = max(found, self.best[place])
            place -= place & -place
        return found


def chains(x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
    """Chains of matches (places x and y of common seeds), best first.

    Matches on one diagonal close to each other count as one segment.  Each chain is an
    array of segments (first x, first y, last x), in order in both texts.
    """
    order = np.lexsort((x, x - y))
    x, y = x[order], y[order]
    new = np.concatenate([[True], (np.diff(x - y) != 0) | (np.diff(x) > MERGE_GAP)])
    first, last = np.flatnonzero(new), np.flatnonzero(np.concatenate([new[1:], [True]]))
    segments = np.column_stack([x[first], y[first], x[last]])
    if len(segments) == 1:
        return [segments]
    ends = segments[:, 1] + segments[:, 2] - segments[:, 0]
    ranks = np.unique(ends)
    tree, score, before = BestBefore(len(ranks)), np.zeros(len(segments)), np.full(len(segments), -1)
    events = sorted([(int(s[0]), 1, k) for k, s in enumerate(segments)] + [(int(s[2]) + 1, 0, k) for k, s in enumerate(segments)])
    for _, starts, k in events:
        a, b, c = segments[k].tolist()
        if starts:
            score[k] = c - a + SEED_WORDS
            at = int(np.searchsorted(ranks, b)) - 1
            if at >= 0:
                value, earlier = tree.get(at)
                if value - GAP_COST * (a + b) > 0:
                    score[k] += value - GAP_COST * (a + b)
                    before[k] = earlier
        else:
            tree.put(int(np.searchsorted(ranks, ends[k])), (score[k] + GAP_COST * (c + int(ends[k])), k))
    used, found = np.zeros(len(segments), bool), []
    for k in np.argsort(-score, kind="stable").tolist():
        chain = []
        while k >= 0 and not used[k]:
            used[k] = True
            chain.append(segments[k])
            k = before[k]
        if chain:
            found.append(np.array(chain[::-1]))
    return found


def _matches(keys: Keys, ids: np.ndarray, tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Rows (text, source document, place, place in the source) of common seeds, sorted."""
    at, place, hashes, reach = keys.of(tokens, sizes)
    text, found = np.repeat(np.arange(len(sizes)), sizes)[at], [np.zeros((0, 4), np.int64)]
    for shard, own, where in keys.find("keys", hashes, np.uint64):
        source = keys.array(f"docs-{shard}", np.int64)[where]
        other = source != ids[text[own]]
        own, where, source = own[other], where[other], source[other]
        x, y = place[own], keys.array(f"places-{shard}", np.int32)[where].astype(np.int64)
        found.append(np.column_stack([text[own], source, x, y]))
        far, source_far = reach[own], keys.array(f"reach-{shard}", np.uint8)[where].astype(np.int64)
        for part in (1, 2):  # the middle of long keys too, so that their ends count as one segment
            more = (far > 0) if part == 2 else (far > MERGE_GAP)
            found.append(np.column_stack([text[own], source, x + far * part // 2, y + source_far * part // 2])[more])
    rows = np.concatenate(found)
    rows = rows[np.lexsort(rows.T[::-1])]
    return rows[np.concatenate([[True], (rows[1:] != rows[:-1]).any(axis=1)])[:len(rows)]]


def _chain_documents(keys: Keys):
    """Chains of each document and its sources that are long enough to grow into a passage."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, tokens, sizes in _chunks(batches):
            rows, out = _matches(keys, ids, tokens, sizes), []
            if not len(rows):
                continue
            text, source, x, y = rows.T
            starts = np.flatnonzero(np.concatenate([[True], (np.diff(text) != 0) | (np.diff(source) != 0)]))
            ends = np.append(starts[1:], len(rows))
            long = x[ends - 1] - x[starts] + SEED_WORDS >= LEAST_CHAIN
            for a, b in zip(starts[long].tolist(), ends[long].tolist()):
                out += [(a, c.ravel()) for c in chains(x[a:b], y[a:b]) if c[-1, 2] - c[0, 0] + SEED_WORDS >= LEAST_CHAIN]
            own = np.array([a for a, _ in out], np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[text[own]]), pa.array(source[own]), pa.array([c for _, c in out], pa.list_(pa.int64()))],
                ["doc_id", "source", "chain"])

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the windows (first word, last word) of each document out of its text, as 32 bits of each word's hash."""
    for batch in _pieces(batches):
        hashes, sizes = hashed_words(batch["text"])
        ends = np.cumsum(sizes)
        out, total = [], 0
        for doc_id, windows, start, end in zip(batch["doc_id"].to_pylist(), batch["windows"].to_pylist(), ends - sizes, ends):
            for window in windows:
                first, last = window["first"], window["last"]
                out.append((doc_id, first, last, hashes[start + first:min(end, start + last)].astype(np.uint32).tobytes()))
                total += len(out[-1][3])
                if total >= PIECE_BYTES:
                    yield _window_rows(out)
                    out, total = [], 0
        yield _window_rows(out)


def _window_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, [pa.int64()] * 3 + [pa.binary()])],
                                      ["doc_id", "first", "last", "words"])


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Steps (words of a, words of b, equal) through both lists along their longest common subsequence.

    Long stretches count as different throughout: they share no seed, so little else either.
    """
    if not len(a) or not len(b) or len(a) * len(b) > LONGEST_TABLE:
        both = min(len(a), len(b))
        return np.array([(1, 1, 0)] * both + [(1, 0, 0)] * (len(a) - both) + [(0, 1, 0)] * (len(b) - both), np.int64).reshape(-1, 3)
    a, b = a.tolist(), b.tolist()
    rows = [[0] * (len(b) + 1)]
    for word in a:
        above, row = rows[-1], [0]
        for j, other in enumerate(b):
            row.append(above[j] + 1 if word == other else max(above[j + 1], row[j]))
        rows.append(row)
    i, j, steps = len(a), len(b), []
    while i and j:
        if a[i - 1] == b[j - 1]:
            i, j = i - 1, j - 1
            steps.append((1, 1, 1))
        elif rows[i - 1][j] >= rows[i][j - 1]:
            i -= 1
            steps.append((1, 0, 0))
        else:
            j -= 1
            steps.append((0, 1, 0))
    return np.array([(1, 0, 0)] * i + [(0, 1, 0)] * j + steps[::-1], np.int64)


def _diagonal(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    both = min(len(a), len(b))
    steps = np.ones((both, 3), np.int64)
    steps[:, 2] = a[:both] == b[:both]
    return steps


def _growth(steps: np.ndarray) -> int:
    """How far an end may grow: as long as equal words outweigh twice the different ones."""
    if not len(steps):
        return 0
    gain = np.cumsum(3 * steps[:, 2] - 2)
    return int(gain.argmax()) + 1 if gain.max() > 0 else 0


def align(a: np.ndarray, b: np.ndarray, chain: np.ndarray, min_words: int,
          min_similarity: float) -> list[tuple[int, int, int, int, float]]:
    """Align two arrays of words, or of their hashes, along a chain: start and end in each, and the share of equal words.

    If the whole is too short or too different, the longest parts that are similar enough
    count, with words around them.
    """
    x, y, _ = chain[0].tolist()
    before = _diagonal(a[:x][::-1], b[:y][::-1])
    back = _growth(before)
    steps, at_a, at_b = [before[::-1]], x, y
    for x, y, last in chain.tolist():
        skip = max(0, at_a - x, at_b - y)  # words that the segment before has used
        x, y = x + skip, y + skip
        end = max(x, last + SEED_WORDS)
        steps += [_common(a[at_a:x], b[at_b:y]), _diagonal(a[x:end], b[y:y + end - x])]
        at_a, at_b = end, y + end - x
    after = _diagonal(a[at_a:], b[at_b:])
    moves = np.concatenate([*steps, after])
    first, last = len(before) - back, len(moves) - len(after) + _growth(after)
    sums = np.concatenate([np.zeros((1, 3), np.int64), np.cumsum(moves, axis=0)])
    sums[:, :2] += [chain[0, 0] - len(before), chain[0, 1] - len(before)]

    def part(first: int, last: int) -> tuple[int, int, int, int, float] | None:
        (start_a, start_b, e), (end_a, end_b, f) = sums[first].tolist(), sums[last].tolist()
        similarity = 2 * (f - e) / max(1, end_a - start_a + end_b - start_b)
        if end_a - start_a >= min_words and similarity >= min_similarity:
            return start_a, end_a, start_b, end_b, similarity
        return None

    whole = part(first, last)
    if whole:
        return [whole]
    surplus = 2 * sums[:, 2] - min_similarity * (sums[:, 0] + sums[:, 1])
    found, open_parts = [], [(0, len(moves))]
    while open_parts:
        first, last = open_parts.pop()
        if last - first < min_words:
            continue
        own = surplus[first:last + 1]
        best_later = np.maximum.accumulate(own[::-1])[::-1]
        ends = np.searchsorted(-best_later, 1e-9 - own, side="right") - 1
        start = int((ends - np.arange(len(ends))).argmax())
        end = int(ends[start])
        # Such a part may begin or end with different words that its equal ones make up for.  Its
        # core, where equal words outweigh the others most, does not.
        wide = own[start:end + 1]
        core_end = start + int((wide - np.minimum.accumulate(wide)).argmax())
        core_start = start + int(own[start:core_end + 1].argmin())
        for start, end in ((core_start, core_end), (start, end)):
            a_part = part(first + start, first + end)
            if a_part:
                found.append(a_part)
                open_parts += [(first, first + start), (first + end, last)]
                break
    return found


def _align_rows(min_words: int, min_similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                chain = np.array(row["chain"]).reshape(-1, 3) - [row["first"], row["source_first"], row["first"]]
                sides = (np.frombuffer(row[name], np.uint32) for name in ("words", "source_words"))
                for a, b, c, d, similarity in align(*sides, chain, min_words, min_similarity):
                    out.append((row["doc_id"], a + row["first"], b + row["first"], row["source"],
                                c + row["source_first"], d + row["source_first"], similarity))
            yield _passage_rows(out)

    return run


def _passage_rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.float64()]
    columns = zip(*rows) if rows else [[]] * 7
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], PASSAGE_COLUMNS)


def _earliest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Leave out passages that lie within one from an earlier source, or within several from the same one."""
    for table in sorted_groups(batches, ["doc_id"]):
        kept: list[tuple] = []
        rows = sorted(set(zip(*(c.to_pylist() for c in table.columns))), key=lambda r: (r[3], r[1], -r[2], r))
        for source, own in groupby(rows, key=lambda r: r[3]):
            cover: list[tuple] = []
            for row in own:
                if any(k[1] <= row[1] and row[2] <= k[2] for k in kept) or cover and row[2] <= cover[-1][2]:
                    continue
                if len(cover) > 1 and row[1] <= cover[-2][2]:
                    cover.pop()  # the one before and this one cover it
                cover.append(row)
            kept += cover
        yield _passage_rows(kept)


PASSAGE_COLUMNS = ["doc_id", "start_word", "end_word", "source_doc_id", "source_start", "source_end", "similarity"]
PASSAGE_SCHEMA = ("doc_id long, start_word int, end_word int, source_doc_id long, source_start int, "
                  "source_end int, similarity double")


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Passages of at least ``min_words`` words that a document shares with an earlier one.

    One row per passage: the document, the words from ``start_word`` up to ``end_word``, the
    same in the document with the smallest id that has it, and the share of equal words.
    Case of A-Z is ignored.  Rows without an id or text repeat nothing, and rows with one id
    count as one document.  Other columns are not read.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null and text is not null")
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    keys = Keys(fresh_path(docs.sparkSession, "passage-keys"), int(chars // SHARD_CHARS) + 1)
    _save_recurring(docs, keys)
    _save_owners(docs, keys)
    found = stored(docs.mapInArrow(_chain_documents(keys), "doc_id long, source long, chain array<long>"), "chains")
    last_y = F.expr("chain[size(chain) - 2] + chain[size(chain) - 1] - chain[size(chain) - 3]")
    start = lambda place: F.greatest(F.lit(0), F.floor((place - MARGIN) / GRID) * GRID)
    end = lambda place: F.ceil((place + SEED_WORDS + MARGIN) / GRID) * GRID
    found = found.select("doc_id", "source", "chain",
                         start(F.col("chain")[0]).alias("first"), end(F.element_at("chain", -1)).alias("last"),
                         start(F.col("chain")[1]).alias("source_first"), end(last_y).alias("source_last"))
    windows = (found.select("doc_id", "first", "last").union(found.select("source", "source_first", "source_last"))
               .groupBy("doc_id").agg(F.collect_set(F.struct("first", "last")).alias("windows")))
    cut = stored(windows.join(docs, "doc_id").select("doc_id", "windows", "text")
                 .mapInArrow(_cut, "doc_id long, first long, last long, words binary"), "passages")
    sources = cut.select(F.col("doc_id").alias("source"), F.col("first").alias("source_first"),
                         F.col("last").alias("source_last"), F.col("words").alias("source_words"))
    aligned = (found.join(cut, ["doc_id", "first", "last"]).join(sources, ["source", "source_first", "source_last"])
               .select("doc_id", "source", "first", "source_first", "chain", "words", "source_words")
               .mapInArrow(_align_rows(min_words, min_similarity), PASSAGE_SCHEMA))
    return aligned.repartition("doc_id").sortWithinPartitions("doc_id").mapInArrow(_earliest, PASSAGE_SCHEMA)


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All long passages that documents share."""
    return repeated_passages(read_table(spark, data_dir, "documents"))
