"""Token ids of a SentencePiece BPE model, and texts from ids.

BPE joins the best neighbouring pair again and again.  Its result can be found from left to
right instead: a list of pieces is the right one if every piece and every two neighbours
come back when their characters are merged anew.  Encoding takes the longest piece at each
place, which an Aho-Corasick automaton finds, and checks it against the piece before.
Where no piece fits it goes back and tries a shorter one; a bitfield of places that have
failed keeps it from trying any of them twice.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.common import HashedWords, read_table

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
"""Stands for a space in pieces; one is put before every text."""
UNKNOWN = " ⁇ "
"""Text of the unknown piece."""
LATIN = "a-zA-ZÀ-ɏ"
STRETCHES = [rf"{SPACE}*(?:[{LATIN}]+|[^{LATIN}{SPACE}]+)|{SPACE}+", rf"{SPACE}*[^{SPACE}]+|{SPACE}+", r"(?s).+"]
"""Ways to cut a text, finest first.  Where no piece reaches over a cut, stretches are encoded one by one."""
CACHED_CHARS = 64
"""Longer stretches are encoded each time they occur."""


class ShortWords(HashedWords):
    """Remembers only words of at most CACHED_CHARS characters, which bounds its size."""

    def __missing__(self, word: str) -> bytes:
        return super().__missing__(word) if len(word) <= CACHED_CHARS else self.hash_word(word)


class PieceModel:
    """Pieces with their scores, and the ids that they have.

    For BPE models that take texts as they are and write unknown characters as bytes.
    """

    def __init__(self, model: bytes):
        import ahocorasick
        import sentencepiece

        known = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.end = known.eos_id()
        self.ids: dict[str, int] = {}
        self.scores: dict[str, float] = {}
        self.bytes = [0] * 256
        self.surface: list[str | int] = []
        self.automaton = ahocorasick.Automaton()
        for i in range(known.get_piece_size()):
            piece = known.id_to_piece(i)
            if known.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
                self.surface.append(int(piece[3:5], 16))
            elif known.is_control(i) or known.is_unknown(i):
                self.surface.append(UNKNOWN if known.is_unknown(i) else "")
            else:
                self.ids[piece], self.scores[piece] = i, known.get_score(i)
                self.surface.append(piece.replace(SPACE, " "))
                self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        # For each piece the next shorter one, or else character, that it starts with.
        self.shorter = {p: next((p[:n] for n in range(len(p) - 1, 1, -1) if p[:n] in self.ids), p[0])
                        for p in self.ids if len(p) > 1}
        self.stretches = next(cut for cut in map(re.compile, STRETCHES)
                              if all(cut.findall(piece) == [piece] for piece in self.ids)).findall
        self.comes_back = HashedWords(lambda pair: self.merge("".join(pair)) == [p for p in pair if p], 1_000_000)
        self.fitting = HashedWords(self.longest_fitting, 1_000_000)
        self.known = ShortWords(self.encode_stretch, 1_000_000)

    def merge(self, text: str) -> list[str]:
        """Join the best neighbouring pair, the first of equally good ones, until none is a piece."""
        parts = list(text)
        while True:
            pairs = [(-self.scores[a + b], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not pairs:
                return parts
            k = min(pairs)[1]
            parts[k:k + 2] = ["".join(parts[k:k + 2])]

    def longest_fitting(self, pair: tuple[str, str | None]) -> str | None:
        """The second piece, or the longest one that it starts with, that can stand after the first."""
        before, piece = pair
        while piece and not self.comes_back[before, piece]:
            piece = self.shorter.get(piece)
        return piece

    def split(self, text: str) -> list[str]:
        """Pieces, and characters that no piece has, of a stretch of text."""
        longest = list(text)
        for last, piece in self.automaton.iter(text):  # by last place, so longer ones come later
            longest[last - len(piece) + 1] = piece
        longest.append("")
        failed = bytearray(len(text) // 8 + 1)
        pieces, at, piece = [""], 0, longest[0]
        while at < len(text):
            while piece := self.fitting[pieces[-1], piece]:
                end = at + len(piece)
                if not failed[end >> 3] >> (end & 7) & 1:
                    break
                piece = self.shorter.get(piece)
            if piece:
                pieces.append(piece)
                at, piece = end, longest[end]
            else:
                failed[at >> 3] |= 1 << (at & 7)
                at -= len(pieces[-1])
                piece = self.shorter.get(pieces.pop())
        return pieces[1:]

    def encode_stretch(self, text: str) -> bytes:
        """Ids as 32-bit values."""
        ids = array("i")
        for piece in self.split(text):
            if piece in self.ids:
                ids.append(self.ids[piece])
            else:
                ids.extend(self.bytes[b] for b in piece.encode())
        return ids.tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text, closed by the end id; an empty text has only that one."""
        stretches = self.stretches((SPACE + text).replace(" ", SPACE)) if text else []
        return np.frombuffer(b"".join([*map(self.known.__getitem__, stretches), array("i", [self.end]).tobytes()]), np.int32)

    def decode(self, ids: list[int]) -> str:
        """Text of ids; bytes that are no valid UTF-8 become U+FFFD each."""
        found = list(map(self.surface.__getitem__, ids))
        first = next((k for k, part in enumerate(found) if part != ""), None)
        if first is None:
            return ""
        if isinstance(found[first], str) and found[first] is not UNKNOWN:
            found[first] = found[first].removeprefix(" ")
        try:
            return "".join(found)
        except TypeError:  # some parts are bytes
            whole = b"".join(bytes([part]) if isinstance(part, int) else part.encode() for part in found)
            return whole.decode(errors="surrogateescape").translate(_INVALID)


_INVALID = dict.fromkeys(range(0xDC80, 0xDD00), "�")


def _with_model(model: str | None, work: Callable[[PieceModel, pa.Array], pa.Array], kind: str):
    """An Arrow function that builds its model once per task.

    It is declared as not deterministic, or Spark would run it anew for each use of its result.
    """
    with open(model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        content = file.read()
    held: list[PieceModel] = []

    def run(column: pa.Array) -> pa.Array:
        if not held:
            held.append(PieceModel(content))
        return work(held[0], column)

    return F.arrow_udf(run, kind).asNondeterministic()


def _encode_all(model: PieceModel, column: pa.Array) -> pa.Array:
    ids = [model.encode(text.as_py() or "") for text in column]
    ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate(ids) if ids else np.zeros(0, np.int32))


def _decode_all(model: PieceModel, column: pa.Array) -> pa.Array:
    return pa.array([model.decode(ids.values.to_numpy().tolist() if ids.is_valid else []) for ids in column], pa.string())


def piece_ids(text: Column, model: str | None = None) -> Column:
    """Token ids (array<int>) of a text column, each text closed by the end id.

    Null counts as empty.  Whole texts are encoded, however long.  ``model`` is the path of a
    model file, by default :data:`MODEL` in the folder that TOKENIZER_DIR names.
    """
    return _with_model(model, _encode_all, "array<int>")(text)


def piece_text(ids: Column, model: str | None = None) -> Column:
    """The text that an array of token ids stands for; null and empty arrays give an empty one."""
    return _with_model(model, _decode_all, "string")(ids)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and digest of the text they decode to."""
    ids = read_table(spark, data_dir, "documents").select("doc_id", piece_ids(F.col("text")).alias("ids"))
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                      F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                      F.sha2(piece_text(F.col("ids")), 256).alias("decoded_sha256"))
