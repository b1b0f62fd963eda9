"""Token ids and decoded texts against the SentencePiece library."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
import sentencepiece
from corpus import SCHEMA, odd_documents
from pyspark.sql import functions as F

from orderlens.llm.pieces import MODEL, PieceModel, encoded_documents, piece_ids, piece_text


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


@pytest.fixture(scope="module")
def library(path):
    return sentencepiece.SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def model(path):
    with open(path, "rb") as file:
        return PieceModel(file.read())


def test_runs_of_one_character(model, library):
    for text in [c * n + end for c in " a-\n=." for n in range(70) for end in ("", "the", " x")]:
        assert model.encode(text).tolist() == library.encode(text, add_eos=True), repr(text)


def test_random_texts_and_pieces(model, library):
    rng = random.Random(5)
    characters = "the in er an▁ \t\n\0.,!?()_²'éßñ中文日本\U0001f600ﬁ 　привет0123XYZ"
    pieces = [library.id_to_piece(i).replace("▁", " ") for i in range(259, library.get_piece_size())]
    for source in (characters, pieces):
        for _ in range(3000):
            text = "".join(rng.choice(source) for _ in range(rng.randint(1, 40)))
            ids = library.encode(text, add_eos=True)
            assert model.encode(text).tolist() == ids, repr(text)
            assert model.decode(ids) == library.decode(ids)


def test_decoding_any_ids(model, library):
    rng = random.Random(6)
    for _ in range(2000):
        ids = [rng.randrange(rng.choice([262, 32_000])) for _ in range(rng.randint(0, 9))]
        assert model.decode(ids) == library.decode(ids), ids


def test_one_very_long_word(model, library):
    text = "abracadabra" * 20_000
    assert model.encode(text).tolist() == library.encode(text, add_eos=True)


def test_columns_of_odd_rows(spark, library):
    rows = odd_documents(spark).withColumn("ids", piece_ids(F.col("text"))).withColumn("back", piece_text(F.col("ids"))).collect()
    assert len(rows) == 7
    for row in rows:
        assert row.ids == library.encode(row.text or "", add_eos=True)
        assert row.back == (row.text or "")
    assert spark.createDataFrame([], SCHEMA).select(piece_ids(F.col("text"))).count() == 0


def test_digests_of_a_table(spark, sf001, library):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    found = encoded_documents(spark, sf001).collect()
    assert len(found) == len(texts)
    for row in found:
        ids = library.encode(texts[row.doc_id], add_eos=True)
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in (" ".join(map(str, ids)), library.decode(ids))]
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (len(ids), *digests)
