"""Passages, benchmark leaks, packing and language-model scores."""

from __future__ import annotations

import collections
import math
import os
import random
import zlib

import numpy as np
import pyarrow as pa
from corpus import SCHEMA, documents, invented_words, odd_documents
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderlens.llm.common import hashed_words, held_out, words
from orderlens.llm.decontamination import benchmark_leaks, leaks_benchmark
from orderlens.llm.language_model import fit_language_model, score_texts
from orderlens.llm.packing import END_TOKEN, VOCABULARY, Tokenizer, best_fit_decreasing, pack_documents
from orderlens.llm.passages import align, repeated_passages


def tokenizer() -> Tokenizer:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return Tokenizer(file.read())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.none() | st.text(alphabet=st.sampled_from("aAbZ \n\t\x0b\x00é\u00a0世"), max_size=90), max_size=6), st.integers(0, 3))
def test_words_hashed_from_the_buffer_are_the_words_of_each_text(found, skip):
    found += ["x" * n + " " + "X" * n for n in (7, 8, 9, 16, 63, 64, 65, 72, 200)]
    hashes, sizes = hashed_words(pa.array(found, pa.string()).slice(skip))
    expected = [words((text or "").encode()) for text in found[skip:]]
    assert sizes.tolist() == [len(w) for w in expected]
    known = dict(zip(sum(expected, []), hashes.tolist()))
    assert [known[w] for w in sum(expected, [])] == hashes.tolist() and len(set(known.values())) == len(known)


def test_passages_shared_exactly_and_with_edits(spark):
    rng = random.Random(1)
    own = lambda n: invented_words(rng, n)
    passage = own(80)
    edited = passage[:30] + ["new"] + passage[31:55] + passage[56:]  # one word replaced, one left out
    texts = [own(100) + passage + own(50), own(30) + passage + own(200), own(60) + edited, own(300), own(40) + passage[:30]]
    rows = repeated_passages(documents(spark, [" ".join(t) for t in texts])).collect()
    found = {r.doc_id: r for r in rows}
    assert set(found) == {1, 2} and {r.source_doc_id for r in rows} == {0}
    assert (found[1].start_word, found[1].end_word, found[1].source_start, found[1].source_end) == (30, 110, 100, 180)
    assert found[1].similarity == 1 and 0.9 < found[2].similarity < 1
    assert found[2].start_word == 60 and found[2].end_word == 139


def test_passages_with_words_replaced_at_every_rate_and_length(spark):
    rng = random.Random(5)
    texts, wanted = [], {}
    for length in (50, 55, 64, 80, 150):
        for every in (5, 6, 8, 10, 20, 0):
            passage = invented_words(rng, length)
            places = range(every - 1, length, every) if every else rng.sample(range(length), length // 5)
            edited = [("new%d" % i if i in places else w) for i, w in enumerate(passage)]
            texts += [invented_words(rng, 70) + passage + invented_words(rng, 70), invented_words(rng, 90) + edited + invented_words(rng, 60)]
            wanted[len(texts) - 1] = (len(texts) - 2, length, every)
    rows = repeated_passages(documents(spark, [" ".join(t) for t in texts])).collect()
    found = {(r.doc_id, r.source_doc_id) for r in rows}
    assert [w for doc, w in wanted.items() if (doc, w[0]) not in found] == [] and len(found) == len(wanted)
    assert all(r.similarity >= 0.8 and r.end_word - r.start_word >= 50 for r in rows)


def test_passages_of_common_lines_keep_a_source_that_holds_them_whole(spark):
    rng = random.Random(6)
    lines = [invented_words(rng, rng.randint(12, 15)) for _ in range(40)]
    own = lambda: invented_words(rng, 40)
    texts = [own() + line + own() for line in lines]  # each line has an earlier owner
    pairs = []
    for k in range(20):
        passage = sum(rng.sample(lines, 5), [])[:60]
        edited = [("new%d" % i if k % 2 and i % 10 == 9 else w) for i, w in enumerate(passage)]
        pairs.append((len(texts), len(texts) + 1))
        texts += [own() + passage + own(), own() + edited + own()]
    rows = repeated_passages(documents(spark, [" ".join(t) for t in texts])).collect()
    whole = {(r.source_doc_id, r.doc_id) for r in rows if r.start_word <= 41 and r.end_word >= 98}
    assert [p for p in pairs if p not in whole] == []


def test_passages_whose_every_phrase_has_an_earlier_owner(spark):
    rng = random.Random(7)
    own = lambda: invented_words(rng, 40)
    passages = [[invented_words(rng, 14) for _ in range(5)] for _ in range(8)]
    texts = [own() + a + b + own() for lines in passages for a, b in zip(lines, lines[1:])]
    first = len(texts)
    texts += [own() + sum(lines, []) + own() for lines in passages * 2]
    rows = repeated_passages(documents(spark, [" ".join(t) for t in texts])).collect()
    found = {(r.source_doc_id, r.doc_id, r.start_word, r.end_word) for r in rows}
    assert found == {(first + k, first + 8 + k, 40, 110) for k in range(8)}


def test_exact_passages_end_where_the_texts_part():
    rng = random.Random(21)
    for between in (1000, 8000):
        first, second, *other = (invented_words(rng, n) for n in (2000, 1000, between, between))
        a, b = ([f"{w}{side}" for w in other[side]] for side in (0, 1))
        start = 2000 + between
        chain = np.array([[0, 0, 1996], [start, start, start + 996]])
        found = align(np.array(first + a + second), np.array(first + b + second), chain, 50, 0.8)
        assert sorted(found) == [(0, 2000, 0, 2000, 1.0), (start, start + 1000, start, start + 1000, 1.0)]


def test_reordered_benchmark_passages_are_leaks(spark):
    rng = random.Random(2)
    item, other = invented_words(rng, 40), invented_words(rng, 40)
    moved = item[20:] + invented_words(rng, 5) + item[:20]
    texts = [" ".join(invented_words(rng, 50) + moved), " ".join(item).upper(), " ".join(item[:25]), " ".join(invented_words(rng, 90))]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(other)), (9, "too short"), (10, None)], "item_id long, text string")
    docs = documents(spark, texts)
    found = {(r.doc_id, r.item_id): (r.tiles, r.words) for r in benchmark_leaks(docs, benchmark).collect()}
    assert found == {(0, 7): (2, 40), (1, 7): (1, 40)}
    assert [r.doc_id for r in docs.where(~leaks_benchmark(F.col("text"), benchmark)).orderBy("doc_id").collect()] == [2, 3]


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet=st.sampled_from("ab'sé1, .\n\t \u00a0世"), max_size=40))
def test_encoding_word_by_word_equals_encoding_whole_texts(text):
    test_encoding_word_by_word_equals_encoding_whole_texts.tokenizer = known = getattr(
        test_encoding_word_by_word_equals_encoding_whole_texts, "tokenizer", None) or tokenizer()
    assert known.encode(text).tolist() == known.encoding.encode_ordinary(text)


def test_packed_rows_restore_every_text(spark):
    rng = random.Random(3)
    texts = [" ".join(invented_words(rng, rng.choice([1, 5, 60, 400]))) for _ in range(60)] + ["", None, "a  b\n c"]
    rows = pack_documents(documents(spark, texts), row_length=128).collect()
    pieces = collections.defaultdict(dict)
    for row in rows:
        ids, positions = np.frombuffer(row.input_ids, "<u2"), np.frombuffer(row.position_ids, "<u2")
        assert len(ids) == len(positions) == 128 and row.cu_seqlens[0] == 0
        for a, b, doc, offset in zip(row.cu_seqlens, row.cu_seqlens[1:], row.doc_ids, row.doc_offsets):
            assert positions[a:b].tolist() == list(range(b - a))
            pieces[doc][offset] = ids[a:b]
    decode = tokenizer().encoding.decode
    for i, text in enumerate(texts):
        ids = np.concatenate([pieces[i][k] for k in sorted(pieces[i])]).tolist()
        assert ids[-1] == END_TOKEN and decode(ids[:-1]) == (text or "")


def test_best_fit_takes_the_fullest_row_with_room():
    assert best_fit_decreasing(np.array([6, 5, 4, 3, 2]), 10) == [[0, 2], [1, 3, 4]]
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 101, 500)
    rows = best_fit_decreasing(lengths, 100)
    assert sorted(p for row in rows for p in row) == list(range(500))
    assert max(lengths[row].sum() for row in rows) <= 100 and len(rows) <= 1.05 * lengths.sum() / 100 + 1


def test_language_model_is_a_distribution_and_beats_single_words(spark):
    # A made-up language in which each word settles the next one most of the time.
    rng = random.Random(4)
    vocabulary = invented_words(rng, 30)
    texts = []
    for _ in range(200):
        at, text = rng.randrange(30), []
        for _ in range(40):
            text.append(vocabulary[at])
            at = (7 * at + 3) % 30 if rng.random() < 0.8 else rng.randrange(30)
        texts.append(" ".join(text))
    docs = documents(spark, texts + ["Unseen wörds only", None])
    train = docs.where(~held_out(F.col("doc_id"), 1))
    model = fit_language_model(train)
    rows = {r.doc_id: r for r in score_texts(docs, model).collect()}
    kept = [t for i, t in enumerate(texts) if zlib.crc32(str(i).encode()) % 5 != 1]
    counts = collections.Counter(w for t in kept for w in [*t.split(), "\n"])
    for extra in (200, 201):
        if zlib.crc32(str(extra).encode()) % 5 != 1:
            counts.update([*(["unseen", "wörds", "only"] if extra == 200 else []), "\n"])
    total, distinct = sum(counts.values()), len(counts)
    assert model.train_tokens == total and model.vocabulary == distinct
    for i, text in enumerate(texts):
        want = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in [*text.split(), "\n"])
        assert abs(rows[i].base_score - want) < 1e-9 and rows[i].n_tokens == 41
    out = [i for i in range(200) if zlib.crc32(str(i).encode()) % 5 == 1]
    assert sum(rows[i].score for i in out) > 0.7 * sum(rows[i].base_score for i in out)
    everything = np.append(np.arange(distinct), -1)
    for first in (-1, 0, 5, distinct - 1):
        assert abs((10 ** model.log10(np.full(distinct + 1, first), everything)).sum() - 1) < 1e-6


def test_odd_rows_and_empty_tables(spark):
    odd, empty = odd_documents(spark), spark.createDataFrame([], SCHEMA)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_leaks(odd, benchmark).count() == 0 and repeated_passages(odd).count() == 0
    assert sum(len(set(zip(r.doc_ids, r.doc_offsets))) for r in pack_documents(odd).collect()) > 6
    assert score_texts(odd, fit_language_model(odd)).count() == 7
    assert score_texts(odd, fit_language_model(empty)).where("score is null or isnan(score)").count() == 0
    assert pack_documents(empty).count() == repeated_passages(empty).count() == 0
