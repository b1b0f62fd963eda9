"""Near-duplicate operators against brute force."""

from __future__ import annotations

import random

import numpy as np
import xxhash
from corpus import SCHEMA, documents, invented_words, odd_documents

from orderlens.llm.components import connected_components
from orderlens.llm.embedding_links import near_duplicate_vectors
from orderlens.llm.simhash import fingerprint, near_fingerprints, simhash_groups


def roots(links: list[tuple[int, int]]) -> dict[int, int]:
    root = {n: n for link in links for n in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(200, 260)] + [(7, 7)]
    links += [(rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(150)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: r for n, r in roots(links).items() if n != r}


def test_fingerprint_matches_its_definition():
    text = "The Quick brown fox\njumps over  the lazy dog. THE quick Brown fox"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(len(words) - 3)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(text.encode()) == want
    assert fingerprint(b"Two words") == xxhash.xxh64_intdigest("two words", 42)
    assert fingerprint(b" \n") == 0


def test_all_close_fingerprints_are_connected(spark):
    rng = random.Random(2)
    fps = {rng.getrandbits(64) for _ in range(3000)}
    for fp in rng.sample(sorted(fps), 400):  # copies with 1 to 6 bits flipped
        fps.add(fp ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6))))
    bits = np.array(sorted(fps), np.uint64)
    values = bits.view(np.int64)
    close = np.argwhere(np.triu(np.bitwise_count(bits[:, None] ^ bits[None]) <= 4, 1))
    want = roots([(int(values[a]), int(values[b])) for a, b in close])
    found = near_fingerprints(spark.createDataFrame([(int(v),) for v in values], "fp long"))
    got = roots([(r.a, r.b) for r in found.collect()])
    assert got == want and len(want) > 400


def test_simhash_groups_of_odd_rows(spark):
    rows = simhash_groups(odd_documents(spark)).collect()
    component = {r.doc_id: r.component_id for r in rows}
    assert len(rows) == 7
    assert component == {None: None, 1: 1, 2: 1, 3: 1, 4: 4, 5: 5}
    assert simhash_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_embedding_links_match_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((300, 64))
    near = base[:80] + rng.standard_normal((80, 64)) * 0.3
    crowd = base[:1] + rng.standard_normal((60, 64)) * 0.15
    vectors = np.concatenate([base, near, crowd, base[:40]]).astype(np.float32)
    labels = rng.integers(0, 2, len(vectors))
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    close = (unit @ unit.T >= 0.93) & (labels[:, None] == labels[None])
    np.fill_diagonal(close, False)
    root = roots([(int(a), int(b)) for a, b in np.argwhere(close)])
    odd = [(900, None, 1), (901, [], 1), (902, [0.0] * 64, 1), (903, [float("nan")] + [1.0] * 63, 1),
           (904, vectors[0].tolist(), None), (905, [None] + [1.0] * 63, 0), (906, [1.0, 2.0], 1), (907, [2.0, 4.0], 1)]
    rows = [(i, v.tolist(), int(k)) for i, (v, k) in enumerate(zip(vectors, labels))] + odd
    got = {r.vec_id: r for r in near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    assert len(got) == len(rows)
    for i in range(len(vectors)):
        assert (got[i].n_links, got[i].component_id) == (close[i].sum(), root.get(i, i))
        assert got[i].kept == (root.get(i, i) == i)
    assert all((got[i].n_links, got[i].component_id) == (0, i) for i in range(900, 906))
    assert (got[907].n_links, got[907].component_id) == (1, 906)


def test_near_copies_share_a_group(spark):
    rng = random.Random(4)
    words = invented_words(rng, 2000)
    edited = words[:1000] + ["changed"] + words[1001:]
    groups = {r.doc_id: r.component_id for r in simhash_groups(
        documents(spark, [" ".join(words), " ".join(invented_words(rng, 2000)), " ".join(edited)])).collect()}
    assert groups == {0: 0, 1: 1, 2: 0}
