"""URL rules, source mixing, the two classifiers and the pipeline."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash
from corpus import SCHEMA, documents, invented_words, odd_documents
from pyspark.sql import functions as F

import corpus_pipeline
from orderlens.llm.cotraining import fit_quality, form, score_quality
from orderlens.llm.mixing import mix_sources, size_in_words
from orderlens.llm.toxicity import fit_toxicity, score_toxicity
from orderlens.llm.url_rules import NO_RULE, RULES, filter_urls


def expected_verdict(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1].split("?")[0].split("#")[0]
        host, slash, path = rest.partition("/")
        host, path = host.lower(), slash + path
    fits = [(len(h + p), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, max(fits)[1], max(fits)[2]) if fits else (host, path, None, NO_RULE)


def test_url_verdicts_match_a_scan_of_all_rules(spark):
    urls = [f"{s}://{h}{p}" for s in ("http", "x://y") for h in ("a.example.ORG", "example.org", "badexample.org", "org", "x.com", "com.", "")
            for p in ("/es/1", "/en/12?q=/es/", "/en", "/de/#x", "/fr/", "", "?/de/", "/")] + [None, "", "no scheme", "http:/x.org/"]
    pages = spark.createDataFrame([(i, u, "kept", 1) for i, u in enumerate(urls * 2)], "page_id long, url string, rule string, short int")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    rows = filter_urls(pages, rules).collect()
    assert len(rows) == len(urls) * 2
    for r in rows:
        assert (r.host, r.path, r.rule, r.verdict) == expected_verdict(r.url), r.url
    assert filter_urls(pages, rules.limit(0)).where(F.col("verdict") != NO_RULE).count() == 0


def expected_targets(sizes: dict, cap: int = 3) -> dict:
    weight = {s: i % 3 + 1 for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    full: dict = {}
    while True:
        left, share = sum(sizes.values()) - sum(full.values()), sum(w for s, w in weight.items() if s not in full)
        over = [s for s in sizes if s not in full and left * weight[s] / share > cap * sizes[s]]
        if not over:
            return {s: full.get(s, left * weight[s] / share) for s in sizes}
        full |= {s: cap * sizes[s] for s in over}


def test_mix_meets_every_target(spark):
    rng = random.Random(1)
    sources = [rng.choice(["a", "a", "a", "a", "b", "c", "d", "e", None]) for _ in range(1500)]
    texts = [" ".join(["word"] * int(2 ** rng.uniform(0, 11))) for _ in sources]
    texts[0] = None
    rows = mix_sources(documents(spark, texts, sources), size_in_words(F.col("text"))).collect()
    sizes, taken = {}, {}
    for r in rows:
        sizes[r.source] = sizes.get(r.source, 0) + r._size
        taken[r.source] = taken.get(r.source, 0) + r._size * r._copies
        assert 0 <= r._copies <= 3
    targets = expected_targets(sizes)
    assert len(rows) == 1500
    for r in rows:
        assert r._target == pytest.approx(targets[r.source])
    for source, target in targets.items():
        assert taken[source] == pytest.approx(target, rel=0.01)


def labelled(spark, n=600):
    """Made-up documents: half of the bad ones shout or are full of symbols; slurs are invented words."""
    rng = random.Random(5)
    common = invented_words(rng, 300)
    texts, labels = [], []
    for i in range(n):
        words = [rng.choice(common) for _ in range(rng.randint(5, 80))]
        toxic, good = int(i % 4 == 0), int(i % 5 != 0)
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(["grobnik", "Flaxter!", "ZURNOK"]))
        texts.append(" ".join(words if good else [w.upper() + "***" for w in words]))
        labels.append((i, good, toxic))
    return documents(spark, texts), spark.createDataFrame(labels + [(None, 1, 1), (n + 5, None, None)], "doc_id long, quality int, toxic int")


def test_toxicity_on_held_out_documents(spark):
    docs, labels = labelled(spark)
    scores = {r.doc_id: r.score for r in score_toxicity(docs, fit_toxicity(docs, labels.where("doc_id < 400"))).collect()}
    right = sum((scores[i] >= 0.5) == (i % 4 == 0) for i in range(400, 600))
    assert right >= 196 and all(0 <= s <= 1 for s in scores.values())
    nothing = fit_toxicity(docs, labels.limit(0))
    assert score_toxicity(odd_documents(spark), nothing).count() == 7


def test_quality_on_held_out_documents(spark):
    docs, labels = labelled(spark)
    scored = score_quality(docs, fit_quality(docs, labels.where("doc_id < 300"))).collect()
    assert sum((r._quality.score >= 0.5) == (r.doc_id % 5 != 0) for r in scored if r.doc_id >= 300) >= 294
    assert score_quality(odd_documents(spark), fit_quality(docs, labels.limit(0))).where("_quality.score = 1").count() == 7


def test_documents_without_labels_teach_what_labelled_ones_do_not_show(spark):
    docs, labels = labelled(spark)
    # Labelled documents come from one source; only the others show that one source is bad.
    bad = F.col("doc_id") % 5 == 0
    source = F.when(F.col("doc_id") < 150, "any").when(bad, "bad.example").otherwise("good.example")
    model = fit_quality(docs.withColumn("source", source), labels.where("doc_id < 150"))
    views = [form(b"some plain words", "en", name, xxhash.xxh64_intdigest) for name in ("bad.example", "good.example")]
    low, high = model.views[1].logits(np.stack(views))
    assert low + 0.1 < high
    alone = fit_quality(docs.where("doc_id < 150").withColumn("source", source), labels.where("doc_id < 150"))
    low, high = alone.views[1].logits(np.stack(views))
    assert abs(low - high) < 1e-6


def test_pipeline_stages_on_odd_and_empty_documents(spark, sf001):
    for docs in (odd_documents(spark), spark.createDataFrame([], SCHEMA)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            after = stage(spark, docs, sf001)
            assert after.columns == docs.columns, name
        assert corpus_pipeline.STAGES[-1][1](spark, docs, sf001).isEmpty() == docs.isEmpty()


def test_one_near_duplicate_of_each_group_stays(spark, sf001):
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, odd_documents(spark), sf001).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in kept) == [(False, 1), (False, 4), (False, 5), (True, 0)]


def test_extra_columns_with_names_used_inside(spark):
    names = ["multiplier", "_of", "_document", "tokens", "copies", "target", "prior", "_rate", "_bucket", "best", "page", "digest", "cut"]
    extra = {name: F.lit(f"own {name}") for name in names}
    docs = documents(spark, ["one two three", "four five", None], ["a", "b", "b"]).withColumns(extra)
    pages = docs.select(F.col("doc_id").alias("page_id"), F.lit("http://a.com/fr/").alias("url"), *names)
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    for rows in (mix_sources(docs, size_in_words(F.col("text"))).collect(), filter_urls(pages, rules).collect()):
        assert len(rows) == 3
        assert all(r[name] == f"own {name}" for r in rows for name in names)
