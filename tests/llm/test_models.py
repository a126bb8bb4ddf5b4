"""Learned operators: held-out accuracy, and defined results without labels or words."""

from __future__ import annotations

import math
import os
import tracemalloc
from itertools import product

import numpy as np
import pytest

from corank.llm import lattice_likelihood as ll
from corank.llm import quality_ranking as qr
from corank.llm import toxicity as tx
from corank.llm.labels import fold
from corank.sources.tables import read_table
from tests.llm.rows import ODD_TEXTS, documents, prose


def labels(spark, values, label):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"doc_id long, {label} int")


def test_held_out_quality(spark, medium_dir):
    marks = read_table(spark, medium_dir, "labels").select("doc_id", "quality")
    held_out = qr.document_quality(spark, medium_dir).where("held_out").join(marks, "doc_id").collect()
    assert len(held_out) > 50 and {r.quality for r in held_out} == {0, 1}
    assert np.mean([r.predicted == r.quality for r in held_out]) > 0.95


def test_quality_is_learned_from_all_labelled_documents(spark):
    rng = np.random.default_rng(3)
    good = rng.random(21_000) < 0.4
    features = rng.normal(size=(len(good), len(qr.style(None))))
    features[:, 2] += 1.5 * good
    rows = [(x, g) for x, g in zip(features.tolist(), good.tolist())]
    ranker = qr.fit(spark.createDataFrame(rows, "features array<double>, good boolean"))
    raw = np.sort((features - features.mean(0)) / features.std(0) @ ranker.weights)
    below = np.count_nonzero(~good)
    assert ranker.cut == pytest.approx(raw[below - 1 : below + 1].mean(), abs=1e-4)
    # At the best weights, the slope of the likelihood over all pairs is that of the penalty.
    x = (features - features.mean(0)) / features.std(0)
    won, lost = x[good], x[~good]
    slope = np.zeros(x.shape[1])
    for part in np.array_split(won, 50):
        p = 1 / (1 + np.exp((part @ ranker.weights)[:, None] - lost @ ranker.weights))
        slope += p.sum(1) @ part - p.sum(0) @ lost
    assert slope / (len(won) * len(lost)) == pytest.approx(1e-3 * ranker.weights, abs=1e-4)


def test_quality_of_odd_texts_and_missing_labels(spark):
    docs = documents(spark, ODD_TEXTS)
    for values in ([], [1] * 8, [None] * 8):
        rows = qr.score(docs, qr.train(docs, labels(spark, values, "quality"))).collect()
        assert len(rows) == len(ODD_TEXTS) and all(r.score == pytest.approx(0.5) for r in rows)
    texts = [prose(i, 60) if i % 2 else "## $$ %% " * 30 for i in range(40)]
    model = qr.train(documents(spark, texts), labels(spark, [i % 2 for i in range(40)], "quality"))
    rows = qr.score(documents(spark, [*ODD_TEXTS, *texts]), model).collect()
    assert all(0 <= r.score <= 1 for r in rows)
    assert all((r.score >= qr.CUT_SCORE) == (r.doc_id % 2 == 1) for r in rows if r.doc_id >= len(ODD_TEXTS))


def test_severity_grows_with_insults(spark):
    # Made-up insults for the test.
    texts = []
    for i in range(150):
        words = prose(i, 80).split()
        for k in range((0, 0, 0, 2, 5, 12)[i % 6]):
            words[k * 6] = ("grumf", "Blarg!", "snorkish")[k % 3]
        texts.append(" ".join(words))
    docs = documents(spark, texts)
    model = tx.train(docs, labels(spark, [int(i % 6 > 2) for i in range(100)], "toxic"))
    rows = tx.grade(documents(spark, [*texts, *ODD_TEXTS]), model).collect()
    held_out = [r for r in rows if 100 <= r.doc_id < 150]
    assert np.mean([r.toxic == (r.doc_id % 6 > 2) for r in held_out]) > 0.9
    mean = [np.mean([r.severity for r in held_out if r.doc_id % 6 == k]) for k in (0, 3, 4, 5)]
    assert mean == sorted(mean) and mean[-1] > mean[1] + 0.5
    assert all(r.severity == 0 and not r.toxic for r in rows if r.doc_id in (150, 151, 152))
    assert model.thresholds == sorted(model.thresholds)


def test_fitting_severity_takes_memory_for_used_features_only():
    rng, n, features = np.random.default_rng(3), 5000, 400
    doc, feature = np.repeat(np.arange(n), 4), rng.integers(0, features, 4 * n)
    toxic = np.bincount(doc, feature < 40, n) > 0
    tracemalloc.start()
    try:
        weights, bars = tx.fit(tx.FeatureUses(doc, feature, np.ones(4 * n)), features, np.full(n, 100), toxic, steps=50)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert most < n * features * 8 / 4
    assert weights[:40].min() > weights[40:features].max() and sorted(bars) == bars.tolist()


def test_severity_without_labels(spark):
    docs = documents(spark, ODD_TEXTS)
    for values in ([], [0] * 8):
        rows = tx.grade(docs, tx.train(docs, labels(spark, values, "toxic"))).collect()
        assert len(rows) == len(ODD_TEXTS) and all(r.severity == 0 and not r.toxic for r in rows)


def test_spelling_sums_over_all_segmentations():
    pieces = {p: math.log(q) for p, q in {b" ": 0.1, b"a": 0.2, b"b": 0.1, b"ab": 0.2, b" a": 0.1, b"ba": 0.1, ll.END: 0.2}.items()}

    def brute(word):
        text, total = b" " + word, 0.0
        for cuts in product((False, True), repeat=len(text) - 1):
            edges = [0, *(i + 1 for i, c in enumerate(cuts) if c), len(text)]
            parts = [text[a:b] for a, b in zip(edges, edges[1:])]
            if all(p in pieces for p in parts):
                total += math.exp(sum(pieces[p] for p in parts))
        return math.log(total * 0.2) if total else -math.inf

    words = [b"a", b"ab", b"abab", b"bbaab", b"abaabba", b"ax"]
    assert ll.spelling(words, pieces) == pytest.approx([brute(w) for w in words])


def test_spelling_uses_pieces_of_any_length():
    pieces = {b" international": math.log(0.5), b"-" * 64: math.log(0.25), ll.END: math.log(0.25)}
    words = [b"international", b"international" + b"-" * 128]
    assert ll.spelling(words, pieces) == pytest.approx([math.log(0.5 * 0.25), math.log(0.5 * 0.25**3)])


def test_rare_languages_have_a_part_of_their_own(spark, monkeypatch):
    monkeypatch.setattr(ll, "MOST_PARTS", 2)
    docs = spark.createDataFrame([(lang, True) for lang in "aaaabbbccd"], "lang string, training boolean")
    found = {(r.lang, r.part) for r in ll.corpus_parts(docs, "lang").collect()}
    assert found == {("a", 0), ("b", 1), ("c", 2), ("d", 2)}


def test_likelihood_of_documents(spark, monkeypatch):
    monkeypatch.setattr(ll, "FREQUENT_WORDS", 20)
    texts = [*(prose(i, 50).upper() for i in range(30)), *ODD_TEXTS]
    docs = documents(spark, texts).withColumn("training", fold(10) != 0)
    rows = {r.doc_id: r for r in ll.score(docs, os.environ["TOKENIZER_DIR"]).collect()}
    counts: dict[bytes, int] = {}
    tokens = {i: [*(t or "").encode().lower().split(), b""] for i, t in enumerate(texts)}
    for i, row in rows.items():
        for w in tokens[i] if row.training else ():
            counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    for i, row in rows.items():
        base = sum(math.log10((counts.get(w, 0) + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in tokens[i])
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens[i]), sum(w in counts for w in tokens[i]), total)
        assert row.base_score == pytest.approx(base) and -math.inf < row.score < 0
    assert len(rows) == len(texts) and rows[30].score == rows[31].score
    nothing = ll.score(docs.where("not training"), os.environ["TOKENIZER_DIR"]).collect()
    assert all(r.train_tokens == 0 and r.n_known == 0 and r.score > -math.inf for r in nothing)
    assert ll.score(docs.limit(0), os.environ["TOKENIZER_DIR"]).count() == 0
