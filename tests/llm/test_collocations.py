"""Collocations against a brute-force count."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from corank.llm import collocations as co
from tests.llm.rows import ODD_TEXTS, SYLLABLES, documents


def brute(rows, least, longest, top):
    counts, words = Counter(), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = re.findall("[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            for size in range(1, longest + 1):
                for i in range(len(found) - size + 1):
                    counts[lang or "und", tuple(found[i : i + size])] += 1
    frequent = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= least}
    kept = []
    for (lang, phrase), a in frequent.items():
        holders = [
            b for (other, longer), b in frequent.items()
            if other == lang and len(longer) > len(phrase)
            and any(longer[i : i + len(phrase)] == phrase for i in range(len(longer)))
        ]
        if any(100 * b >= 50 * a for b in holders):
            continue
        cuts = []
        for k in range(1, len(phrase)):
            left, right = counts[lang, phrase[:k]], counts[lang, phrase[k:]]
            cuts.append((1_000_000 * a * a // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        kept.append((lang, -score, -a, " ".join(phrase).encode(), left, right))
    ranks = Counter()
    for lang, score, a, phrase, left, right in sorted(kept):
        ranks[lang] += 1
        if ranks[lang] <= top:
            yield lang, ranks[lang], phrase.decode(), -a, left, right, words[lang], -score


def texts(seed, number):
    rng = random.Random(seed)
    made = [*SYLLABLES, "ÉTÉ", "été", "Ka", "zé-lo"]
    fixed = ["ka lo mi", "new york city", "Sa\tti", "vo vo vo vo"]
    for _ in range(number):
        parts = [rng.choice(fixed) if rng.random() < 0.2 else rng.choice(made) for _ in range(rng.randint(1, 60))]
        yield "".join(p + rng.choice([" ", " ", "  ", "\t", ". ", ",", "\n", "\x0b", " ! "]) for p in parts)


@pytest.mark.parametrize(("longest", "task_runs", "top"), [(3, 4_000_000, 2000), (4, 500, 7), (2, 1, 5)])
def test_collocations_equal_brute_force(spark, monkeypatch, longest, task_runs, top):
    monkeypatch.setattr(co, "TASK_RUNS", task_runs)
    monkeypatch.setattr(co, "CHUNK_BYTES", 700)
    monkeypatch.setattr(co, "COMMON", 30)
    rows = [(["en", "de", None, "und"][i % 4], t) for i, t in enumerate([*texts(1, 160), *ODD_TEXTS])]
    docs = spark.createDataFrame([(i, *r, 7, "x") for i, r in enumerate(rows)], "doc_id long, lang string, text string, count int, phrase string")
    found = [tuple(r) for r in co.collocations(docs.repartition(5), 10, longest, top).collect()]
    expected = list(brute(rows, 10, longest, top))
    assert sorted(found) == sorted(expected) and len(found) > 10
    assert {r[0] for r in found} == {"en", "de", "und"}


def test_summaries_lose_no_frequent_hash():
    rng = np.random.default_rng(3)
    hashes = np.concatenate([rng.integers(0, 1 << 32, 40_000), np.repeat(rng.integers(0, 1 << 32, 50), 10)]).astype(np.uint32)
    rng.shuffle(hashes)
    summary = co.Summary(len(hashes) // 10 + 1)
    for part in np.array_split(hashes, 37):
        summary.merge(*co._counted(part))
        assert len(summary.hashes) <= summary.capacity
    values, counts = np.unique(hashes, return_counts=True)
    assert 0 < summary.lost < 10
    assert set(values[counts >= 10].tolist()) <= set(summary.frequent(10).tolist())


def test_scores_are_exact(spark):
    rows = [(10**14 + 7, 10**14 + 9, 10**15 - 1), (3, 7, 9), (10**15 - 1, 10**15 - 1, 10**15 - 1)]
    table = spark.createDataFrame(rows, "a long, l long, r long")
    found = [r[0] for r in table.select(co._score(F.col("a"), F.col("l"), F.col("r"))).collect()]
    assert found == [1_000_000 * a * a // (left * right) for a, left, right in rows]


def test_without_phrases(spark):
    docs = documents(spark, [*ODD_TEXTS, "a b"]).withColumn("lang", F.lit("en"))
    assert co.collocations(docs).count() == 0
    assert co.collocations(docs.limit(0)).count() == 0


def test_registered_query_on_odd_tables(spark, odd_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("lang", "text").collect()]
    found = [tuple(r) for r in co.document_collocations(spark, odd_dir).collect()]
    assert sorted(found) == sorted(brute(rows, 10, 3, 2000))
