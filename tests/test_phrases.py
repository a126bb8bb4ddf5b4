"""Frequent phrases against a count of every phrase in plain Python."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from corank.functions.text import tokens
from corank.operators import phrases
from corank.operators.phrases import distinct_token_lines, frequent_phrases
from corank.plans import usage
from corank.sources.corpus import corpus_lines


def all_phrases(rows, share, longest=1000):
    """Every frequent phrase that has no longer one with as many occurrences.

    There must be none of ``longest`` words.
    """
    counts, totals = Counter(), Counter()
    for corpus, words in rows:
        totals[corpus] += len(words)
        counts.update((corpus, tuple(words[a:b])) for a in range(len(words)) for b in range(a + 2, min(len(words), a + longest) + 1))
    inside = {
        (corpus, part) for (corpus, p), n in counts.items() for part in (p[1:], p[:-1]) if counts[corpus, part] == n
    }
    return {
        key: n for key, n in counts.items() if n >= 2 and share * n >= totals[key[0]] and key not in inside
    }


@pytest.mark.parametrize("share", [40, 10_000])
def test_phrases_equal_a_full_count(spark, share):
    rng = random.Random(share)
    passage = [f"p{i}" for i in range(37)]
    texts = [rng.choices("abcdefgh", [9, 5, 3, 2, 1, 1, 1, 1], k=rng.randint(0, 12)) for _ in range(120)]
    texts += [["x", *passage, "y"], [*passage, "z"], passage[3:30], ["a"] * 9, passage, passage, ["a", "b"] * 10, []]
    rows = [(i, "uv"[i % 3 == 0], " \t".join(words)) for i, words in enumerate(texts)] + [(999, "u", None)]
    lines = distinct_token_lines(spark.createDataFrame(rows, "line_id long, corpus string, text string")).checkpoint()
    found = frequent_phrases(lines, share).collect()
    expected = all_phrases([(c, (t or "").split()) for _, c, t in rows], share)
    assert {(r.corpus, tuple(r.tokens)): r.occurrences for r in found} == expected
    assert len(found) == len(expected) > 10


def test_phrases_of_nothing(spark):
    none = spark.createDataFrame([], "line_id long, corpus string, text string")
    assert frequent_phrases(distinct_token_lines(none), 10).count() == 0


def test_phrases_of_the_table(spark, odd_dir):
    found = usage.frequent_phrases(spark, odd_dir).collect()
    stop = {r.word for r in usage.stopwords_for(spark, odd_dir, "sw4").words.collect()}
    lines = [(r.corpus, r.words or []) for r in corpus_lines(spark, odd_dir).select("corpus", tokens("text").alias("words")).collect()]
    everything = all_phrases(lines, 10_000, longest=5)
    assert max(len(phrase) for _, phrase in everything) < 5
    expected = {(c, " ".join(p)): (len(p), n) for (c, p), n in everything.items() if set(p) - stop}
    assert {(r.corpus, r.phrase): (r.words, r.occurrences) for r in found} == expected
    assert len(found) == len(expected) > 100


def test_only_frequent_words_are_paired(spark):
    rows = [(i, "u", f"the end of{i} r{i} s{i} t{i}") for i in range(50)]
    lines = distinct_token_lines(spark.createDataFrame(rows, "line_id long, corpus string, text string")).checkpoint()
    least = spark.createDataFrame([("u", 2)], "corpus string, least long")
    pairs = phrases.word_pairs(phrases.named_words(lines, least)).collect()
    assert [(r.line, r.place) for r in sorted(pairs)] == [(i, 0) for i in range(50)]
    assert len({r.name for r in pairs}) == 1 and len({r.after for r in pairs}) == 50
