"""Bursts, spellings and heavy words against plain Python."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import Counter

from corank.operators.usage import bursts, forms
from corank.streaming.heavy_words import HeavyWords, keep_heavy_words
from tests.test_streaming import LINE_SCHEMA, line, stream_of, write_arrivals

DAY = dt.date(2026, 1, 1)


def best_runs(counts, totals):
    """The runs of the best of all choices of raised days: (first, last, occurrences, strength)."""
    n, p = len(totals), sum(counts) / sum(totals)
    if p >= 0.5 or not p:
        return []
    gains = [r * math.log(2) + (d - r) * math.log((1 - 2 * p) / (1 - p)) for r, d in zip(counts, totals)]
    best = None
    for raised in itertools.product((0, 1), repeat=n):
        runs = [list(g) for on, g in itertools.groupby(range(n), raised.__getitem__) if on]
        value = sum(gains[i] for run in runs for i in run) - len(runs) * math.log(n)
        if best is None or (value, -sum(raised)) > best[0]:
            best = (value, -sum(raised)), runs
    return [(r[0], r[-1], sum(counts[i] for i in r), sum(gains[i] for i in r)) for r in best[1]]


def test_bursts_are_the_best_of_all_choices(spark):
    rng = random.Random(5)
    rows, expected = [], {}
    for corpus in "abcdef":
        days = sorted(rng.sample(range(30), 9))
        words = {w: [rng.choice((0, 0, 0, 1, 2, 9, 30)) for _ in days] for w in "uvwxyz"}
        words["common"] = [rng.randint(20, 60) for _ in days]
        totals = [sum(c[i] for c in words.values()) for i in range(len(days))]
        for word, counts in words.items():
            rows += [(corpus, word, DAY + dt.timedelta(d), c) for d, c in zip(days, counts) if c]
            for first, last, n, strength in best_runs(counts, totals):
                expected[corpus, word, DAY + dt.timedelta(days[first])] = (DAY + dt.timedelta(days[last]), n, round(strength, 6))
    found = bursts(spark.createDataFrame(rows, "corpus string, word string, day date, occurrences long")).collect()
    assert len(expected) > 10 and any(last > first for (_, _, first), (last, _, _) in expected.items())
    assert {(r.corpus, r.word, r.first_day): (r.last_day, r.occurrences, round(r.strength, 6)) for r in found} == expected
    assert len(found) == len(expected)


def test_bursts_of_nothing(spark):
    assert bursts(spark.createDataFrame([], "corpus string, word string, day date, occurrences long")).collect() == []


def test_forms_of_a_word(spark):
    same = [("the", 5), ("The", 5), ("(THE", 1), ("the,", 2)]
    accents = [("für", 1), ("für", 3), ("FÜR!", 1)]
    others = [("fur", 4), ("Straße", 1), ("STRASSE", 2), ("its", 1), ("it's", 1), ("...", 2), ("!", 1)]
    rows = [("a", w, n) for w, n in same + accents + others] + [("b", "The", 1)]
    found = {(r.corpus, r.form): (r.occurrences, r.word, r.word_occurrences)
             for r in forms(spark.createDataFrame(rows, "corpus string, word string, occurrences long")).collect()}
    assert len(found) == len(rows)
    assert {found["a", w][1:] for w, _ in same} == {("The", 13)}
    assert {found["a", w][1:] for w, _ in accents} == {("für", 5)}
    assert found["a", "fur"] == (4, "fur", 4) and found["b", "The"] == (1, "The", 1)
    assert found["a", "Straße"] == (1, "STRASSE", 3)
    assert [found["a", w][1] for w in ("its", "it's", "...", "!")] == ["its", "it's", "...", "!"]


def test_heavy_words_keep_their_bounds_over_a_restart(spark, scratch):
    rng, counters, share = random.Random(2), 40, 0.05
    words = ["often", "Often"] * 60 + ["some"] * 30 + [f"w{i}" for i in range(400)]
    batches = [[line(i, "ab"[i % 2], " ".join(rng.choices(words, k=60))) for i in range(30)] for _ in range(4)]
    heavy = HeavyWords(f"{scratch}/summary", None, counters)
    assert heavy.current(spark).collect() == []
    write_arrivals(spark, f"{scratch}/in/first", batches[:2])
    keep_heavy_words(stream_of(spark, f"{scratch}/in"), heavy, f"{scratch}/ck")
    write_arrivals(spark, f"{scratch}/in/later", batches[2:])
    keep_heavy_words(stream_of(spark, f"{scratch}/in"), heavy, f"{scratch}/ck")
    for number in (2, 3):
        rows = spark.read.parquet(heavy.path(number)).groupBy("corpus", "batch_id").count().collect()
        assert {r.batch_id for r in rows} == {number} and all(r["count"] <= counters + 1 for r in rows)

    counts = Counter((r[1], w) for b in batches for r in b for w in r[4].split())
    totals = Counter()
    for (corpus, _), n in counts.items():
        totals[corpus] += n
    found = {(r.corpus, r.word): r.count_estimate for r in heavy.current(spark, share).collect()}
    assert {k for k, n in counts.items() if n >= share * totals[k[0]]} <= set(found)
    assert all(counts[k] <= n <= counts[k] + totals[k[0]] / counters for k, n in found.items())


def test_a_repeated_batch_counts_once(spark, scratch):
    heavy = HeavyWords(scratch, None)
    rows = [spark.createDataFrame([line(i, "a", text)], LINE_SCHEMA) for i, text in enumerate(["x x y", "x", "z"])]
    for number in (0, 1, 1, 2, 2):
        heavy(rows[number], number)
    assert {r.word: r.count_estimate for r in heavy.current(spark).collect()} == {"x": 3, "y": 1, "z": 1}
