"""Line formats, sketches against exact counts, resumption and the incremental merge."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from pyspark.sql import functions as F

from corank.operators.words import tokenize
from corank.plans import ingest, resume, sketches, upsert
from corank.plans.common_words import common_word_counts
from corank.plans.ingest import corpus_word_counts
from corank.sources.word_counts import classify_word_count_lines
from corank.sources.tables import read_table
from tests.conftest import duck_rows, reference_sql, same_rows


def test_word_count_line_rules(spark):
    # Made-up count lines for the test, most of them deliberately malformed.
    cases = {
        1: ("w\t+5", 5), 2: ("w\t05", 5), 3: ("w\t 7", None), 4: ("w\t3.0", None),
        5: ("w\t12x", None), 6: ("w\t9223372036854775808", None), 7: ("w\t\t5", None),
        8: ("w\tx\t5", None), 9: ("\t5", None), 10: ("no tab", None), 11: ("\"q\"\t-3", -3),
        12: ("w\t9223372036854775807", 9223372036854775807), 13: ("", None),
    }
    df = spark.createDataFrame([(k, v[0]) for k, v in cases.items()], "line_id long, line string")
    got = {r.line_id: (r["count"], r.reason) for r in classify_word_count_lines(df).collect()}
    for k, (_, count) in cases.items():
        parsed, reason = got[k]
        assert (reason is None) == (count is not None), k
        if reason is None:
            assert parsed == count, k
    assert got[6][1] == "count_out_of_range" and got[9][1] == "empty_word" and got[10][1] == "no_tab"


def test_distinct_word_estimate_within_five_percent(spark, medium_dir):
    est = {r.corpus: r.distinct_words_estimate for r in sketches.approx_distinct_words(spark, medium_dir).collect()}
    exact = dict(duck_rows(medium_dir, """
        WITH l AS (SELECT DISTINCT line_id, corpus, text FROM corpus_lines)
        SELECT corpus, count(DISTINCT w) FROM (
          SELECT corpus, unnest(regexp_extract_all(text, '[^ \\t\\n\\r\\f]+')) AS w FROM l) GROUP BY corpus"""))
    assert set(est) == set(exact)
    for corpus, n in exact.items():
        assert abs(est[corpus] - n) <= 0.05 * n


def test_heavy_words_band(spark, medium_dir):
    got = {(r.corpus, r.word): r.count_estimate for r in sketches.approx_heavy_words(spark, medium_dir).collect()}
    counts = [tuple(r) for r in corpus_word_counts(spark, medium_dir).collect()]
    totals: dict[str, int] = {}
    for corpus, _, n in counts:
        totals[corpus] = totals.get(corpus, 0) + n
    for corpus, word, n in counts:
        t = totals[corpus]
        if n >= 0.001 * t:
            assert (corpus, word) in got
            assert n <= got[(corpus, word)] <= n + 0.0005 * t
        if n < 0.0005 * t:
            assert (corpus, word) not in got


def test_score_percentiles_near_rank(spark, medium_dir):
    values = sorted(r.common_count for r in common_word_counts(spark, medium_dir).collect())
    n = len(values)
    found = sketches.approx_common_count_quantiles(spark, medium_dir).collect()
    assert [row.p for row in found] == list(sketches.SCORE_PERCENTILES)
    for row in found:
        target = math.ceil(row.p * n)
        allowed = {values[i - 1] for i in range(max(1, target - int(0.01 * n)), min(n, target + int(0.01 * n)) + 1)}
        assert row.value in allowed


def test_resumed_runs_equal_reference_sql(spark, odd_dir):
    got = [tuple(r) for r in resume.pagerank_resume(spark, odd_dir).collect()]
    ok, why = same_rows(got, duck_rows(odd_dir, reference_sql("pagerank_resume")))
    assert ok, why


def test_upsert_skips_lines_already_counted(spark, medium_dir):
    for cutoff in (dt.datetime(2026, 1, 20, tzinfo=dt.timezone.utc), dt.datetime(2026, 3, 20, tzinfo=dt.timezone.utc)):
        merged = upsert.word_counts_upsert(spark, medium_dir, cutoff)
        ok, why = same_rows([tuple(r) for r in merged.collect()], [tuple(r) for r in corpus_word_counts(spark, medium_dir).collect()])
        assert ok, why


def test_upsert_in_place_survives_a_failure(spark, scratch, monkeypatch):
    # Made-up lines for the test; line 2 arrives again in the new rows.
    schema = "line_id long, corpus string, text string"
    old = spark.createDataFrame([(1, "a", "x y"), (2, "a", "y")], schema)
    new = spark.createDataFrame([(2, "a", "y"), (3, "a", "y z")], schema)
    table = f"{scratch}/counts"
    upsert.run_word_counts_upsert(table, old, None)
    before = sorted(tuple(r) for r in upsert.read_word_counts(spark, table).collect())
    assert before == [("a", "x", 1), ("a", "y", 2)]

    write = upsert.write_table

    def fail_at_ids(df, path):
        if path.endswith("line_ids"):
            raise OSError("stopped between the two writes")
        write(df, path)

    monkeypatch.setattr(upsert, "write_table", fail_at_ids)
    with pytest.raises(OSError):
        upsert.run_word_counts_upsert(table, new, None)
    monkeypatch.undo()
    assert sorted(tuple(r) for r in upsert.read_word_counts(spark, table).collect()) == before
    for _ in range(2):  # the second time, every line is known already
        merged = upsert.run_word_counts_upsert(table, new, None)
        assert sorted(tuple(r) for r in merged.collect()) == [("a", "x", 1), ("a", "y", 3), ("a", "z", 1)]


def test_corpus_ingest_reports_dropped_copies(spark, medium_dir, scratch):
    dropped = ingest.run_corpus_ingest(spark, medium_dir, f"{scratch}/clean")
    raw = read_table(spark, medium_dir, "corpus_lines")
    assert dropped == raw.count() - raw.select("line_id").distinct().count()
    assert spark.read.parquet(f"{scratch}/clean").count() == raw.select("line_id").distinct().count()


def test_tokenize_positions_are_dense(spark, small_dir):
    toks = tokenize(read_table(spark, small_dir, "corpus_lines").select("line_id", "corpus", "text").distinct())
    gaps = toks.groupBy("line_id").agg(F.max("position").alias("m"), F.count(F.lit(1)).alias("n"))
    assert gaps.where(F.col("m") != F.col("n")).count() == 0


def test_runs_with_a_page_on_two_lines_are_rejected(spark):
    runs = spark.createDataFrame(
        [(1, 2, 3, 1, None), (2, 2, 3, 1, None), (3, 2, 3, 1, None)],
        "run_id long, n_pages long, iterations int, completed_steps int, stopped_at timestamp",
    )
    # Made-up snapshot lines for the test: run 2 names A twice, run 3 has only an invalid line.
    snaps = spark.createDataFrame(
        [
            (1, 1, 1, "A\t0.5\tB"), (2, 1, 1, "B\t0.5\tA"), (3, 1, 2, "A\t0.1"),
            (4, 2, 1, "A\t0.5\tB"), (5, 2, 1, "A\t0.4\tB"),
            (6, 3, 1, "A\tnot-a-number"),
        ],
        "line_id long, run_id long, step int, line string",
    )
    checks = {r.run_id: r.reason for r in resume.run_checks(runs, resume.last_complete_states(runs, snaps)).collect()}
    assert checks == {1: None, 2: "page_on_two_lines", 3: "no_valid_state_lines"}
    stepped = resume.step_runs_once(runs, snaps).collect()
    assert {r.run_id for r in stepped} == {1}
    ranks = {r.page: r.rank for r in stepped}
    assert ranks["A"] == pytest.approx(0.075 + 0.85 * 0.5) and ranks["B"] == pytest.approx(0.075 + 0.85 * 0.5)
    assert {r.step for r in stepped} == {2}
    resumed = {(r.run_id, r.page) for r in resume.resume_runs(runs, snaps).collect()}
    assert resumed == {(1, "A"), (1, "B")}


def test_sketches_on_odd_rows(spark, odd_dir):
    est = {r.corpus: r.distinct_words_estimate for r in sketches.approx_distinct_words(spark, odd_dir).collect()}
    exact = dict(duck_rows(odd_dir, """
        WITH l AS (SELECT DISTINCT line_id, corpus, text FROM corpus_lines)
        SELECT corpus, count(DISTINCT w) FROM (
          SELECT corpus, unnest(regexp_extract_all(text, '[^ \\t\\n\\r\\f]+')) AS w FROM l) GROUP BY corpus"""))
    for corpus, n in exact.items():
        assert abs(est[corpus] - n) <= 0.05 * n
    heavy = sketches.approx_heavy_words(spark, odd_dir).collect()
    assert all(r.count_estimate > 0 for r in heavy)
    quantiles = [r.value for r in sketches.approx_common_count_quantiles(spark, odd_dir).orderBy("p").collect()]
    assert len(quantiles) == len(sketches.SCORE_PERCENTILES) and quantiles == sorted(quantiles)
