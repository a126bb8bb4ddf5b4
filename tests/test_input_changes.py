"""Results follow the input: changed tables, odd numbers and stopped runs."""

from __future__ import annotations

import datetime as dt

import pytest

from corank import session
from corank.functions.numbers import jvm_double, strict_long
from corank.operators import graph as g
from corank.operators.components import connected_components
from corank.plans import common_words, continued, contrasts, pagerank, profiles, resume, sketches
from corank.sources.sinks import read_written_lines, write_lines
from corank.streaming.corpus import hourly_word_count_stream

UTC = dt.timezone.utc


def write_lines_table(spark, base, lines):
    rows = [(i, "f", line, dt.datetime(2026, 1, 1 + i, tzinfo=UTC)) for i, line in enumerate(lines)]
    frame = spark.createDataFrame(rows, "line_id long, file_path string, line string, fetched_at timestamp")
    frame.write.mode("overwrite").parquet(f"{base}/adjacency_lines.parquet")


def cached(spark):
    return spark.sparkContext._jsc.getPersistentRDDs().size()


def test_rewritten_table_gives_new_results(spark, scratch):
    spark.catalog.clearCache()
    before = cached(spark)
    for lines in (["A\tB", "B"], ["A\tB", "B", "C\tD", "D\tA"]):
        write_lines_table(spark, scratch, lines)
        assert pagerank.adjacency_ingest(spark, scratch).count() == len(lines)
        assert pagerank.pagerank_job(spark, scratch).count() == len(lines)
        assert profiles.graph_summary(spark, scratch).first().n_pages == len(lines)
        assert pagerank.pagerank_converged(spark, scratch).count() == len(lines)
    assert cached(spark) == before


def test_nothing_stays_cached_after_an_error(spark, scratch):
    write_lines_table(spark, scratch, ["A\tB", "B\tA"])
    spark.catalog.clearCache()
    before = cached(spark)

    def fail(step, ranks):
        raise OSError("disk full")

    with pytest.raises(OSError):
        pagerank.pagerank_ranks(pagerank.load_graph(spark, scratch), on_step=fail)
    assert cached(spark) == before


def test_too_few_steps_to_converge_raise(spark, scratch):
    write_lines_table(spark, scratch, ["A\tB\tC", "B\tA", "C\tB"])
    parsed = pagerank.load_graph(spark, scratch)
    with g.link_graph(parsed.pages, parsed.edges, g.rank_base(3)) as graph:
        with pytest.raises(RuntimeError, match="did not converge"):
            g.converge_ranks(graph, g.start_ranks(graph, parsed.pages), max_iterations=5)


def test_numbers_with_line_breaks_or_without_bounds(spark):
    texts = ["5", "5\r", "5\n", "+5", "NaN", "Infinity", "-Infinity", "1.2E-4"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(strict_long("t"), jvm_double("t")).collect()
    assert [r[0] for r in rows] == [5, None, None, 5, None, None, None, None]
    assert [r[1] for r in rows][4:] == [None, None, None, 1.2e-4]


def write_corpus(spark, base, rows, entries=("the",)):
    at = dt.datetime(2026, 1, 5, 10, 40, tzinfo=UTC)
    lines = [(i, corpus, "f", i, text, at, at) for i, (corpus, text) in enumerate(rows)]
    schema = "line_id long, corpus string, file_path string, line_no long, text string, written_at timestamp, arrived_at timestamp"
    spark.createDataFrame(lines, schema).write.parquet(f"{base}/corpus_lines.parquet")
    stop = [(i, "sw4", word, i) for i, word in enumerate(entries)]
    spark.createDataFrame(stop, "entry_id long, list_name string, word string, line_no int").write.parquet(f"{base}/stopword_lines.parquet")


def test_corpora_without_tokens_are_reported(spark, scratch):
    write_corpus(spark, scratch, [("a", "the x x"), ("a", None), ("b", None), ("b", " ")])
    estimates = {r.corpus: r.distinct_words_estimate for r in sketches.approx_distinct_words(spark, scratch).collect()}
    assert estimates == {"a": 2.0, "b": 0.0}
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        try:
            totals = {tuple(r) for r in profiles.corpus_token_totals(spark, scratch).collect()}
        finally:
            spark.conf.unset("spark.sql.ansi.enabled")
        assert totals == {("a", 2, 1, 3, 2, 2, 1), ("b", 2, 2, 0, 0, 0, 0)}


def test_stopword_report_has_no_size_limit(spark, scratch):
    entries = [f"w{i}" for i in range(100_001)]
    write_corpus(spark, scratch, [("a", "w7 w7 x"), ("b", None)], entries)
    hits = profiles.stopword_hits(spark, scratch)
    assert hits.count() == 2 * len(entries)
    assert [tuple(r) for r in hits.where("removed > 0").collect()] == [("a", "w7", 2)]


def test_hours_are_utc_in_any_time_zone(spark, scratch):
    write_corpus(spark, scratch, [("a", "x")])
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        counts = hourly_word_count_stream(spark.read.parquet(f"{scratch}/corpus_lines.parquet"), None)
        assert counts.selectExpr("unix_seconds(hour) % 3600").first()[0] == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_written_lines_are_read_in_order(spark, scratch):
    lines = [(i, f"{i:05d}" + "x" * (2000 if i > 700 else 0)) for i in range(1000)]
    ordered = spark.createDataFrame(lines, "i long, line string").repartitionByRange(5, "i").sortWithinPartitions("i")
    write_lines(ordered, f"{scratch}/out")
    assert [r.value for r in read_written_lines(spark, f"{scratch}/out").collect()] == [line for _, line in lines]


def test_existing_outputs_stop_a_job_before_it_works(spark, scratch):
    write_corpus(spark, scratch, [("a", "x"), ("b", "x")])
    spark.range(1).write.parquet(f"{scratch}/ranking")
    with pytest.raises(FileExistsError):
        common_words.run_common_words_job(spark, scratch, f"{scratch}/counts", f"{scratch}/ranking", "a", "b")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.text(f"{scratch}/counts")


def test_continued_run_equals_an_uninterrupted_one(spark, scratch):
    write_lines_table(spark, scratch, ["A\tB\tC", "B\tA", "C\tB\tX", "D"])
    expected = {r.page: r.rank for r in pagerank.pagerank_job(spark, scratch).collect()}
    got = {r.page: r.rank for r in continued.pagerank_continue_run(spark, scratch).collect()}
    assert got.keys() == expected.keys() and all(abs(got[p] - expected[p]) < 1e-12 for p in got)


def test_state_cut_off_while_written_is_ignored(spark, scratch):
    write_lines_table(spark, scratch, ["A\tB", "B\tA\tC"])
    continued.start_run(spark, scratch, f"{scratch}/run", 2)
    # A made-up broken state: lines, but no mark that the step was written to the end.
    hadoop = spark._jvm.org.apache.hadoop.fs
    write_lines(spark.createDataFrame([("A\t99\tB",)], "line string"), f"{scratch}/run/step=3")
    mark = hadoop.Path(f"{scratch}/run/step=3/_SUCCESS")
    mark.getFileSystem(spark._jsc.hadoopConfiguration()).delete(mark, False)
    ranking = continued.continue_pagerank_job(spark, f"{scratch}/run", f"{scratch}/ranking")
    got = [line.value.split("\t") for line in ranking.collect()]
    expected = pagerank.pagerank_job(spark, scratch).collect()
    assert [page for _, page in got] == [r.page for r in expected]
    assert all(abs(float(rank) - r.rank) < 1e-12 for (rank, _), r in zip(got, expected))


def test_run_whose_description_was_cut_off_begins_again(spark, scratch):
    write_lines_table(spark, scratch, ["A\tB", "B\tA\tC"])
    # A made-up broken attempt: the folder is there, but nothing was written to the end.
    hadoop = spark._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(f"{scratch}/run/run")
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)
    with pytest.raises(FileNotFoundError):
        continued.continue_run(spark, f"{scratch}/run")
    continued.start_run(spark, scratch, f"{scratch}/run", 3)
    got = {r.page: r.rank for r in continued.continue_run(spark, f"{scratch}/run").collect()}
    assert got == pytest.approx({r.page: r.rank for r in pagerank.pagerank_job(spark, scratch).collect()})
    assert {r.step for r in continued.written_states(spark, f"{scratch}/run").collect()} == set(range(11))


def test_resumed_runs_resume_again_from_their_own_states(spark, scratch):
    runs = [("r", 3, 10, 4), ("s", 2, 6, 5)]
    lines = [(1, "r", 4, "A\t1.0\tB\tX"), (2, "r", 4, "B\t0.5\tA"), (3, "r", 4, "C\t0.2"), (4, "s", 5, "A\t1.0\tB"), (5, "s", 5, "B\t2.0")]
    schema = "run_id string, n_pages long, iterations int, completed_steps int"
    given = spark.createDataFrame(lines, "line_id long, run_id string, step int, line string")
    whole = resume.resume_runs(spark.createDataFrame(runs, schema), given, state_dir=f"{scratch}/states").collect()
    states = resume.new_states(spark, f"{scratch}/states")
    ids = [r.line_id for r in states.collect()]
    assert len(ids) == len(set(ids)) and min(ids) > 5
    stopped = spark.createDataFrame([("r", 3, 10, 7), ("s", 2, 6, 6)], schema)
    again = resume.resume_runs(stopped, states).collect()
    assert {(r.run_id, r.page): r.rank for r in again} == pytest.approx({(r.run_id, r.page): r.rank for r in whole})


def test_rank_changes_between_two_states(spark, scratch):
    write_lines_table(spark, scratch, ["A\tB", "B\tA", "C\tA"])
    rows = contrasts.page_rank_changes(spark, scratch, dt.datetime(2026, 1, 3, tzinfo=UTC)).collect()
    found = {r.page: r for r in rows}
    after = {r.page: r.rank for r in pagerank.pagerank_job(spark, scratch).collect()}
    assert {p: r.rank_after for p, r in found.items()} == pytest.approx(after)
    assert found["C"].rank_before is None and found["C"].growth is None and found["A"].rank_before > 0
    same = contrasts.page_rank_changes(spark, scratch, dt.datetime(2027, 1, 1, tzinfo=UTC)).collect()
    assert all(r.growth == pytest.approx(1) for r in same)


def test_components_of_chains_stars_and_lone_pages(spark, scratch):
    chain = [f"p{i:03d}\tp{i + 1:03d}" for i in range(60)]
    write_lines_table(spark, scratch, [*chain[:25], *chain[25:28], "hub\ta\tb\tc", "lone\tlone", "quiet"])
    rows = {r.page: (r.component, r.component_pages) for r in contrasts.link_components(spark, scratch).collect()}
    expected = {f"p{i:03d}": ("p000", 29) for i in range(29)} | {p: ("a", 4) for p in ("hub", "a", "b", "c")}
    assert rows == expected | {"lone": ("lone", 1), "quiet": ("quiet", 1)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_components_with_crowded_centres(spark, monkeypatch):
    monkeypatch.setattr(session, "CROWDED_KEY", 5)
    edges = [(100, i) for i in range(10, 30)] + [(i, i + 1) for i in range(40, 60)] + [(29, 1), (60, 200), (300, 300)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {1: 1, 100: 1} | {i: 1 for i in range(10, 30)} | {i: 40 for i in range(40, 61)} | {200: 40, 300: 300}
    rows = spark.createDataFrame([(k, i) for k, n in ((1, 7), (2, 2)) for i in range(n)], "k int, i int")
    values = spark.createDataFrame([(1, 7, "x"), (2, 2, "y")], "k int, number long, v string")
    joined = session.join_values(rows, values, "k", "number").collect()
    assert sorted((r.k, r.i, r.v) for r in joined) == [*((1, i, "x") for i in range(7)), (2, 0, "y"), (2, 1, "y")]
