"""Streaming jobs: arrival in several files, re-delivered copies, and restart after a stop."""

from __future__ import annotations

import datetime as dt

import pytest

from corank.operators.words import remove_stopwords, tokenize, word_counts
from corank.plans import continued
from corank.plans.pagerank import pagerank_ranks, parse_graph
from corank.sources.adjacency import adjacency_from_lines
from corank.sources.stopwords import fixed_word_list
from corank.streaming.adjacency import AdjacencyUpkeep, run_adjacency_upkeep
from corank.streaming.corpus import (
    common_word_stream,
    keep_current,
    run_corpus_ingest_stream,
    watermarked_hourly_word_count_stream,
    word_count_stream,
)
from corank.streaming.sinks import latest_rows, read_batches

LINE_SCHEMA = (
    "line_id long, corpus string, file_path string, line_no long, text string, "
    "written_at timestamp, arrived_at timestamp"
)
T0 = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)


def line(i, corpus, text, hours=0, late_days=0):
    written = T0 + dt.timedelta(hours=hours)
    return (i, corpus, f"/{corpus}/f.txt", i, text, written, written + dt.timedelta(days=late_days))


BATCHES = [
    [line(1, "a", "x y the", 1), line(2, "b", "y z", 1), line(3, "a", None, 2)],
    [line(1, "a", "x y the", 1), line(4, "b", "x x", 3), line(5, "a", "  ", 3)],
    [line(6, "a", "z x", 30, late_days=2), line(2, "b", "y z", 1), line(7, "b", "the z", 40)],
]


def write_arrivals(spark, folder, batches):
    for k, rows in enumerate(batches):
        spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/arrival={k}"
        )


def stream_of(spark, folder):
    return (
        spark.readStream.schema(LINE_SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )


def batch_counts(spark, batches, stop):
    rows = {r[0]: r for rows in batches for r in rows}
    df = spark.createDataFrame(list(rows.values()), LINE_SCHEMA)
    return sorted(tuple(r) for r in word_counts(remove_stopwords(tokenize(df), stop)).collect())


def test_word_counts_survive_restart_without_double_counting(spark, scratch):
    stop = fixed_word_list(spark, ["the"])
    source, table, checkpoint = f"{scratch}/in", f"{scratch}/table", f"{scratch}/ck"
    write_arrivals(spark, source, BATCHES[:2])
    keep_current(word_count_stream(stream_of(spark, source), stop), table, checkpoint)
    write_arrivals(spark, f"{source}/later", BATCHES[2:])
    keep_current(word_count_stream(stream_of(spark, source), stop), table, checkpoint)
    current = latest_rows(read_batches(spark, table, "corpus string, word string, occurrences bigint"), ["corpus", "word"])
    assert sorted(tuple(r) for r in current.collect()) == batch_counts(spark, BATCHES, stop)


def test_common_words_stream_counts_only_grow(spark, scratch):
    source, table, checkpoint = f"{scratch}/in", f"{scratch}/table", f"{scratch}/ck"
    write_arrivals(spark, source, BATCHES)
    keep_current(common_word_stream(stream_of(spark, source), "a", "b", None), table, checkpoint)
    batches = read_batches(spark, table, "word string, count1 bigint, count2 bigint")
    history = sorted((r.word, r.batch_id, r.count1, r.count2) for r in batches.collect())
    for (w1, _, a1, b1), (w2, _, a2, b2) in zip(history, history[1:]):
        if w1 == w2:
            assert a2 >= a1 and b2 >= b1
    current = {r.word: (r.count1, r.count2) for r in latest_rows(batches, ["word"]).collect()}
    assert current["x"] == (2, 2) and current["z"] == (1, 2) and current["y"] == (1, 1)


def test_ingest_stream_keeps_one_row_per_line(spark, scratch):
    source = f"{scratch}/in"
    write_arrivals(spark, source, BATCHES[:1])
    run_corpus_ingest_stream(stream_of(spark, source), f"{scratch}/table", f"{scratch}/ck")
    write_arrivals(spark, f"{source}/later", BATCHES[1:])
    run_corpus_ingest_stream(stream_of(spark, source), f"{scratch}/table", f"{scratch}/ck")
    ids = sorted(r.line_id for r in spark.read.parquet(f"{scratch}/table").collect())
    assert ids == [1, 2, 3, 4, 5, 6, 7]


def test_watermark_drops_lines_written_long_before_the_stream_progress(spark, scratch):
    source = f"{scratch}/in"
    # Made up for the test: a line written two days before the newest one arrives last.
    late = [[line(20, "a", "old", 0)]]
    write_arrivals(spark, source, [[line(10, "a", "new", 72)], [line(11, "a", "newer", 80)]])
    write_arrivals(spark, f"{source}/z", late)
    keep_current(
        watermarked_hourly_word_count_stream(stream_of(spark, source), None), f"{scratch}/t", f"{scratch}/ck"
    )
    words = {r.word for r in read_batches(spark, f"{scratch}/t", "corpus string, hour timestamp, word string, occurrences bigint").collect()}
    assert {"new", "newer"} <= words and "old" not in words


ADJ_SCHEMA = "line_id long, file_path string, line string, fetched_at timestamp"


def test_adjacency_upkeep_merges_in_line_order_whatever_the_arrival(spark, scratch):
    # Made-up lines for the test; line 9 is deliberately malformed.
    rows = [
        [(5, "f", "A\tC", T0), (1, "f", "B\tA", T0)],
        [(2, "f", "A\tB\tB", T0), (9, "f", "\tbad", T0), (1, "f", "B\tA", T0)],
        [(3, "f", "C", T0)],
    ]
    source = f"{scratch}/in"
    for k, batch in enumerate(rows):
        spark.createDataFrame(batch, ADJ_SCHEMA).coalesce(1).write.parquet(f"{source}/arrival={k}")
    stream = (
        spark.readStream.schema(ADJ_SCHEMA).option("maxFilesPerTrigger", 1)
        .option("recursiveFileLookup", "true").parquet(source).dropDuplicates(["line_id"])
    )
    upkeep = AdjacencyUpkeep(f"{scratch}/tables", rank=True)
    run_adjacency_upkeep(stream, upkeep, f"{scratch}/ck")
    table = {r.page: r.links for r in upkeep.page_table(spark).collect()}
    all_rows = spark.createDataFrame([r for b in rows for r in b], ADJ_SCHEMA)
    assert table == {r.page: r.links for r in adjacency_from_lines(all_rows).collect()}
    assert table["A"] == ["B", "B", "C"]
    assert [r.reason for r in upkeep.quarantined(spark).collect()] == ["leading_whitespace"]
    ranks = {r.page: r.rank for r in upkeep.current_ranks(spark).collect()}
    expected = {r.page: r.rank for r in pagerank_ranks(parse_graph(all_rows)).collect()}
    assert ranks.keys() == expected.keys() and all(abs(ranks[p] - expected[p]) < 1e-12 for p in ranks)


def test_adjacency_upkeep_resumes_after_a_stop(spark, scratch):
    # Made-up lines for the test; line 4 repeats line 1 in a later arrival.
    first = [[(1, "f", "A\tB", T0), (3, "f", "B\tA\tC", T0)], [(2, "f", "A\tC", T0)]]
    later = [[(4, "f", "A\tB", T0), (1, "f", "A\tB", T0), (5, "f", "C\tA", T0)]]
    source = f"{scratch}/in"
    for k, batch in enumerate(first):
        spark.createDataFrame(batch, ADJ_SCHEMA).coalesce(1).write.parquet(f"{source}/arrival={k}")

    def stream():
        return (
            spark.readStream.schema(ADJ_SCHEMA).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(source).dropDuplicates(["line_id"])
        )

    upkeep = AdjacencyUpkeep(f"{scratch}/tables")
    run_adjacency_upkeep(stream(), upkeep, f"{scratch}/ck")
    assert {r.page: r.links for r in upkeep.page_table(spark).collect()} == {"A": ["B", "C"], "B": ["A", "C"]}
    spark.createDataFrame(later[0], ADJ_SCHEMA).coalesce(1).write.parquet(f"{source}/arrival=9")
    run_adjacency_upkeep(stream(), upkeep, f"{scratch}/ck")
    table = {r.page: (r.links, r.n_links) for r in upkeep.page_table(spark).collect()}
    assert table == {"A": (["B", "C", "B"], 3), "B": (["A", "C"], 2), "C": (["A"], 1)}


def test_stopped_refresh_goes_on_from_its_last_state(spark, scratch, monkeypatch):
    # Made-up lines for the test; the write of the fourth step's state fails once.
    rows = [(1, "f", "A\tB\tC", T0), (2, "f", "B\tA", T0), (3, "f", "C\tA\tX", T0), (9, "f", " bad", T0)]
    lines = spark.createDataFrame(rows, ADJ_SCHEMA)
    upkeep = AdjacencyUpkeep(f"{scratch}/tables", states=True)
    write, written = continued.write_rank_state, []

    def fail_once(state, path):
        if "step=4" in path and len(written) == 4:
            written.append(None)
            raise OSError("stopped")
        written.append(path.rpartition("=")[2])
        write(state, path)

    monkeypatch.setattr(continued, "write_rank_state", fail_once)
    with pytest.raises(OSError):
        upkeep(lines, 0)
    upkeep(lines, 0)
    assert written == ["0", "1", "2", "3", None, *map(str, range(4, 11))]
    states = upkeep.current_states(spark).collect()
    assert {(r.step, r.page) for r in states} == {(s, p) for s in range(11) for p in "ABCX"} - {(0, "X")}
    assert {r.n_pages for r in states} == {3} and {tuple(r.links) for r in states if r.page == "X"} == {()}
    ranks = {r.page: r.rank for r in pagerank_ranks(parse_graph(lines)).collect()}
    assert all(abs(r.rank - ranks[r.page]) < 1e-12 for r in states if r.step == 10)
    assert upkeep.quarantined(spark).count() == 1
