"""Reading and writing the tab-separated text formats end to end."""

from __future__ import annotations

import glob

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from corank.plans.common_words import rank_common_words
from corank.plans.pagerank import pagerank_ranks, parse_graph, run_pagerank_job
from corank.sources.adjacency import read_adjacency_file
from corank.sources.corpus import read_text_corpus
from corank.sources.stopwords import read_stopword_file


def write_text(path, lines):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def test_common_words_from_text_files(spark, scratch):
    write_text(f"{scratch}/left.txt", ["the cat sat on the mat", "The cat  saw\tthe dog", "", "cat dog, bird"])
    write_text(f"{scratch}/right.txt", ["the dog and the cat", "The dog sat on a cat", "dog bird,"])
    write_text(f"{scratch}/sw4.txt", ["the", "on", "a", "and"])
    lines = read_text_corpus(spark, f"{scratch}/left.txt", "l").unionByName(
        read_text_corpus(spark, f"{scratch}/right.txt", "r")
    )
    stop = read_stopword_file(spark, f"{scratch}/sw4.txt")
    got = [(r.common_count, r.word) for r in rank_common_words(lines, "l", "r", stop).collect()]
    assert got == [(2, "cat"), (1, "The"), (1, "dog"), (1, "sat")]


def test_text_corpus_missing_path_raises(spark, scratch):
    with pytest.raises(Exception):
        read_text_corpus(spark, f"{scratch}/nothing.txt", "x")


def test_pagerank_from_adjacency_file_keeps_line_order(spark, scratch):
    write_text(f"{scratch}/graph.tsv", ["A\tB\tC", "B\tC", "C\tA", "D\tC", "A\tD"])
    lines = read_adjacency_file(spark, f"{scratch}/graph.tsv")
    parsed = parse_graph(lines)
    assert {r.page: r.links for r in parsed.adjacency().collect()}["A"] == ["B", "C", "D"]
    ranks = {r.page: r.rank for r in pagerank_ranks(parsed, 1).collect()}
    # N = 4; A sends 1/3 to each of B, C, D; B and D send all to C; C sends all to A.
    assert ranks["A"] == pytest.approx(0.0375 + 0.85 * 1.0)
    assert ranks["C"] == pytest.approx(0.0375 + 0.85 * (1 / 3 + 1 + 1))
    run_pagerank_job(spark, lines, f"{scratch}/out")
    text = "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(f"{scratch}/out/part-*")))
    assert [ln.split("\t")[1] for ln in text.splitlines()][0] == "C"


def test_file_jobs_from_the_command_line(spark, scratch):
    from corank.__main__ import main

    write_text(f"{scratch}/a.txt", ["x x y", "für z"])
    write_text(f"{scratch}/b.txt", ["x y y", "z"])
    write_text(f"{scratch}/sw.txt", ["z"])
    main(["common-words", f"{scratch}/a.txt", f"{scratch}/b.txt", f"{scratch}/c1", f"{scratch}/c2", "--stopwords", f"{scratch}/sw.txt"])
    ranking = "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(f"{scratch}/c2/part-*")))
    assert ranking.splitlines() == ["1\tx", "1\ty"]
    counts = "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(f"{scratch}/c1/part-*")))
    assert sorted(counts.splitlines()) == ["x\t1", "y\t1"]

    write_text(f"{scratch}/g.tsv", ["A\tB", "B\tA", "C"])
    main(["pagerank", f"{scratch}/g.tsv", f"{scratch}/r", "--states", f"{scratch}/s", "--iterations", "2"])
    lines = "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(f"{scratch}/r/part-*"))).splitlines()
    assert [ln.split("\t")[1] for ln in lines] == ["A", "B", "C"]
    assert len(glob.glob(f"{scratch}/s/step=*")) == 3
    with pytest.raises(Exception):
        main(["pagerank", f"{scratch}/g.tsv", f"{scratch}/r"])


def test_state_and_ranking_lines_read_back(spark, small_dir):
    from pyspark.sql import functions as F

    from corank.plans import pagerank as pr
    from corank.sources.rank_state import parse_rank_state

    state = {r.page: (r.rank, r.links) for r in pr.pagerank_fixed_iterations(spark, small_dir).collect()}
    lines = pr.rank_state_lines(spark, small_dir).select(
        F.monotonically_increasing_id().alias("line_id"), "line"
    )
    back = {r.page: (r.rank, r.links) for r in parse_rank_state(lines).collect()}
    assert back == state

    ranking = pr.page_ranking_lines(spark, small_dir).orderBy("position").collect()
    assert [r.position for r in ranking] == list(range(1, len(state) + 1))
    keys = []
    for r in ranking:
        rank_text, page = r.line.split("\t", 1)
        assert page == r.page
        assert float(rank_text) == pytest.approx(state[page][0], rel=1e-9)
        keys.append((-float(rank_text), page))
    assert keys == sorted(keys)


page_ids = st.text(alphabet=st.sampled_from(list("ab7Z0.-/\xa0ü")), min_size=1, max_size=6)
ranks = st.floats(min_value=1e-12, max_value=1e6, allow_nan=False, allow_infinity=False)


@settings(max_examples=10, deadline=None)
@given(rows=st.lists(st.tuples(page_ids, ranks, st.lists(page_ids, max_size=4)), min_size=1, max_size=8, unique_by=lambda r: r[0]))
def test_rank_state_lines_round_trip_exactly(spark, rows):
    from corank.sources.rank_state import parse_rank_state, rank_state_line

    state = spark.createDataFrame(rows, "page string, rank double, links array<string>")
    lines = state.select(F.monotonically_increasing_id().alias("line_id"), rank_state_line().alias("line"))
    back = sorted((r.page, r.rank, r.links) for r in parse_rank_state(lines).collect())
    assert back == sorted((p, r, ls) for p, r, ls in rows)
