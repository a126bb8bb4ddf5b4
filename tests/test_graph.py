"""Golden graphs, brute-force checks and plan checks of the PageRank engine."""

from __future__ import annotations

import glob
import math
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from corank.operators import graph as g
from corank.operators.ordering import number_rows, top_k
from corank.plans.pagerank import (
    attach_links,
    by_page,
    continue_ranks,
    fixed_iteration_ranks,
    parse_graph,
    pagerank_ranks,
    rank_order,
    run_pagerank_job,
    write_rank_state,
)
from corank.sources.rank_state import parse_rank_state, read_rank_state_file

G1 = ["A\tB\tC", "B\tC", "C\tA", "D\tC"]
G2 = ["A\tB\tB\tC", "B\tB\tX", "C\tA", "D"]
G3 = ["A\tB", "B\tC", "C\tA"]


def lines_frame(spark, lines):
    rows = [(i, "f", line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id long, file_path string, line string")


def ranks_of(spark, lines, iterations=10, **options):
    parsed = parse_graph(lines_frame(spark, lines))
    return {r.page: r.rank for r in pagerank_ranks(parsed, iterations, **options).collect()}


def brute_force(lines, iterations=10, damping=0.85):
    """Plain-Python brute force of the rank rule over parsed lines."""
    links: dict[str, list[str]] = {}
    for line in lines:
        if line is None:
            continue
        f = line.split()
        if not f or line[0] in " \t\n\r\x0b\f":
            continue
        links.setdefault(f[0], []).extend(f[1:])
    n = len(links)
    ranks = {p: 1.0 for p in links}
    for _ in range(iterations):
        credit: dict[str, float] = {}
        for p, out in links.items():
            for q in out:
                credit[q] = credit.get(q, 0.0) + ranks.get(p, 0.0) / len(out)
        pages = set(ranks) | set(credit) | set(links)
        ranks = {p: (1 - damping) / n + damping * credit.get(p, 0.0) for p in pages}
    return ranks


def close(a, b, rel=1e-11):
    return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)


@pytest.mark.parametrize(
    "lines, steps, expected",
    [
        (G1, 1, {"A": 0.8875, "B": 0.4625, "C": 2.1625, "D": 0.0375}),
        (G1, 2, {"A": 1.875625, "B": 0.4146875, "C": 0.8396875, "D": 0.0375}),
        (G1, 10, {"A": 0.619609306444, "B": 0.310293155135, "C": 0.623220751443, "D": 0.0375}),
        (G2, 1, {"A": 0.8875, "B": 1.029166666667, "C": 0.320833333333, "D": 0.0375, "X": 0.4625}),
        (G2, 10, {"A": 0.092119241227, "B": 0.162314330866, "C": 0.064150700788, "D": 0.0375, "X": 0.109012929290}),
        (G3, 1, {"A": 0.9, "B": 0.9, "C": 0.9}),
        (G3, 10, {"A": 0.464582936227, "B": 0.464582936227, "C": 0.464582936227}),
    ],
)
def test_golden_graphs(spark, lines, steps, expected):
    got = ranks_of(spark, lines, steps)
    assert set(got) == set(expected)
    for page, rank in expected.items():
        assert math.isclose(got[page], rank, rel_tol=0, abs_tol=1e-11), page


def test_blank_spaced_and_repeated_declarations(spark):
    # Made-up lines for the test, including deliberately blank and null ones.
    parsed = parse_graph(lines_frame(spark, ["A\tB", "", "A C", "\t", "B\t", None]))
    adjacency = {r.page: r.links for r in parsed.adjacency().collect()}
    assert adjacency == {"A": ["B", "C"], "B": []}
    reasons = sorted(r.reason for r in parsed.quarantine().collect())
    assert reasons == ["blank", "blank", "null"]


def test_leading_whitespace_is_quarantined_not_guessed(spark):
    # Made-up, deliberately malformed lines for the test.
    parsed = parse_graph(lines_frame(spark, ["\tB\tC", " X Y", "A\tB"]))
    assert [r.page for r in parsed.adjacency().collect()] == ["A"]
    assert sorted(r.reason for r in parsed.quarantine().collect()) == ["leading_whitespace"] * 2


def test_page_ids_are_exact_strings(spark):
    got = ranks_of(spark, ["7\t07", "07\t7", "a\xa0b\t7"], 1)
    assert set(got) == {"7", "07", "a\xa0b"}


def test_empty_graph_gives_no_rows(spark):
    assert ranks_of(spark, []) == {}
    assert ranks_of(spark, ["", None, "\t"]) == {}


def test_rank_state_line_round_trip(spark):
    # Made-up state lines for the test; the last two are deliberately invalid.
    lines = spark.createDataFrame([(1, "D\t0.0375\t"), (2, "A\t1.2E-4\tB\tB"), (3, ""), (4, "Z\tnope")],
                                  "line_id long, line string")
    rows = sorted((r.page, r.rank, r.links) for r in parse_rank_state(lines).collect())
    assert rows == [("A", 1.2e-4, ["B", "B"]), ("D", 0.0375, [])]


def test_resume_from_written_state_equals_uninterrupted_run(spark, scratch):
    lines = lines_frame(spark, G2)
    parsed = parse_graph(lines)
    links = parsed.adjacency().select("page", "links")
    step1 = fixed_iteration_ranks(parsed.pages, parsed.edges, 1)
    state = step1.join(links, "page", "left").select(
        "page", "rank", F.coalesce("links", g.empty_links()).alias("links")
    )
    write_rank_state(state, f"{scratch}/step1")
    back = read_rank_state_file(spark, f"{scratch}/step1").select("page", "rank", "links")
    resumed = {r.page: r.rank for r in continue_ranks(back, 4, 9).collect()}
    direct = ranks_of(spark, G2, 10)
    assert set(resumed) == set(direct)
    assert all(close(resumed[p], direct[p]) for p in direct)


def random_graph(seed, pages=40, hub_degree=0):
    rnd = random.Random(seed)
    names = [f"p{i}" for i in range(pages)] + ["07", "7"]
    lines = []
    for p in names:
        k = rnd.choice([0, 1, 2, 3, 5])
        lines.append("\t".join([p] + [rnd.choice(names + ["t1", "t2"]) for _ in range(k)]))
    if hub_degree:
        lines.append("\t".join(["hub"] + [rnd.choice(names) for _ in range(hub_degree)]))
    lines.append(" ".join(["spaced", "p1", "p2"]))
    lines.append("p3\tp4")
    return lines


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_engine_equals_brute_force(spark, seed):
    lines = random_graph(seed)
    got = ranks_of(spark, lines)
    expected = brute_force(lines)
    assert set(got) == set(expected)
    assert all(close(got[p], expected[p], 1e-10) for p in expected)


def test_heavy_sources_are_split_and_give_the_same_ranks(spark):
    lines = random_graph(7, hub_degree=60)
    parsed = parse_graph(lines_frame(spark, lines))
    n = parsed.pages.count()
    graph = g.build_link_graph(parsed.pages, parsed.edges, g.rank_base(n), max_heavy_sources=3, min_heavy_degree=1)
    assert graph.heavy_sources is not None
    heavy = [r.src for r in graph.heavy_sources.collect()]
    assert "hub" in heavy and len(heavy) <= 3
    got = {r.page: r.rank for r in g.iterate_ranks(graph, g.start_ranks(graph, parsed.pages)).collect()}
    expected = brute_force(lines)
    assert all(close(got[p], expected[p], 1e-10) for p in expected)


def test_total_rank_law_when_every_page_links(spark):
    lines = [f"p{i}\tp{(i + 1) % 6}\tp{(i + 2) % 6}" for i in range(6)]
    for steps in (1, 3, 10):
        total = sum(ranks_of(spark, lines, steps).values())
        assert math.isclose(total, 1 + 5 * 0.85**steps, rel_tol=1e-12)


def test_ranks_never_fall_below_the_constant_term(spark):
    lines = random_graph(11)
    got = ranks_of(spark, lines)
    n = len({ln.split()[0] for ln in lines if ln and ln[0] not in " \t"})
    assert min(got.values()) >= 0.15 / n - 1e-15


def test_result_does_not_depend_on_partitioning(spark):
    lines = random_graph(5)
    a = ranks_of(spark, lines, partitions=1)
    b = ranks_of(spark, lines, partitions=7)
    assert all(close(a[p], b[p]) for p in a)


def test_few_pages_that_change_each_other_settle_in_few_steps(spark):
    parsed = parse_graph(lines_frame(spark, ["A\tB\tC", "B\tA", "C\tB", *(f"A{i}\tA\tZ{i}" for i in range(9))]))
    with g.link_graph(parsed.pages, parsed.edges, g.rank_base(12)) as graph:
        ranks, steps = g.converge_ranks(graph, g.start_ranks(graph, parsed.pages))
    assert ranks.count() == 21 and steps <= 15


def test_converged_ranks_solve_the_linear_system(spark):
    lines = random_graph(9)
    parsed = parse_graph(lines_frame(spark, lines))
    n = parsed.pages.count()
    graph = g.build_link_graph(parsed.pages, parsed.edges, g.rank_base(n))
    ranks, _ = g.converge_ranks(graph, g.start_ranks(graph, parsed.pages), tolerance=1e-10)
    from_base, _ = g.converge_ranks(graph, g.base_ranks(graph))
    other = {r.page: r.rank for r in from_base.collect()}
    got = {r.page: r.rank for r in ranks.collect()}
    pages = sorted(got)
    index = {p: i for i, p in enumerate(pages)}
    merged: dict[str, list[str]] = {}
    for line in lines:
        f = line.split()
        merged.setdefault(f[0], []).extend(f[1:])
    m = np.zeros((len(pages), len(pages)))
    for p, out in merged.items():
        for q in out:
            m[index[q], index[p]] += 1 / len(out)
    exact = np.linalg.solve(np.eye(len(pages)) - 0.85 * m, np.full(len(pages), 0.15 / n))
    assert all(close(got[p], exact[index[p]], 1e-6) for p in pages)
    assert all(close(other[p], exact[index[p]], 1e-6) for p in pages)


def test_plan_does_not_grow_with_iterations(spark):
    parsed = parse_graph(lines_frame(spark, G1))
    short = fixed_iteration_ranks(parsed.pages, parsed.edges, 5)
    long = fixed_iteration_ranks(parsed.pages, parsed.edges, 20)
    assert len(long._jdf.queryExecution().optimizedPlan().toString()) == len(
        short._jdf.queryExecution().optimizedPlan().toString()
    )


def test_step_shuffles_only_the_credit(spark):
    parsed = parse_graph(lines_frame(spark, random_graph(3)))
    n = parsed.pages.count()
    graph = g.build_link_graph(parsed.pages, parsed.edges, g.rank_base(n))
    ranks = g.iterate_ranks(graph, g.start_ranks(graph, parsed.pages), 1)
    plan = g.rank_step(graph, ranks)._jdf.queryExecution().executedPlan().toString()
    top = plan.split("InMemoryRelation")[0]
    # One exchange for the credit sums and one for the checkpointed ranks; the
    # cached edge and vertex tables are read without a new shuffle.
    assert top.count("Exchange hashpartitioning") <= 2
    assert "EvalPython" not in plan


def test_number_rows_gives_a_total_order(spark):
    ranks = spark.createDataFrame(
        [(f"p{i}", float(i % 7)) for i in range(500)], "page string, rank double"
    ).repartition(9)
    rows = number_rows(ranks, rank_order()).collect()
    assert [r.position for r in rows] == list(range(1, 501))
    keys = [(-r.rank, r.page) for r in rows]
    assert keys == sorted(keys)
    head = top_k(ranks, rank_order(), 10).collect()
    assert [(r.page, r.position) for r in head] == [(r.page, r.position) for r in rows[:10]]


def test_pagerank_job_writes_state_quarantine_and_ranking(spark, scratch):
    # G2 plus a deliberately malformed line, made up for the test.
    lines = lines_frame(spark, G2 + ["\tbad"])
    run_pagerank_job(spark, lines, f"{scratch}/ranking", f"{scratch}/quarantine", f"{scratch}/states", iterations=3)
    text = "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(f"{scratch}/ranking/part-*")))
    ranking = [ln.split("\t") for ln in text.splitlines()]
    expected = brute_force(G2, 3)
    assert [p for _, p in ranking] == sorted(expected, key=lambda p: (-expected[p], p))
    assert all(close(float(r), expected[p]) for r, p in ranking)
    for step in range(4):
        state = read_rank_state_file(spark, f"{scratch}/states/step={step}")
        assert state.count() == (4 if step == 0 else 5)
    assert spark.read.parquet(f"{scratch}/quarantine").count() == 1


def test_rank_states_are_small_on_disk_and_read_without_moving_lines(spark, scratch):
    rows = [(f"page-{i}", 1.0 + i, [f"page-{k}" for k in range(i % 50)]) for i in range(2000)]
    state = spark.createDataFrame(rows, "page string, rank double, links array<string>")
    write_rank_state(state.coalesce(1), f"{scratch}/state")
    back = read_rank_state_file(spark, f"{scratch}/state").select("page", "rank", "links")
    assert sorted(map(tuple, back.collect())) == sorted(rows)
    assert "Exchange" not in back._jdf.queryExecution().executedPlan().toString()
    text = sum(len(page) + sum(map(len, links)) for page, _, links in rows)
    assert sum(f.stat().st_size for f in Path(scratch, "state").glob("part-*")) < text / 2


def test_kept_links_stay_in_place_when_ranks_join_them(spark):
    links = spark.createDataFrame([(f"p{i}", ["p0"]) for i in range(50)], "page string, links array<string>")
    kept = by_page(links).persist()
    ranks = spark.createDataFrame([(f"p{i}", 1.0) for i in range(60)], "page string, rank double")
    joined = attach_links(ranks.hint("merge"), kept)
    assert joined.where(F.size("links") == 1).count() == 50 and joined.count() == 60
    plan = joined._jdf.queryExecution().executedPlan().toString().split("InMemoryRelation")[0]
    assert plan.count("Exchange hashpartitioning") == 1
    kept.unpersist()
