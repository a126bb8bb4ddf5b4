"""The shape of the link graph and refreshed ranks against plain Python on small random graphs."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import pytest

from corank.operators import topology as operators
from corank.operators.refresh import refreshed_ranks
from corank.plans import pagerank, topology
from tests.test_input_changes import write_lines_table


def distances(links, start):
    found, newest = {start: 0}, [start]
    while newest:
        newest = [b for a in newest for b in links.get(a, ()) if b not in found and not found.update({b: found[a] + 1})]
    return found


def random_lines(seed):
    """Clusters, chains, a hub, a clique and pages without links; made up for the test."""
    rng = random.Random(seed)
    names = [f"p{i:02}" for i in range(60)]
    links = {n: [] for n in names[:50]}
    for _ in range(90):
        a, b = rng.sample(range(45), 2)
        links[names[a]].append(names[b if rng.random() < 0.5 else a // 9 * 9 + b % 9])
    links["p49"] = names[:30]
    for a, b in combinations(names[40:46], 2):
        links[a].append(b)
    for i in range(46, 49):
        links[names[i]] += [names[i], names[i + 10], names[i + 10]]
    chain = [f"q{i}" for i in range(12)]
    links |= {a: [b] for a, b in zip(chain, chain[1:])}
    return ["\t".join([page, *targets]) for page, targets in links.items()]


@pytest.fixture(scope="module", params=[1, 2])
def crawl(spark, request, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("crawl"))
    lines = random_lines(request.param)
    rows = [(i, "f", line, dt.datetime(2026, 2, 1 + i % 28 * 2 % 28, tzinfo=dt.timezone.utc) + dt.timedelta(days=i % 3 * 14)) for i, line in enumerate(lines)]
    frame = spark.createDataFrame(rows, "line_id long, file_path string, line string, fetched_at timestamp")
    frame.write.parquet(f"{folder}/adjacency_lines.parquet")
    links = {line.split("\t")[0]: set(line.split("\t")[1:]) for line in lines}
    pages = sorted(set(links).union(*links.values()))
    return folder, pages, links


def test_bow_tie(spark, crawl):
    folder, pages, links = crawl
    reach = {p: set(distances(links, p)) for p in pages}
    component = {p: min(q for q in reach[p] if p in reach[q]) for p in pages}
    size = {c: sum(d == c for d in component.values()) for c in component.values()}
    core = min(size, key=lambda c: (-size[c], c))
    assert size[core] > 3 and len(size) > 10

    def region(p):
        return "core" if component[p] == core else "in" if core in reach[p] else "out" if p in reach[core] else "other"

    found = {r.page: (r.component, r.component_pages, r.region) for r in topology.crawl_bow_tie(spark, folder).collect()}
    assert found == {p: (component[p], size[component[p]], region(p)) for p in pages}


@pytest.mark.parametrize("lines, searches", [
    (["a\tb", "b\ta\tc", "d\ta"], 2),
    (["m\tx1\tx2\tx3", "y1\tm", "y2\tm", "y3\tm\ta", "a\tb", "b\ta\tc", "d\ta"], 5),
])
def test_sides_of_the_core_are_searched_once(spark, scratch, monkeypatch, lines, searches):
    write_lines_table(spark, scratch, lines)
    calls, reached = [], operators.reached
    monkeypatch.setattr(operators, "reached", lambda *args: calls.append(args) or reached(*args))
    region = {r.page: r.region for r in topology.crawl_bow_tie(spark, scratch).collect()}
    assert {p: region[p] for p in "abcd"} == {"a": "core", "b": "core", "c": "out", "d": "in"}
    assert {region[p] for p in region if p[0] in "mx"} <= {"other"} and len(calls) == searches


def near(pages, links):
    return {p: {q for q in pages if q != p and (q in links.get(p, ()) or p in links.get(q, ()))} for p in pages}


def test_cores(spark, crawl):
    folder, pages, links = crawl
    neighbours, core, k = near(pages, links), {}, 0
    while len(core) < len(pages):
        while gone := {p for p in pages if p not in core and len([q for q in neighbours[p] if q not in core]) <= k}:
            core |= dict.fromkeys(gone, k)
        k += 1
    assert max(core.values()) >= 5
    assert {r.page: r.core for r in topology.dense_link_cores(spark, folder).collect()} == core


def test_clustering(spark, crawl):
    folder, pages, links = crawl
    neighbours = near(pages, links)
    found = {r.page: r for r in topology.link_clustering(spark, folder).collect()}
    assert set(found) == set(pages)
    for p in pages:
        n, closed = len(neighbours[p]), sum(b in neighbours[a] for a, b in combinations(neighbours[p], 2))
        assert (found[p].neighbours, found[p].triangles) == (n, closed)
        assert found[p].clustering == (pytest.approx(2 * closed / n / (n - 1)) if n > 1 else None)
    assert sum(r.triangles for r in found.values()) % 3 == 0 < sum(r.triangles for r in found.values())


def test_closeness(spark, crawl):
    folder, pages, links = crawl
    reach = {p: distances(links, p) for p in pages}
    found = {r.page: r.closeness for r in topology.page_closeness(spark, folder).collect()}
    exact = {p: sum(1 / reach[q][p] for q in pages if q != p and p in reach[q]) for p in pages}
    assert found == {p: pytest.approx(c, rel=0.01) for p, c in exact.items()}
    assert [p for p in pages if found[p] == 0] == [p for p in pages if exact[p] == 0]


def test_closeness_seldom_writes_all_sketches(spark, monkeypatch):
    writes, stored = [], operators.stored
    monkeypatch.setattr(operators, "stored", lambda df: writes.append(df) or stored(df))
    edges = spark.createDataFrame([(f"x{i:02}", f"x{i + 1:02}") for i in range(12)], "src string, dst string")
    pages = edges.select(edges.src.alias("page")).union(edges.select("dst"))
    found = {r.page: r.closeness for r in operators.closeness(pages, edges).collect()}
    assert found == {f"x{i:02}": pytest.approx(sum(1 / d for d in range(1, i + 1)), rel=0.01) for i in range(13)}
    assert len(writes) <= 12 // 4 + 1


@pytest.mark.parametrize("earlier", [dt.datetime(2026, 2, 20), dt.datetime(2026, 1, 1)])
def test_refreshed_ranks_equal_converged_ranks(spark, crawl, earlier):
    folder, pages, _ = crawl
    exact = {r.page: r.rank for r in pagerank.pagerank_converged(spark, folder).collect()}
    found = {r.page: r.rank for r in topology.pagerank_refresh(spark, folder, earlier.replace(tzinfo=dt.timezone.utc)).collect()}
    assert set(found) == set(pages) and found == {p: pytest.approx(r, rel=1e-6) for p, r in exact.items()}


def test_refresh_visits_only_pages_behind_a_change(spark):
    edges = [("a", "b"), ("b", "c"), ("c", "b"), *((f"x{i}", f"x{i + 1}") for i in range(20))]
    before = spark.createDataFrame(edges, "src string, dst string")
    after = before.union(spark.createDataFrame([("b", "d"), ("e", "b")], before.schema))
    pages = spark.createDataFrame([(p,) for p in ["a", "b", "c", "e", *(f"x{i}" for i in range(20))]], "page string")
    old = {"a": 0.15, "x0": 0.15}
    old["b"] = (0.15 + 0.85 * (0.15 + 0.15)) / (1 - 0.85**2)
    old["c"] = 0.15 + 0.85 * old["b"]
    for i in range(20):
        old[f"x{i + 1}"] = 0.15 + 0.85 * old[f"x{i}"]
    ranks = spark.createDataFrame([(p, r / 23) for p, r in old.items()], "page string, rank double")
    found, visited = refreshed_ranks(ranks, 23, before, pages, after)
    assert {r.page for r in visited.collect()} == {"b", "c", "d", "e"}
    scaled = {r.page: 24 * r.rank for r in found.collect()}
    assert scaled["x20"] == pytest.approx(old["x20"]) and scaled["d"] == pytest.approx(0.15 + 0.85 * scaled["b"] / 2)


def test_empty_graph(spark, scratch):
    write_lines_table(spark, scratch, ["", "\t\t"])
    for query in (topology.crawl_bow_tie, topology.dense_link_cores, topology.link_clustering, topology.page_closeness, topology.pagerank_refresh):
        assert query(spark, scratch).count() == 0
