"""PageRank operators: the rank update, one step over link arrays, and the iterative engine.

The rank rule, with N the number of declared pages::

    r_0(v)     = 1                                            for each declared page v
    r_(t+1)(v) = (1 - d) / N + d * sum over link occurrences u->v of r_t(u) / outdegree(u)

Ranks start at 1, nothing is normalised, a page without links sends nothing
(its rank leaves the graph), and pages that are only link targets join the
state at step 1 without counting in N. Repeated links carry credit once per
repeat and self-links are ordinary links.

The iterative engine never carries link arrays through the loop. It
materialises, once, an edge table ``(src, dst, out_degree)`` hash-partitioned
on ``src`` and a vertex table hash-partitioned on ``page``. Each step is then

    ranks (partitioned by page) JOIN light edges (partitioned by src)   -- no shuffle
    + heavy edges JOIN broadcast(ranks of the few heavy sources)        -- no shuffle
    -> partial sum per dst -> shuffle on dst -> final sum               -- the one shuffle
    -> vertices LEFT JOIN sums (both partitioned by page)               -- no shuffle

so a step after the first is a single stage between two shuffles. The
state is checkpointed every few steps to cut the lineage.

Partial aggregation absorbs hub pages that receive a large share of all
links. A source whose out-degree reaches the heavy threshold would make its
join task a straggler, so its edges are kept apart and joined against a
broadcast of the heavy sources' ranks. The threshold is at least
``|E| / max_heavy_sources``, so there can be at most ``max_heavy_sources``
heavy sources and that broadcast has a proven size bound.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corank.operators.fixed_point import fixed_point
from corank.session import keep as persisted
from corank.session import materialize, stored

DAMPING = 0.85
ITERATIONS = 10
# At most this many sources are treated as heavy, so their broadcast ranks stay small.
MAX_HEAVY_SOURCES = 100_000
# Sources below this out-degree are never split off.
MIN_HEAVY_DEGREE = 100_000

# Steps run as one plan between two checkpoints of the rank state.
CHECKPOINT_EVERY = 5
# A step hashes one side of its joins per partition; more edges get more partitions.
EDGES_PER_PARTITION = 4_000_000


def empty_links():
    """An empty array of page ids."""
    return F.array().cast("array<string>")


def teleport_share(damping: float = DAMPING) -> float:
    """``1 - damping`` computed in decimal, so 0.85 gives exactly 0.15."""
    return float(Decimal(1) - Decimal(str(damping)))


def rank_base(n_pages: int, damping: float = DAMPING) -> float:
    """The constant term ``(1 - d) / N`` of the rank update."""
    return teleport_share(damping) / n_pages


# --- Steps over rank states that carry their link arrays -------------------------------


def out_degrees(adjacency: DataFrame) -> DataFrame:
    """``page``, ``out_degree``, ``share``: link occurrences and credit per link from rank 1.

    ``share`` is null for a page without links.
    """
    deg = F.size("links").cast("long")
    return adjacency.select(
        "page", deg.alias("out_degree"), F.try_divide(F.lit(1.0), deg).alias("share")
    )


def initial_ranks(adjacency: DataFrame) -> DataFrame:
    """The step-0 state: every declared page with rank 1.0 and its links."""
    return adjacency.select("page", F.lit(1.0).alias("rank"), "links")


def fan_out_credit(state: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One row per link occurrence: ``source``, ``link_index`` (from 1), ``target``, ``credit``.

    ``credit`` is the sender's rank divided by its out-degree. Pages without
    links give no rows.
    """
    k = list(keys)
    exploded = state.select(
        *k,
        F.col("page").alias("source"),
        "rank",
        F.size("links").alias("_degree"),
        F.posexplode("links").alias("_pos", "target"),
    )
    return exploded.select(
        *k,
        "source",
        (F.col("_pos") + 1).cast("int").alias("link_index"),
        "target",
        (F.col("rank") / F.col("_degree")).alias("credit"),
    )


def inbound_credit(credit: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``page``, ``credit_sum``: total credit per link target."""
    return credit.groupBy(*keys, F.col("target").alias("page")).agg(
        F.sum("credit").alias("credit_sum")
    )


def reattach_links(links: DataFrame, sums: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``page``, ``credit_sum``, ``links`` for every page that has links or credit.

    A full outer join: no credit means 0, no link record means no links.
    """
    k = list(keys)
    joined = links.select(*k, "page", "links").join(sums, [*k, "page"], "full_outer")
    return joined.select(
        *k,
        "page",
        F.coalesce("credit_sum", F.lit(0.0)).alias("credit_sum"),
        F.coalesce("links", empty_links()).alias("links"),
    )


def pagerank_step(
    state: DataFrame, base: float | Column, damping: float = DAMPING, keys: Sequence[str] = ()
) -> DataFrame:
    """Apply one rank step to a state ``(*keys, page, rank, links)``.

    ``base`` is the constant term (1 - d) / N, a number or a column of the
    state (for per-run N). Every page of the state or a link target gets a
    row; links are kept, empty for new targets. An empty state gives no rows.
    """
    k = list(keys)
    sums = inbound_credit(fan_out_credit(state, k), k)
    base_col = base if isinstance(base, Column) else F.lit(base)
    carried = state.select(*k, "page", "links", base_col.alias("_base"))
    if isinstance(base, Column) and k:
        per_key = state.select(*k, base.alias("_base")).distinct()
        joined = reattach_links(carried.select(*k, "page", "links"), sums, k).join(per_key, k)
    else:
        joined = reattach_links(carried.select(*k, "page", "links"), sums, k).withColumn(
            "_base", base_col
        )
    return joined.select(
        *k,
        "page",
        (F.col("_base") + F.lit(damping) * F.col("credit_sum")).alias("rank"),
        "links",
    )


# --- The iterative engine over a materialised edge table -------------------------------


@dataclass
class LinkGraph:
    """A link graph prepared for repeated rank steps.

    ``vertices``: ``*keys, page, base`` - every declared page and link target
    with its constant term, hash-partitioned on the vertex key.
    ``light_edges``: ``*keys, src, dst, out_degree`` hash-partitioned on the source key.
    Both are persisted, so their partitioning is known to every later plan.
    ``heavy_edges`` / ``heavy_sources``: the edges and keys of sources whose
    out-degree reached the heavy threshold, or ``None`` when there are none.
    """

    keys: tuple[str, ...]
    vertices: DataFrame
    light_edges: DataFrame
    heavy_edges: DataFrame | None
    heavy_sources: DataFrame | None
    partitions: int
    edge_count: int
    heavy_threshold: int


@contextmanager
def link_graph(*args, **options) -> Iterator[LinkGraph]:
    """``build_link_graph`` for the length of a ``with`` block.

    Its cached tables are dropped at the end, also after an error, so what is read
    from the graph afterwards must be checkpointed.
    """
    kept: list[DataFrame] = []
    try:
        yield build_link_graph(*args, kept=kept, **options)
    finally:
        for table in kept:
            table.unpersist()


def heavy_threshold(edge_count: int, max_heavy_sources: int, min_heavy_degree: int) -> int:
    """The out-degree from which a source is heavy; at most ``max_heavy_sources`` can reach it."""
    return max(min_heavy_degree, math.ceil(edge_count / max(1, max_heavy_sources)), 1)


def build_link_graph(
    pages: DataFrame,
    edges: DataFrame,
    base: float | DataFrame,
    keys: Sequence[str] = (),
    partitions: int | None = None,
    max_heavy_sources: int = MAX_HEAVY_SOURCES,
    min_heavy_degree: int = MIN_HEAVY_DEGREE,
    kept: list[DataFrame] | None = None,
) -> LinkGraph:
    """Prepare the vertex and edge tables of a graph for repeated steps.

    ``pages``: ``*keys, page`` - the pages of the state (declared pages).
    ``edges``: ``*keys, src, dst`` - one row per link occurrence.
    ``base``: the constant term, a number or a frame ``*keys, base``.

    The tables are persisted with their hash partitioning, so every step
    joins them without shuffling them again. The edges themselves are read once.
    Persisted tables are added to ``kept``; ``link_graph`` drops them.
    """
    spark = edges.sparkSession
    k = list(keys)
    src_key = [*k, "src"]
    kept = [] if kept is None else kept

    def keep(table: DataFrame) -> DataFrame:
        kept.append(persisted(table))
        return kept[-1]

    edges = keep(edges.select(*src_key, "dst"))
    session = int(spark.conf.get("spark.sql.shuffle.partitions"))
    p = partitions or max(session, math.ceil(edges.count() / EDGES_PER_PARTITION))

    degrees = keep(
        edges.groupBy(*src_key).agg(F.count(F.lit(1)).alias("out_degree")).repartition(p, *src_key)
    )
    stats = degrees.agg(F.sum("out_degree").alias("e"), F.max("out_degree").alias("m")).first()
    edge_count = int(stats["e"] or 0)
    threshold = heavy_threshold(edge_count, max_heavy_sources, min_heavy_degree)

    edges_by_src = edges.select(*src_key, "dst")
    light_degrees = degrees
    heavy_edges = heavy_sources = None
    if stats["m"] is not None and stats["m"] >= threshold:
        # At most edge_count / threshold <= max_heavy_sources rows: a proven bound.
        heavy_sources = keep(degrees.where(F.col("out_degree") >= threshold))
        hot = F.broadcast(heavy_sources)
        heavy_edges = keep(edges_by_src.join(hot, src_key))
        edges_by_src = edges_by_src.join(hot.select(*src_key), src_key, "left_anti")
        light_degrees = degrees.where(F.col("out_degree") < threshold)

    light_edges = keep(edges_by_src.repartition(p, *src_key).join(light_degrees, src_key))

    vertex_pages = (
        pages.select(*k, "page")
        .unionByName(edges.select(*k, F.col("dst").alias("page")))
        .distinct()
    )
    if isinstance(base, DataFrame):
        vertex_pages = vertex_pages.join(base.select(*k, "base"), k)
    else:
        vertex_pages = vertex_pages.withColumn("base", F.lit(float(base)))
    vertices = keep(vertex_pages.repartition(p, *k, "page"))
    return LinkGraph(tuple(k), vertices, light_edges, heavy_edges, heavy_sources, p, edge_count, threshold)


def _credit(graph: LinkGraph, ranks: DataFrame) -> DataFrame:
    """``*keys, dst, credit`` for every edge whose source has a rank."""
    k = list(graph.keys)
    src_ranks = ranks.select(*k, F.col("page").alias("src"), "rank")
    # Hash the rank side (one row per page) and stream the larger edge side
    # through it, so the edges are not sorted again at every step.
    credit = graph.light_edges.join(src_ranks.hint("shuffle_hash"), [*k, "src"]).select(
        *k, "dst", (F.col("rank") / F.col("out_degree")).alias("credit")
    )
    if graph.heavy_edges is not None:
        hot_ranks = src_ranks.join(
            F.broadcast(graph.heavy_sources.select(*k, "src")), [*k, "src"], "left_semi"
        )
        heavy = graph.heavy_edges.join(F.broadcast(hot_ranks), [*k, "src"]).select(
            *k, "dst", (F.col("rank") / F.col("out_degree")).alias("credit")
        )
        credit = credit.unionByName(heavy)
    return credit


def rank_step(graph: LinkGraph, ranks: DataFrame, damping: float = DAMPING) -> DataFrame:
    """One rank step: ``*keys, page, rank`` for every vertex of the graph (lazy)."""
    k = list(graph.keys)
    sums = _credit(graph, ranks).groupBy(*k, F.col("dst").alias("page")).agg(
        F.sum("credit").alias("credit_sum")
    )
    joined = graph.vertices.join(sums.hint("shuffle_hash"), [*k, "page"], "left")
    return joined.select(
        *k,
        "page",
        (F.col("base") + F.lit(damping) * F.coalesce("credit_sum", F.lit(0.0))).alias("rank"),
    )


def start_ranks(graph: LinkGraph, pages: DataFrame) -> DataFrame:
    """Rank 1.0 for each of ``pages`` (``*keys, page``), partitioned like the vertices."""
    k = list(graph.keys)
    return (
        pages.select(*k, "page")
        .distinct()
        .repartition(graph.partitions, *k, "page")
        .withColumn("rank", F.lit(1.0))
    )


def iterate_ranks(
    graph: LinkGraph,
    ranks: DataFrame,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
    on_step: Callable[[int, DataFrame], None] | None = None,
    checkpoint_every: int = CHECKPOINT_EVERY,
) -> DataFrame:
    """Apply ``iterations`` steps to ``ranks``.

    Up to ``checkpoint_every`` steps run as one plan (one shuffle each); the
    state is then checkpointed, which cuts the lineage so that a lost
    executor costs at most that many steps and the plan never grows with
    the iteration count. ``on_step(step, ranks)`` is called with every
    state, each then checkpointed. Zero iterations return ``ranks`` unchanged.
    """
    for step in range(1, iterations + 1):
        ranks = rank_step(graph, ranks, damping)
        if on_step is not None or step % checkpoint_every == 0 or step == iterations:
            ranks = materialize(ranks)
        if on_step is not None:
            on_step(step, ranks)
    return ranks


def base_ranks(graph: LinkGraph) -> DataFrame:
    """Every vertex at its constant term: a start from which the fixed point is close.

    Each rank of the fixed point lies between its constant term and about
    ``1 / (1 - damping)`` times it for typical pages, so the relative error
    of this start is bounded, unlike a start at 1.
    """
    k = list(graph.keys)
    return graph.vertices.select(*k, "page", F.col("base").alias("rank"))


def converge_ranks(
    graph: LinkGraph,
    ranks: DataFrame,
    damping: float = DAMPING,
    tolerance: float = 1e-8,
    check_every: int = 5,
    max_iterations: int = 5000,
    accelerate: bool = True,
) -> tuple[DataFrame, int]:
    """Iterate until one step changes no rank by more than ``tolerance`` relative.

    Returns the ranks and the number of steps taken. The update is a
    contraction with factor ``damping``, so it has exactly one fixed point
    whatever the start. With ``accelerate``, the state jumps ahead every
    ``check_every`` steps; the test for convergence always uses a plain step, so
    the result does not depend on the jumps, only the number of steps does.
    Pages are numbered for the loop, which then moves no page ids. Raises if
    ``max_iterations`` steps are not enough.
    """
    k = list(graph.keys)
    names = stored(graph.vertices.select(*k, "page", "base", F.monotonically_increasing_id().alias("id")))
    edges = graph.light_edges if graph.heavy_edges is None else graph.light_edges.unionByName(graph.heavy_edges)
    pairs = edges.groupBy(*k, "src", "dst").agg((F.lit(damping) * F.count(F.lit(1)) / F.max("out_degree")).alias("share"))
    source = names.select(*k, F.col("page").alias("src"), F.col("id").alias("from"))
    target = names.select(*k, F.col("page").alias("dst"), F.col("id").alias("to"))
    links = stored(pairs.join(source, [*k, "src"]).join(target, [*k, "dst"]).select(F.col("from").alias("src"), F.col("to").alias("dst"), "share"))
    start = ranks.join(names, [*k, "page"]).select(F.col("id").alias("page"), F.col("rank").alias("value"))
    found, steps = fixed_point(
        names.select(F.col("id").alias("page"), F.col("base").alias("value")), links, stored(start),
        tolerance=tolerance, steps=check_every, max_steps=max_iterations, accelerate=accelerate,
    )
    return names.join(found.toDF("id", "rank"), "id").select(*k, "page", "rank"), steps
