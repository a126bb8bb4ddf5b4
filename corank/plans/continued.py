"""Finishing a stopped PageRank run from the files it wrote itself.

``run_pagerank_job`` with a state folder writes N, the number of steps and, after
every step, the whole state with its links. Nothing else is needed to go on: the
adjacency lines are not read again, so lines that arrive meanwhile change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from corank.operators import graph as g
from corank.plans.pagerank import (
    attach_links,
    by_page,
    continue_ranks,
    fixed_iteration_ranks,
    load_graph,
    rank_order,
    run_path,
    state_path,
    write_ranking,
    write_rank_state,
    write_run,
)
from corank.session import keep, scratch_path
from corank.sources.rank_state import read_rank_state_file
from corank.sources.sinks import complete_path, free_path, refuse_existing

# The steps after which the registered query stops and continues its run.
STOPS = (4, 7)


def described_run(spark: SparkSession, state_dir: str) -> Row | None:
    """N, the steps and the damping of the run in ``state_dir``; None if they were never written to the end."""
    path = complete_path(spark, run_path(state_dir))
    return None if path is None else spark.read.parquet(path).first()


def continue_run(spark: SparkSession, state_dir: str, stop_after: int | None = None) -> DataFrame:
    """``page``, ``rank`` of the run in ``state_dir``, taken from its last complete state to its end.

    The state after each new step is written like the others. ``stop_after`` ends
    before the run's last step. Raises if no state was written to the end, unless the
    graph is empty.
    """
    run = described_run(spark, state_dir)
    if run is None:
        raise FileNotFoundError(f"no described run in {state_dir}")
    last = run.iterations if stop_after is None else min(stop_after, run.iterations)
    for done in range(run.iterations, -1, -1):
        path = complete_path(spark, state_path(state_dir, done))
        if path is not None:
            break
    else:
        if run.n_pages:
            raise FileNotFoundError(f"no complete rank state in {state_dir}")
        return spark.createDataFrame([], "page string, rank double")
    state = keep(by_page(read_rank_state_file(spark, path).select("page", "rank", "links")))
    links = state.select("page", "links")
    try:
        return continue_ranks(
            state, run.n_pages, last - done, run.damping,
            lambda step, ranks: write_rank_state(
                attach_links(ranks, links), free_path(spark, state_path(state_dir, done + step))
            ),
        )
    finally:
        state.unpersist()


def continue_pagerank_job(spark: SparkSession, state_dir: str, ranking_path: str) -> DataFrame:
    """Finish the run in ``state_dir`` and write its ``rank<TAB>page`` ranking; returns it read back."""
    refuse_existing(spark, ranking_path)
    return write_ranking(continue_run(spark, state_dir), ranking_path)


def begin_run(
    pages: DataFrame, edges: DataFrame, links: DataFrame, state_dir: str, stop_after: int = g.ITERATIONS
) -> None:
    """Write a new run of ten steps over a graph, and do its first steps.

    ``links`` has each page's list of links. An attempt that broke off before its first
    state was whole may have left files in ``state_dir``; they are passed over.
    """
    spark = pages.sparkSession
    n_pages = pages.count()
    if described_run(spark, state_dir) is None:
        write_run(spark, state_dir, n_pages, g.ITERATIONS, g.DAMPING)
    links = keep(by_page(links.select("page", "links")))
    try:
        fixed_iteration_ranks(
            pages, edges, stop_after, n_pages=n_pages,
            on_step=lambda step, ranks: write_rank_state(
                attach_links(ranks, links), free_path(spark, state_path(state_dir, step))
            ),
        )
    finally:
        links.unpersist()


def start_run(spark: SparkSession, base_dir: str, state_dir: str, stop_after: int) -> None:
    """Begin a run over ``adjacency_lines`` and stop it after so many steps."""
    parsed = load_graph(spark, base_dir)
    with parsed.held():
        begin_run(parsed.pages, parsed.edges, parsed.adjacency(), state_dir, stop_after)


def written_states(spark: SparkSession, state_dir: str) -> DataFrame:
    """``step``, ``page``, ``rank``, ``links``, ``n_pages`` of all complete states of a run."""
    run = described_run(spark, state_dir)
    states = spark.createDataFrame([], "step int, page string, rank double, links array<string>")
    for step in range(run.iterations + 1):
        path = complete_path(spark, state_path(state_dir, step))
        if path is not None:
            state = read_rank_state_file(spark, path).select(F.lit(step).alias("step"), "page", "rank", "links")
            states = states.unionByName(state)
    return states.withColumn("n_pages", F.lit(run.n_pages).cast("long"))


def pagerank_continue_run(spark: SparkSession, base_dir: str, stops: tuple[int, ...] = STOPS) -> DataFrame:
    """``rank``, ``page``: the ten-step ranking of a run that is stopped and continued on the way."""
    state_dir = scratch_path(spark, "stopped-run")
    start_run(spark, base_dir, state_dir, stops[0])
    for stop in stops[1:]:
        continue_run(spark, state_dir, stop)
    return continue_run(spark, state_dir).select("rank", "page").orderBy(*rank_order())
