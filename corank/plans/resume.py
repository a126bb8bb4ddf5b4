"""Resuming stopped PageRank runs from their last fully written rank state.

A run records N, the steps it was asked for and the last step whose state
was completely written. Lines of a later step are an incomplete state and
are ignored. All runs advance together in one keyed iteration over
``(run_id, page)``: each step is the same join-and-aggregate as a single
graph, and a run drops out once it has done its remaining steps.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corank.operators import graph as g
from corank.session import materialize, scratch_path
from corank.sources.rank_state import parse_rank_state, rank_state_line
from corank.sources.sinks import write_table
from corank.sources.tables import read_table

REASON_NO_STATE = "no_valid_state_lines"
REASON_PAGE_TWICE = "page_on_two_lines"
STATE_COLUMNS = ("run_id", "step", "line")


def last_complete_states(runs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """``run_id``, ``line_id``, ``page``, ``rank``, ``links`` of each run's completed step."""
    parsed = parse_rank_state(snapshots, keep=("run_id", "step"))
    done = runs.select("run_id", F.col("completed_steps").alias("step"))
    return parsed.join(done, ["run_id", "step"], "left_semi").select(
        "run_id", "line_id", "page", "rank", "links"
    )


def run_checks(runs: DataFrame, states: DataFrame) -> DataFrame:
    """Every run with ``reason``: null when its state can be resumed."""
    per_run = states.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.count_distinct("page").alias("_pages")
    )
    joined = runs.join(per_run, "run_id", "left")
    reason = F.when(F.coalesce("_lines", F.lit(0)) == 0, F.lit(REASON_NO_STATE)).when(
        F.col("_lines") > F.col("_pages"), F.lit(REASON_PAGE_TWICE)
    )
    return joined.select(*runs.columns, reason.alias("reason"))


def rejected_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """``run_id``, ``reason``: runs whose state cannot be resumed."""
    runs = read_table(spark, base_dir, "rank_runs")
    states = last_complete_states(runs, read_table(spark, base_dir, "rank_snapshots"))
    return run_checks(runs, states).where(F.col("reason").isNotNull()).select("run_id", "reason")


def _accepted(runs: DataFrame, snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    states = last_complete_states(runs, snapshots)
    ok = run_checks(runs, states).where(F.col("reason").isNull()).select(
        "run_id",
        "n_pages",
        (F.col("iterations") - F.col("completed_steps")).alias("remaining"),
        "completed_steps",
    )
    return ok, states.join(ok.select("run_id"), "run_id", "left_semi")


def resume_runs(
    runs: DataFrame, snapshots: DataFrame, damping: float = g.DAMPING, state_dir: str | None = None
) -> DataFrame:
    """``run_id``, ``page``, ``rank``: every accepted run finished from its last complete state.

    With ``state_dir``, the state after each new step is written below it in the
    snapshots' own columns, so runs that stop again lose no step. ``new_states`` reads
    them back; their line ids follow those of ``snapshots``.
    """
    ok, states = _accepted(runs, snapshots)
    ok, states = materialize(ok), materialize(states)
    most = ok.agg(F.max("remaining").alias("m")).first()["m"]
    finished_now = states.join(ok.where(F.col("remaining") <= 0).select("run_id"), "run_id", "left_semi")
    results = [finished_now.select("run_id", "page", "rank")]
    if most is None or most <= 0:
        return results[0]

    if state_dir is not None:
        next_id = (snapshots.agg(F.max("line_id")).first()[0] or 0) + 1
    moving = states.join(ok.where(F.col("remaining") > 0).select("run_id"), "run_id", "left_semi")
    base = ok.select("run_id", (F.lit(g.teleport_share(damping)) / F.col("n_pages")).alias("base"))
    with g.link_graph(
        moving.select("run_id", "page"),
        moving.select("run_id", F.col("page").alias("src"), F.explode("links").alias("dst")),
        base,
        keys=("run_id",),
    ) as graph:
        ranks = moving.select("run_id", "page", "rank")
        for step in range(1, most + 1):
            active = ok.where(F.col("remaining") >= step).select("run_id")
            step_graph = replace(graph, vertices=graph.vertices.join(active, "run_id", "left_semi"))
            ranks = materialize(g.rank_step(step_graph, ranks.join(active, "run_id", "left_semi"), damping))
            if state_dir is not None:
                # Each step takes every most-th id, so that no two steps share one.
                numbered = state_snapshots(ranks, states, ok, step).withColumn(
                    "line_id", F.lit(next_id + step - 1) + F.monotonically_increasing_id() * most
                )
                write_table(numbered.select("line_id", *STATE_COLUMNS), f"{state_dir.rstrip('/')}/new_step={step}")
            done = ok.where(F.col("remaining") == step).select("run_id")
            results.append(ranks.join(done, "run_id", "left_semi"))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out.select("run_id", "page", "rank")


def state_snapshots(ranks: DataFrame, states: DataFrame, runs: DataFrame, new_step: int) -> DataFrame:
    """``run_id``, ``step``, ``line``: ranks as snapshot lines, with the links of ``states``."""
    linked = ranks.join(states.select("run_id", "page", "links"), ["run_id", "page"], "left").join(
        runs.select("run_id", "completed_steps"), "run_id"
    )
    return linked.withColumn("links", F.coalesce("links", g.empty_links())).select(
        "run_id",
        (F.col("completed_steps") + new_step).cast("int").alias("step"),
        rank_state_line().alias("line"),
    )


def new_states(spark: SparkSession, state_dir: str) -> DataFrame:
    """``line_id``, ``run_id``, ``step``, ``line``: all states that resumed runs have written to ``state_dir``."""
    return spark.read.parquet(state_dir).select("line_id", *STATE_COLUMNS)


def pagerank_resume(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """``run_id``, ``page``, ``rank``: the final state of every resumable stopped run.

    The states of the new steps are written to ``state_dir``, or to a fresh folder under
    the checkpoint folder.
    """
    return resume_runs(
        read_table(spark, base_dir, "rank_runs"),
        read_table(spark, base_dir, "rank_snapshots"),
        state_dir=state_dir or scratch_path(spark, "resumed-states"),
    )


def step_runs_once(runs: DataFrame, snapshots: DataFrame, damping: float = g.DAMPING) -> DataFrame:
    """``run_id``, ``step``, ``page``, ``rank``, ``links``: one step from each unfinished run's state.

    Runs whose state cannot be used (see ``rejected_runs``) give no rows, as
    when resuming them.
    """
    states = last_complete_states(runs, snapshots)
    usable = run_checks(runs, states).where(F.col("reason").isNull())
    unfinished = usable.where(F.col("completed_steps") < F.col("iterations")).select(
        "run_id", "n_pages", "completed_steps"
    )
    state = states.join(unfinished, "run_id")
    base = F.lit(g.teleport_share(damping)) / F.col("n_pages")
    stepped = g.pagerank_step(
        state.select("run_id", "page", "rank", "links", "n_pages"), base, damping, keys=("run_id",)
    )
    return stepped.join(unfinished.select("run_id", "completed_steps"), "run_id").select(
        "run_id",
        (F.col("completed_steps") + 1).cast("int").alias("step"),
        "page",
        "rank",
        "links",
    )


def pagerank_step_from_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """One step applied to the last complete state of each unfinished run."""
    return step_runs_once(
        read_table(spark, base_dir, "rank_runs"), read_table(spark, base_dir, "rank_snapshots")
    )
