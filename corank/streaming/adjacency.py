"""Streaming upkeep of the page-to-links table, and rank refreshes as lines arrive.

Each micro-batch of new adjacency lines (deduplicated on ``line_id`` by
the stream) is classified. Usable lines are appended to a declarations
table, unusable ones to the quarantine, and every page the batch touches
is rebuilt from all of its declarations, so that its links stay in
ascending ``line_id`` order whatever the arrival order. All writes are
idempotent per batch (see ``corank.streaming.sinks``). A batch reads
only the declarations of batches up to its own id, whose folder it has just
rewritten, so a replayed batch never counts its first attempt twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corank.plans.continued import begin_run, continue_run, described_run, written_states
from corank.plans.pagerank import fixed_iteration_ranks, state_path
from corank.session import scratch_path
from corank.sources.adjacency import (
    adjacency_table,
    classify_adjacency_lines,
    declarations,
    link_occurrences,
    quarantine,
)
from corank.sources.sinks import complete_path, path_exists
from corank.sources.tables import read_table
from corank.streaming.sinks import (
    BATCH_COLUMN,
    latest_rows,
    read_batches,
    run_until_caught_up,
    table_pattern,
    write_batch,
)

DECLARATION_SCHEMA = "line_id bigint, page string, links array<string>, bucket int"
# Declarations are stored by a hash of their page, so a batch reads only what it touches.
PAGE_BUCKETS = 256
PAGE_SCHEMA = "page string, links array<string>, n_links bigint"
QUARANTINE_SCHEMA = "line_id bigint, file_path string, reason string"
STATE_SCHEMA = "step int, page string, rank double, links array<string>, n_pages bigint"
RANK_SCHEMA = "page string, rank double"


def adjacency_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """``adjacency_lines`` of ``base_dir`` read as a stream, each ``line_id`` once."""
    schema = read_table(spark, base_dir, "adjacency_lines").schema
    lines = spark.readStream.schema(schema).parquet(table_pattern(base_dir, "adjacency_lines"))
    return lines.dropDuplicates(["line_id"])


class AdjacencyUpkeep:
    """The ``foreachBatch`` function that merges new lines into the page table under ``root``.

    With ``rank=True`` it also rewrites the ranks of the current graph after
    every batch (ten steps from rank 1 over all declarations so far). With
    ``states=True`` such a refresh writes its state after every step, and goes on from
    the last whole one when its batch is repeated after a stop.
    """

    def __init__(self, root: str, rank: bool = False, states: bool = False):
        self.root = root.rstrip("/")
        self.rank = rank
        self.states = states

    @property
    def declarations(self) -> str:
        return f"{self.root}/declarations"

    @property
    def pages(self) -> str:
        return f"{self.root}/pages"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def ranks(self) -> str:
        return f"{self.root}/ranks"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        classified = classify_adjacency_lines(batch).persist()
        try:
            write_batch(quarantine(classified), self.quarantine, batch_id)
            bucket = F.pmod(F.xxhash64("page"), F.lit(PAGE_BUCKETS)).cast("int")
            new = declarations(classified).withColumn("bucket", bucket)
            write_batch(new.repartition("bucket"), self.declarations, batch_id, ["bucket"])
            buckets = [row.bucket for row in new.select("bucket").distinct().collect()]
            current = (
                read_batches(spark, self.declarations, DECLARATION_SCHEMA)
                .where(F.col(BATCH_COLUMN) <= batch_id)
                .drop(BATCH_COLUMN)
            )
            touched = current.where(F.col("bucket").isin(buckets)).join(
                new.select("page").distinct(), "page", "left_semi"
            )
            write_batch(adjacency_table(touched), self.pages, batch_id)
        finally:
            classified.unpersist()
        if self.states:
            self.refresh_states(current, batch_id)
        if self.rank:
            ranks = fixed_iteration_ranks(
                current.select("page").distinct(), link_occurrences(current).select("src", "dst")
            )
            write_batch(ranks, self.ranks, batch_id)

    def states_path(self, batch_id: int) -> str:
        """The folder of the refresh after a batch."""
        return f"{self.root}/states/{BATCH_COLUMN}={batch_id}"

    def refresh_states(self, current: DataFrame, batch_id: int) -> None:
        """Rank the whole graph so far, or finish the refresh that this batch began before."""
        spark, path = current.sparkSession, self.states_path(batch_id)
        if described_run(spark, path) is not None and complete_path(spark, state_path(path, 0)) is not None:
            continue_run(spark, path)
        else:
            edges = link_occurrences(current).select("src", "dst")
            begin_run(current.select("page").distinct(), edges, adjacency_table(current), path)

    def page_table(self, spark: SparkSession) -> DataFrame:
        """The current page table: the latest rebuilt row of every page."""
        return latest_rows(read_batches(spark, self.pages, PAGE_SCHEMA), ["page"])

    def quarantined(self, spark: SparkSession) -> DataFrame:
        return read_batches(spark, self.quarantine, QUARANTINE_SCHEMA).drop(BATCH_COLUMN)

    def current_states(self, spark: SparkSession) -> DataFrame:
        """``step``, ``page``, ``rank``, ``links``, ``n_pages`` of the latest refresh."""
        batch = 0
        while path_exists(spark, self.states_path(batch + 1)):
            batch += 1
        if not path_exists(spark, self.states_path(batch)):
            return spark.createDataFrame([], STATE_SCHEMA)
        return written_states(spark, self.states_path(batch))

    def current_ranks(self, spark: SparkSession) -> DataFrame:
        """The ranks written after the latest batch."""
        ranks = read_batches(spark, self.ranks, RANK_SCHEMA)
        last = ranks.agg(F.max(BATCH_COLUMN).alias("_last"))
        return ranks.join(last, ranks[BATCH_COLUMN] == last["_last"], "left_semi").select(
            "page", "rank"
        )


def run_adjacency_upkeep(lines: DataFrame, upkeep: AdjacencyUpkeep, checkpoint: str) -> None:
    """Process the lines available now with ``upkeep``."""
    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(upkeep)
    run_until_caught_up(writer)


def stream_adjacency_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """``page``, ``links``, ``n_links`` kept current by a stream over ``adjacency_lines``."""
    root = scratch_path(spark, "adjacency-upsert")
    upkeep = AdjacencyUpkeep(f"{root}/tables")
    run_adjacency_upkeep(adjacency_stream(spark, base_dir), upkeep, f"{root}/checkpoint")
    return upkeep.page_table(spark)


def stream_pagerank_on_arrival(spark: SparkSession, base_dir: str) -> DataFrame:
    """``page``, ``rank`` of the graph as it stands after the latest arrived lines."""
    root = scratch_path(spark, "pagerank-on-arrival")
    upkeep = AdjacencyUpkeep(f"{root}/tables", rank=True)
    run_adjacency_upkeep(adjacency_stream(spark, base_dir), upkeep, f"{root}/checkpoint")
    return upkeep.current_ranks(spark)


def stream_rank_state_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """``step``, ``page``, ``rank``, ``links``, ``n_pages``: every state of the refresh over all lines."""
    root = scratch_path(spark, "rank-state-snapshots")
    upkeep = AdjacencyUpkeep(f"{root}/tables", states=True)
    run_adjacency_upkeep(adjacency_stream(spark, base_dir), upkeep, f"{root}/checkpoint")
    return upkeep.current_states(spark)
