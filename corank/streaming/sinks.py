"""Exactly-once table upkeep for streaming queries.

Every micro-batch is written to its own folder ``{table}/batch_id={N}`` with
overwrite, so a batch replayed after a restart replaces its own earlier
attempt instead of adding to it. The current table is the latest row per
key over all batches (merge on read). Together with the query's checkpoint
(source offsets and operator state) a restart neither loses nor repeats
rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"


def table_pattern(base_dir: str, name: str) -> str:
    """A path pattern matching the table ``name`` in ``base_dir``, as a file or a folder.

    A streaming file source needs a folder or a pattern, not a single file,
    so the last character of the name is written as a one-letter class.
    """
    return f"{base_dir.rstrip('/')}/{name}.parque[t]"


def batch_path(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def write_batch(df: DataFrame, table: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write (or rewrite, on replay) one micro-batch's rows of ``table``."""
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(batch_path(table, batch_id))


def batch_writer(table: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each batch to ``table`` idempotently."""

    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(df, table, batch_id)

    return write


def read_batches(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All batches of ``table`` with their ``batch_id``; empty if none was written yet."""
    full = f"{schema}, {BATCH_COLUMN} bigint"
    try:
        return spark.read.schema(full).parquet(table)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], full)
        raise


def latest_rows(batches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row of the latest batch for every key (the current table)."""
    values = [c for c in batches.columns if c not in keys and c != BATCH_COLUMN]
    latest = batches.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_row")
    )
    return latest.select(*keys, *[F.col("_row")[c].alias(c) for c in values])


def run_until_caught_up(writer) -> None:
    """Start a configured ``DataStreamWriter`` on the data available now and wait for it."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
