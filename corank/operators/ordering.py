"""Numbered rankings: a global 1-based position in a total order, without a one-partition window.

A ``row_number()`` over an unpartitioned window would move every row into
one task. Instead the frame is range-partitioned and sorted by Spark, each
row is tagged with ``monotonically_increasing_id()`` (partition index in the
high bits, position within the sorted partition in the low bits), and the
result is materialised so the tags are stable. Per-partition row counts, one
small row per partition, give each partition's offset; that table's size is
bounded by the number of partitions, so broadcasting it is safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corank.session import materialize

_LOCAL_BITS = 33


def number_rows(df: DataFrame, order: Sequence[Column], position: str = "position") -> DataFrame:
    """``df`` sorted by ``order`` with a ``position`` column counting rows from 1.

    ``order`` must be a total order for the positions to be unique. The rows
    come back in position order, partition after partition.
    """
    tagged = materialize(df.orderBy(*order).withColumn("_row_id", F.monotonically_increasing_id()))
    part = F.shiftright("_row_id", _LOCAL_BITS)
    local = F.col("_row_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")).alias("_offset"),
    )
    columns = [c for c in tagged.columns if c != "_row_id"]
    joined = tagged.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    return joined.select(
        *columns, (local + F.col("_offset") + 1).cast("long").alias(position)
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int, position: str = "position") -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``, numbered from 1.

    Planned as a per-partition top-k and a merge of at most ``k`` rows per
    partition, so only the ``k`` survivors meet in one task.
    """
    if k < 0:
        raise ValueError("k must not be negative")
    head = df.orderBy(*order).limit(k)
    return head.withColumn(position, F.row_number().over(Window.orderBy(*order)))
