"""Session-level helpers: where to materialise intermediate tables, and size-checked broadcasts.

Iterative jobs cut their lineage with ``DataFrame.checkpoint()``, which
writes to the cluster's shared checkpoint folder (``spark.checkpoint.dir``).
On a cluster that folder must be configured; only a local session, where
every task runs on this machine, gets a private folder when none is set.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a side may have and still be broadcast on our own hint.
MAX_BROADCAST_ROWS = 500_000
# A scan with this many partitions is large enough to be left as it is on any cluster.
MAX_SPREAD = 64
# Keys with this many rows or more are joined without bringing their rows together.
CROWDED_KEY = 1_000_000


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a private local folder only for a local master."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; iterative jobs need a shared folder "
            "that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="corank-checkpoints-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing path under the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and return a frame reading it.

    The result no longer depends on ``df``'s lineage, so it survives the
    loss of the executors that computed it and later plans stay small.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as a table under the checkpoint folder and return a frame reading it.

    For loops that join a state with what was made from it: the planner takes the size of a
    written table from its files. It estimates a checkpoint from the plan before it, and in
    such loops that estimate squares with every step until planning takes all the time.
    """
    path = scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keep(df: DataFrame) -> DataFrame:
    """Persist a reused, short-lineage input (memory, spilling to disk).

    Unlike a checkpoint, the cached plan keeps its partitioning, so joins on
    the same keys need no new shuffle; lost blocks are recomputed from the
    (short) lineage.
    """
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def spread(df: DataFrame) -> DataFrame:
    """Spread a frame read as fewer partitions than the cluster has cores.

    A table stored as one large row group is read by one task; tokenizing
    it there would leave the other cores idle. When the scan already has
    enough partitions (as any large input does) the frame is unchanged and
    no shuffle is added.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parallelism) if df.rdd.getNumPartitions() < min(parallelism, MAX_SPREAD) else df


def broadcast_if_small(df: DataFrame, rows: int, limit: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast of ``df`` only when its known row count is within ``limit``.

    ``rows`` must be a count of ``df`` taken by the caller. Above the limit the
    frame is returned unchanged and Spark plans a shuffled join.
    """
    return F.broadcast(df) if rows <= limit else df


def join_values(rows: DataFrame, values: DataFrame, key: str, number: str) -> DataFrame:
    """``rows`` joined to ``values``, one row per ``key``, whose column ``number`` says how many of ``rows`` have that key.

    A shuffled join would bring all rows of a key into one task. Crowded keys are few, as each
    takes its share of the rows, so their values are broadcast. ``values`` is read several times.
    """
    crowded = F.broadcast(values.where(F.col(number) >= CROWDED_KEY))
    rest = rows.join(crowded.select(key), key, "left_anti").join(values.where(F.col(number) < CROWDED_KEY), key)
    return rows.join(crowded, key).unionByName(rest)
