"""Lengths of the documents in flat token files that have no index.

A token file is nothing but ids of a fixed width, with an end id after each document.
Files are read in blocks by many tasks; each finds the ends in its block by one vector
comparison. A document can span blocks, so the ends of each block are stitched to
those before it: running totals over one small row per block say how many documents a
file has before the block and where the last of them ended.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corank.session import materialize

BLOCK_BYTES = 4 * 2**20


# What pyarrow calls the file systems that Spark knows by another name.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def arrow_uri(path: str) -> str:
    """The address of a file for pyarrow, from the one that Spark gives."""
    scheme, _, rest = path.partition(":")
    return f"{ARROW_SCHEMES.get(scheme, scheme)}://{rest.removeprefix('//')}"


def block_ends(files: DataFrame, end_id: int, id_bytes: int, block_bytes: int) -> DataFrame:
    """path, block, tokens of the file, and the places of all end ids in each block."""

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow.fs import FileSystem

        for batch in batches:
            ends = []
            for path, block in zip(batch.column("path").to_pylist(), batch.column("block").to_pylist()):
                store, name = FileSystem.from_uri(arrow_uri(path))
                with store.open_input_file(name) as file:
                    file.seek(block * block_bytes)
                    data = file.read(block_bytes)
                ids = np.frombuffer(data, f"<u{id_bytes}", len(data) // id_bytes)
                ends.append(np.flatnonzero(ids == end_id) + block * (block_bytes // id_bytes))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("path", "block", "tokens")), pa.array(ends, pa.list_(pa.int64()))],
                ["path", "block", "tokens", "ends"],
            )

    last = F.greatest(F.ceil(F.col("length") / block_bytes) - 1, F.lit(0))
    blocks = files.select(
        "path", F.explode(F.sequence(F.lit(0), last)).alias("block"), F.expr(f"length div {id_bytes}").alias("tokens")
    )
    spread = blocks.repartition("path", "block")
    return spread.mapInArrow(find, "path string, block long, tokens long, ends array<long>")


def scan_documents(
    spark: SparkSession, folder: str, end_id: int, id_bytes: int = 2, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """file, document, start, n_tokens and ended for every document of the files in ``folder``.

    Documents are numbered from 0 in each file; ``n_tokens`` leaves out the end id.
    Tokens after a file's last end id are a document with ``ended`` false; an empty file
    has none. Ids are little-endian and unsigned; ``block_bytes`` must be a multiple of
    their width. Bytes at a file's end that make no whole id are ignored. Tasks read the
    files themselves, so executors need access to the folder's file system.
    """
    if block_bytes % id_bytes:
        raise ValueError("a block must hold whole ids")
    files = spark.read.format("binaryFile").option("pathGlobFilter", "[!_.]*").load(folder).select("path", "length")
    found = materialize(block_ends(files, end_id, id_bytes, block_bytes))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    stitched = (
        found.select("path", "block", F.size("ends").alias("count"), F.array_max("ends").alias("last"))
        .withColumn("document", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
        .withColumn("start", F.coalesce(F.max("last").over(earlier) + 1, F.lit(0)))
        .withColumn("final", F.lead("block").over(Window.partitionBy("path").orderBy("block")).isNull())
        .drop("count", "last")
    )
    # The rest after the last end of a file is closed by the file's length.
    after = F.coalesce(F.array_max("ends") + 1, F.col("start"))
    open_end = F.when(F.col("final") & (after < F.col("tokens")), F.array("tokens"))
    rest = F.coalesce(open_end, F.array().cast("array<long>"))
    closed = found.join(stitched, ["path", "block"]).withColumn("all", F.concat("ends", rest))
    # Within a block, each document starts after the end id before it.
    own_start = F.when(F.col("place") == 0, F.col("start")).otherwise(F.get("ends", F.col("place") - 1) + 1)
    return (
        closed.select(
            F.col("path").alias("file"), "document", "start", "ends", F.posexplode("all").alias("place", "end")
        )
        .withColumn("start", own_start)
        .select(
            "file",
            (F.col("document") + F.col("place")).alias("document"),
            "start",
            (F.col("end") - F.col("start")).alias("n_tokens"),
            (F.col("place") < F.size("ends")).alias("ended"),
        )
    )
