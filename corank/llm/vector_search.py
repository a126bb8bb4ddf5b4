"""Nearest neighbours by multiprobe locality-sensitive hashing.

A p-stable hash cuts the projection of a vector on a random direction into cells; a
table's bucket joins the cells of several directions. Near vectors mostly share a
bucket or lie in one next to it, so a query visits buckets around its own in the
order of how likely they are to hold neighbours, and the candidates of all tables are
compared exactly.

Vectors are dealt to blocks of bounded size that are hashed where they lie; every
query visits every block. Both sides are split, so no task holds all of either.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corank.sources.tables import read_table

TABLES = 4
DIRECTIONS = 8
PROBES = 80
# Width of a cell, relative to the root mean square length of the vectors.
CELL = 2.5
BLOCK_VECTORS = 5_000
BLOCK_QUERIES = 5_000
NEIGHBOURS = 10


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding (as doubles) of vectors that can be compared, repeated rows once.

    Null and zero vectors and vectors with null or non-finite components are left out.
    """
    real = F.col("embedding").cast("array<double>")
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (
        vectors.select(F.col("vec_id").cast("long").alias("vec_id"), real.alias("embedding"))
        .where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull())
        .where(~bad & F.exists("embedding", lambda x: x != 0))
        .distinct()
    )


def probes(cells: np.ndarray, count: int) -> np.ndarray:
    """The buckets to visit for each query's position in its cells, likeliest first.

    Leaving a cell on one side costs the squared distance to that side; the cheapest
    combinations of moves by one cell come first. The result has the axes query,
    bucket and direction.
    """
    inside = cells - np.floor(cells)
    moves = np.array(list(product((-1, 0, 1), repeat=cells.shape[1])))
    costs = np.stack([inside, np.zeros_like(inside), 1 - inside]) ** 2
    total = sum(costs[:, :, d][moves[:, d] + 1] for d in range(cells.shape[1])).T
    count = min(count, len(moves))
    best = np.argpartition(total, count - 1, axis=1)[:, :count]
    best = np.take_along_axis(best, np.argsort(np.take_along_axis(total, best, 1), axis=1), 1)
    return (np.floor(cells)[:, None] + moves[best]).astype(np.int64)


def nearest(
    queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, neighbours: int, length: float
) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query, ids and distances of the nearest vectors found in one block.

    Where the visited buckets hold too few vectors, the whole block is compared.
    """
    rng = np.random.default_rng(0)
    found: list[list[np.ndarray]] = [[] for _ in queries]
    for _ in range(TABLES):
        directions = rng.standard_normal((vectors.shape[1], DIRECTIONS)) / (CELL * length)
        shift = rng.random(DIRECTIONS)
        buckets: dict[bytes, list[int]] = {}
        for row, bucket in enumerate(np.floor(vectors @ directions + shift).astype(np.int64)):
            buckets.setdefault(bucket.tobytes(), []).append(row)
        tables = {bucket: np.array(rows) for bucket, rows in buckets.items()}
        for start in range(0, len(queries), 256):
            visited = probes(queries[start : start + 256] @ directions + shift, PROBES)
            for query, keys in enumerate(visited, start):
                found[query] += [tables[k] for k in map(np.ndarray.tobytes, keys) if k in tables]
    results = []
    for query, rows in zip(queries, found):
        near = np.unique(np.concatenate(rows)) if rows else np.empty(0, np.int64)
        if len(near) < neighbours:
            near = np.arange(len(vectors))
        distances = np.sqrt(((vectors[near] - query) ** 2).sum(1))
        best = np.lexsort((ids[near], distances))[:neighbours]
        results.append((ids[near][best], distances[best]))
    return results


def search(vectors: DataFrame, queries: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """The nearest vectors found for each query: query_id, rank, vec_id, score.

    Both tables have vec_id and embedding. Vectors that cannot be compared take no
    part, nor do those with another number of components than most. A query is never its own neighbour; ties go to the smaller vec_id. Where
    there are fewer other vectors than asked for, all are returned. Of equal vectors
    only the first few ids can be neighbours, so no more are compared, and equal
    queries are searched once.
    """
    own = F.xxhash64("embedding")
    indexed, asked = usable(vectors), usable(queries)
    sizes = indexed.groupBy(F.size("embedding").alias("n")).count()
    common = sizes.orderBy(F.desc("count"), "n").first()
    alike = F.size("embedding") == (common.n if common else 0)
    indexed, asked = (table.where(alike).withColumn("same", own) for table in (indexed, asked))
    first = F.row_number().over(Window.partitionBy("same").orderBy("vec_id"))
    indexed = indexed.withColumn("copy", first).where(F.col("copy") <= neighbours + 1)
    size = indexed.agg(
        F.count(F.lit(1)), F.avg(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x))
    ).first()
    length = (size[1] or 1.0) ** 0.5
    distinct = asked.groupBy("same").agg(F.min_by("embedding", "vec_id").alias("embedding"))
    blocks = max(1, -(-size[0] // BLOCK_VECTORS))
    parts = max(1, -(-asked.count() // BLOCK_QUERIES))

    def block_search(left: pa.Table, right: pa.Table) -> pa.Table:
        ids, distances, keys = [np.empty(0, np.int64)], [np.empty(0)], [np.empty(0, np.int64)]
        if len(left) and len(right):
            x = left.column("embedding").combine_chunks().flatten().to_numpy().reshape(len(left), -1)
            q = right.column("embedding").combine_chunks().flatten().to_numpy().reshape(len(right), -1)
            found = nearest(q, x, left.column("vec_id").to_numpy(), neighbours + 1, length)
            for key, (near, score) in zip(right.column("same").to_pylist(), found):
                ids.append(near)
                distances.append(score)
                keys.append(np.full(len(near), key))
        return pa.table(
            {"same": np.concatenate(keys), "vec_id": np.concatenate(ids), "score": np.concatenate(distances)}
        )

    every_part = F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    left = indexed.select("vec_id", "embedding", block.alias("block"), every_part.alias("part"))
    right = distinct.select(
        "same", "embedding", F.pmod("same", F.lit(parts)).cast("int").alias("part"), every_block.alias("block")
    )
    found = (
        left.groupBy("block", "part")
        .cogroup(right.groupBy("block", "part"))
        .applyInArrow(block_search, "same long, vec_id long, score double")
    )
    order = Window.partitionBy("same").orderBy("score", "vec_id")
    best = found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= neighbours + 1)
    pairs = asked.select(F.col("vec_id").alias("query_id"), "same").join(best, "same")
    pairs = pairs.where(F.col("query_id") != F.col("vec_id"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("place"))
    return (
        pairs.withColumn("rank", rank)
        .where(F.col("rank") <= neighbours)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = read_table(spark, base_dir, "embeddings")
    return search(vectors, vectors.where(F.col("vec_id") % 100 == 0))
