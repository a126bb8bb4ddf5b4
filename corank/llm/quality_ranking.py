"""Document quality learned from preferences between pairs of documents.

A Bradley-Terry model says how likely one document is preferred to another: the
logistic function of the difference of their scores. Scores are linear in a few
features of style, so fitting is a logistic regression on feature differences. The
cut between good and bad is the score quantile that leaves as many labelled
documents below it as are labelled bad.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corank.llm.labels import fold
from corank.llm.words import as_bytes
from corank.operators.ordering import number_rows
from corank.session import stored
from corank.sources.tables import read_table

# Documents whose scores differ by less than a cell are compared together with others.
CELL = 0.05
CELLS = 800
# The fit ends after so many steps at the latest.
STEPS = 30
FOLDS = 5
# The score given to a document that lies exactly on the cut.
CUT_SCORE = 0.3

# Kinds of bytes: 0 lower case or not ASCII, 1 upper case, 2 digit, 3 space,
# 4 exclamation mark, 5 symbol that prose rarely uses, 6 other punctuation.
KINDS = np.zeros(256, np.uint8)
KINDS[ord("A") : ord("Z") + 1] = 1
KINDS[ord("0") : ord("9") + 1] = 2
KINDS[: ord(" ") + 1] = 3
KINDS[ord("!")] = 4
KINDS[list(b"#$%&*+/<=>@[\\]^_`{|}~")] = 5
KINDS[list(b"\"'(),-.:;?")] = 6


class Ranker(NamedTuple):
    """Weights of the standardised features, and the score of the cut."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """Quality from 0 to 1; ``CUT_SCORE`` on the cut."""
        raw = (features - self.mean) / self.scale @ self.weights - self.cut
        return 1 / (1 + np.exp(-np.clip(raw + np.log(CUT_SCORE / (1 - CUT_SCORE)), -500, 500)))


def style(body: bytes | None) -> list[float]:
    """Features of a text: shares of kinds of characters, repetition, and lengths."""
    body = body or b""
    words = body.split()
    n = max(len(words), 1)
    kinds = np.bincount(KINDS[np.frombuffer(body, np.uint8)], minlength=7) / max(len(body), 1)
    lines = [line for line in body.split(b"\n") if line.strip()]
    return [
        *np.sqrt(kinds),
        np.log1p(len(words)),
        np.log1p(len(body) / n),
        1 - len(set(words)) / n,
        sum(map(eq, words, words[1:])) / n,
        1 - len(set(lines)) / max(len(lines), 1),
    ]


def summed(table: DataFrame, ranker: Ranker) -> tuple[np.ndarray, np.ndarray]:
    """Per cell, the sum of ``e @ e.T`` over its documents, with e a 1 and the standardised features.

    A cell holds the good or the other documents within a ``CELL`` of score. Returns the
    sums of both kinds. Tasks add up their documents, so only sums leave them.
    """
    size = len(ranker.weights) + 1

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = defaultdict(lambda: np.zeros((size, size)))
        for batch in batches:
            x = batch.column("features").flatten().to_numpy().reshape(-1, size - 1)
            x = np.column_stack([np.ones(len(x)), (x - ranker.mean) / ranker.scale])
            cells = np.clip(np.round(x[:, 1:] @ ranker.weights / CELL), -CELLS, CELLS).astype(np.int64) * 2
            cells += batch.column("good").to_numpy(zero_copy_only=False)
            for cell in np.unique(cells).tolist():
                inside = x[cells == cell]
                total[cell] += inside.T @ inside
        for cell, sums in total.items():
            columns = [np.full(size * size, cell), np.arange(size * size), sums.ravel()]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["cell", "place", "value"])

    found = (
        table.mapInArrow(add, "cell long, place long, value double")
        .groupBy("cell", "place").agg(F.sum("value").alias("value")).orderBy("cell", "place").toArrow()
    )
    good = found.column("cell").to_numpy()[:: size * size] % 2 == 1
    sums = found.column("value").to_numpy().reshape(-1, size, size)
    return sums[good], sums[~good]


def improved(weights: np.ndarray, good: np.ndarray, bad: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """One Newton step for the likelihood of all pairs of a good and another document, given their cells."""
    n_good, n_bad, x_good, x_bad = good[:, 0, 0], bad[:, 0, 0], good[:, 0, 1:], bad[:, 0, 1:]
    pairs = n_good.sum() * n_bad.sum()
    ahead = (x_good @ weights / n_good)[:, None] - x_bad @ weights / n_bad
    p = 1 / (1 + np.exp(np.clip(ahead, -500, 500)))  # chance of the other order
    gradient = (p @ n_bad @ x_good - n_good @ p @ x_bad) / pairs - ridge * weights
    q = p * (1 - p)
    mixed = x_good.T @ q @ x_bad
    curvature = np.tensordot(q @ n_bad, good[:, 1:, 1:], 1) + np.tensordot(n_good @ q, bad[:, 1:, 1:], 1) - mixed - mixed.T
    return weights + np.linalg.solve(curvature / pairs + ridge * np.eye(len(weights)), gradient)


def fit(table: DataFrame) -> Ranker:
    """Fit the ranker to all documents of ``table`` (features, good), which is read several times.

    Every good document is compared with every other one: documents of nearly the same
    score are compared together, so the work grows with their number alone. Where one of
    the two kinds is missing, no pair can be formed: all weights are zero and every
    document scores 0.5.
    """
    width = len(style(None))
    ranker = Ranker(np.zeros(width), np.ones(width), np.zeros(width), float(np.log(CUT_SCORE / (1 - CUT_SCORE))))
    good, bad = summed(table, ranker)
    if not len(good) or not len(bad):
        return ranker
    total = (good + bad)[0]
    mean = total[0, 1:] / total[0, 0]
    spread = np.sqrt(np.maximum(np.diag(total)[1:] / total[0, 0] - mean**2, 0)) + 1e-6
    # Rounded, so that the order in which tasks are added up does not show.
    ranker = ranker._replace(mean=mean.round(9), scale=spread.round(9))
    for _ in range(STEPS):
        weights = improved(ranker.weights, *summed(table, ranker)).round(6)
        moved = np.abs(weights - ranker.weights).max()
        ranker = ranker._replace(weights=weights)
        if moved < 1e-3 * np.abs(weights).max():
            break

    def rate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("features").flatten().to_numpy().reshape(-1, width)
            yield pa.RecordBatch.from_arrays([pa.array((x - ranker.mean) / ranker.scale @ ranker.weights)], ["raw"])

    below = int(bad[:, 0, 0].sum())
    # Numbered first, so that many equal scores can be sorted by several tasks.
    rated = table.mapInArrow(rate, "raw double").withColumn("row", F.monotonically_increasing_id())
    ranked = number_rows(rated, [F.col("raw"), F.col("row")])
    return ranker._replace(cut=ranked.where(F.col("position").isin(below, below + 1)).agg(F.avg("raw")).first()[0])


def train(docs: DataFrame, labels: DataFrame) -> Ranker:
    """Fit the ranker to ``labels.quality`` (1: good) on all labelled documents."""

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [style(body.as_py()) for body in batch.column("body")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found, pa.list_(pa.float64()))], ["doc_id", "features"]
            )

    known = labels.where(F.col("quality").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.col("quality") == 1).alias("good")
    )
    # Texts are measured where they are read; only their features meet the labels.
    measured = as_bytes(docs, F.col("doc_id").cast("long").alias("doc_id")).mapInArrow(
        measure, "doc_id long, features array<double>"
    )
    return fit(stored(measured.join(known, "doc_id").select("features", "good")))


def score(docs: DataFrame, ranker: Ranker) -> DataFrame:
    """doc_id and ``score`` of every document; null and empty texts are scored as empty."""

    def rate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([style(body.as_py()) for body in batch.column("body")])
            scores = ranker.score(found) if len(found) else []
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"]
            )

    return as_bytes(docs, F.col("doc_id").cast("long").alias("doc_id")).mapInArrow(
        rate, "doc_id long, score double"
    )


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels outside the held-out fold."""
    docs = read_table(spark, base_dir, "documents")
    labels = read_table(spark, base_dir, "labels").where(fold(FOLDS) != 0)
    return score(docs, train(docs, labels)).select(
        "doc_id",
        (fold(FOLDS) == 0).alias("held_out"),
        "score",
        (F.col("score") >= CUT_SCORE).cast("int").alias("predicted"),
    )
