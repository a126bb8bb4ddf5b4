"""Severity of toxic language by cumulative-link ordinal regression.

The chance that a document's grade is at most k is the logistic function of a
threshold minus one linear score; the thresholds are ordered and all grades share the
weights. The score sums weights of words and word beginnings, so insults are found
in any inflection. Documents are scored where they are read: a task keeps the total
weight of every word it has met.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corank.llm.labels import labelled_sample
from corank.llm.words import as_bytes
from corank.sources.tables import read_table

# The model is fitted on at most so many labelled documents, with so many features.
SAMPLE_ROWS = 20_000
FEATURES = 400
# Lengths of the word beginnings used as features, in characters.
BEGINNINGS = (3, 4, 5, 6, 7)
# A toxic document's grade: 1 to GRADES by how densely it uses the telling words.
GRADES = 3
REMEMBERED_WORDS = 400_000


class Severity(NamedTuple):
    """Weights by feature, the weight of a text's length, and one threshold per grade."""

    weights: dict[str, float]
    length_weight: float
    thresholds: list[float]

    def grade_chances(self, score: np.ndarray) -> np.ndarray:
        """For each score, the chances that the grade is at least 1, 2 and so on."""
        with np.errstate(over="ignore"):
            return 1 / (1 + np.exp(np.array(self.thresholds) - np.asarray(score)[:, None]))


class FeatureUses(NamedTuple):
    """Which document uses which feature, both by their position, and how many times."""

    doc: np.ndarray
    feature: np.ndarray
    times: np.ndarray


class WordWeights(dict):
    """The total weight of a word's features, computed when the word is first met."""

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: bytes) -> float:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        total = self[word] = sum(self.weights.get(f, 0.0) for f in word_features(word))
        return total


def word_features(word: bytes) -> list[str]:
    """The lower-case word without punctuation around it (marked by a final space), and its beginnings."""
    text = word.decode("utf-8", "replace").lower().strip("\"'()[]<>.,;:!?*#$%&|-_")
    return [text + " ", *(text[:n] for n in BEGINNINGS if len(text) >= n)] if text else []


def feature_counts(body: bytes | None) -> Counter[str]:
    """How often each feature occurs in a text."""
    found: Counter[str] = Counter()
    for word, times in Counter((body or b"").split()).items():
        for feature in word_features(word):
            found[feature] += times
    return found


def telling_features(sample: DataFrame, limit: int = FEATURES) -> list[str]:
    """The features that distinguish toxic documents of the sample best.

    Tasks add up, per feature, the documents of either kind that use it, so one row
    per feature and batch is shuffled.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, list[int]] = defaultdict(lambda: [0, 0])
            for body, toxic in zip(batch.column("body"), batch.column("toxic").to_pylist()):
                for feature in feature_counts(body.as_py()):
                    found[feature][toxic] += 1
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(found, pa.string()),
                    pa.array([c[0] for c in found.values()], pa.int64()),
                    pa.array([c[1] for c in found.values()], pa.int64()),
                ],
                ["feature", "clean", "toxic"],
            )

    sizes = sample.agg(F.count_if(F.col("toxic") == 0), F.count_if(F.col("toxic") == 1)).first()
    if not all(sizes):
        return []
    clean, toxic = F.col("clean") / sizes[0], F.col("toxic") / sizes[1]
    both = (F.col("clean") + F.col("toxic")) / sum(sizes)
    rows = (
        as_bytes(sample, "toxic")
        .mapInArrow(count, "feature string, clean long, toxic long")
        .groupBy("feature")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where((F.col("toxic") >= 5) & (toxic > 2 * clean))
        .orderBy(((toxic - clean) / F.sqrt(both * (1.0001 - both))).desc(), "feature")
        .limit(limit)
        .collect()
    )
    return [row.feature for row in rows]


def fit(
    uses: FeatureUses, features: int, lengths: np.ndarray, toxic: np.ndarray, steps: int = 400
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds for feature counts of documents marked toxic or not.

    The labels say only whether a document is toxic. Its grade is the third of the
    toxic documents it falls into by the share of telling words. The last weight is that
    of a text's length. Most texts use few features, so only counts above 0 are held.
    """
    n, root = len(lengths), np.sqrt(np.maximum(lengths, 1))
    doc = np.concatenate([uses.doc, np.arange(n)])
    feature = np.concatenate([uses.feature, np.full(n, features)])
    x = np.concatenate([uses.times / root[uses.doc], root / 100])
    scale = np.sqrt(np.bincount(feature, x**2, features + 1) / n) + 1e-6
    x = x / scale[feature]
    density = np.bincount(uses.doc, uses.times, n) / np.maximum(lengths, 1)
    borders = np.quantile(density[toxic], np.arange(1, GRADES) / GRADES)
    grade = np.where(toxic, 1 + np.searchsorted(borders, density, side="right"), 0)

    def chance(weights: np.ndarray, bars: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(np.clip(bars - np.bincount(doc, x * weights[feature], n)[:, None], -60, 60)))

    weights, first, gaps = np.zeros(features + 1), np.log(1 / max(toxic.mean(), 1e-9) - 1), np.zeros(GRADES - 1)
    moments = [np.zeros(len(weights) + GRADES) for _ in range(2)]
    for step in range(1, steps + 1):
        widths = np.exp(gaps)
        p = chance(weights, first + np.concatenate([[0], np.cumsum(widths)]))
        # The chance of grade g is p[g-1] - p[g]; its logarithm's slope in the score is 1 - p[g-1] - p[g].
        upper = np.column_stack([np.ones(len(p)), p])
        lower = np.column_stack([p, np.zeros(len(p))])
        rows = np.arange(len(p))
        high, low = upper[rows, grade], lower[rows, grade]
        slope = 1 - high - low
        share = np.maximum(high - low, 1e-12)
        side = (grade[:, None] == np.arange(GRADES)) * 1.0 - (grade[:, None] == np.arange(1, GRADES + 1))
        bars = (p * (1 - p) * side / share[:, None]).mean(0)
        gradient = np.concatenate([
            np.bincount(feature, x * slope[doc], features + 1) / n - 1e-3 * weights,
            [bars.sum()],
            np.cumsum(bars[::-1])[::-1][1:] * widths,
        ])
        moments[0] = 0.9 * moments[0] + 0.1 * gradient
        moments[1] = 0.99 * moments[1] + 0.01 * gradient**2
        move = 0.05 * moments[0] / (1 - 0.9**step) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
        gaps = gaps + move[len(weights) + 1 :]
        first = first + move[len(weights)]
        weights = weights + move[: len(weights)]
    return weights / scale, first + np.concatenate([[0], np.cumsum(np.exp(gaps))])


def train(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> Severity:
    """Fit to ``labels.toxic`` (1: toxic) on at most ``rows`` labelled documents.

    Without both kinds of labels, or without any telling feature, every document
    gets severity 0.
    """
    sample = labelled_sample(docs, labels, "toxic", rows)
    features = telling_features(sample)
    if not features:
        return Severity({}, 0.0, [np.inf] * GRADES)
    places = {feature: place for place, feature in enumerate(features)}

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bodies = [body.as_py() or b"" for body in batch.column("body")]
            found = [{places[f]: n for f, n in feature_counts(b).items() if f in places} for b in bodies]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([list(f) for f in found], pa.list_(pa.int32())),
                    pa.array([list(f.values()) for f in found], pa.list_(pa.int32())),
                    pa.array([len(b.split()) for b in bodies], pa.int64()),
                    batch.column("toxic"),
                ],
                ["features", "times", "n_words", "toxic"],
            )

    found = as_bytes(sample, (F.col("toxic") == 1).alias("toxic")).mapInArrow(
        count, "features array<int>, times array<int>, n_words long, toxic boolean"
    ).toArrow()
    used = pc.list_value_length(found.column("features")).to_numpy()
    uses = FeatureUses(
        np.repeat(np.arange(len(found)), used),
        *(found.column(c).combine_chunks().flatten().to_numpy() for c in ("features", "times")),
    )
    lengths = found.column("n_words").to_numpy()
    weights, thresholds = fit(uses, len(features), lengths, np.array(found.column("toxic").to_pylist(), bool))
    return Severity(dict(zip(features, weights[:-1].tolist())), float(weights[-1]), thresholds.tolist())


def grade(docs: DataFrame, model: Severity) -> DataFrame:
    """All columns of ``docs`` with ``severity``, the expected grade, and ``toxic``.

    A document is toxic if a grade of at least 1 is likelier than not. Null and
    empty texts have severity 0. Input columns of these two names are replaced.
    """

    @F.pandas_udf("severity double, toxic boolean")
    def rate(bodies: pd.Series) -> pd.DataFrame:
        known = WordWeights(model.weights)
        scores = np.full(len(bodies), -np.inf)
        for i, body in enumerate(bodies):
            if words := (body or b"").split():
                root = len(words) ** 0.5
                scores[i] = sum(map(known.__getitem__, words)) / root + model.length_weight * root / 100
        chances = model.grade_chances(scores)
        return pd.DataFrame({"severity": chances.sum(1), "toxic": chances[:, 0] >= 0.5})

    made = ("severity", "toxic")
    kept = [c for c in docs.columns if c not in made]
    graded = docs.select(*kept, rate(F.col("text").cast("binary")).alias("_grade"))
    return graded.select(*kept, *(F.col(f"_grade.{c}").alias(c) for c in made))


def document_severity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected severity of every document, and whether it counts as toxic."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return grade(docs, train(docs, read_table(spark, base_dir, "labels"))).drop("text")
