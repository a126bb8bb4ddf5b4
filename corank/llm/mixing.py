"""Mixing sources to target weights along a time-varying curriculum.

Sources share the whole volume by weight, none above a multiple of its own size.
Within a source, documents stand in a fixed pseudo-random order and are taken from
its start, over and over, until the target is reached. A source's schedule says how
its weight changes during training; its integral is the source's cumulative demand
for words, and the inverse of that gives every taken document its training position.

No source is ever gathered in one task: running totals are taken within slices of a
source, and a slice's start comes from the small table of slice totals.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from corank.llm.words import count_words, row_key, set_aside
from corank.session import broadcast_if_small, materialize
from corank.sources.tables import read_table

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
SLICE_BITS = 10

Schedule = Sequence[tuple[float, float]]
# (training time from 0 to 1, relative weight), linear in between: the heaviest
# sources fade, the middle ones keep their weight, and the lightest grow.
SCHEDULES: tuple[Schedule, ...] = (
    ((0.0, 1.5), (1.0, 0.5)),
    ((0.0, 1.0), (1.0, 1.0)),
    ((0.0, 0.5), (0.5, 0.5), (1.0, 2.0)),
)


def demand_time(share: Column, schedule: Schedule) -> Column:
    """The training time at which a source has handed out ``share`` of its words."""
    areas = [
        (t1 - t0) * (w0 + w1) / 2 for (t0, w0), (t1, w1) in zip(schedule, schedule[1:])
    ]
    total, before, time = sum(areas), 0.0, F.lit(float(schedule[-1][0]))
    parts = []
    for (t0, w0), (t1, w1), area in zip(schedule, schedule[1:], areas):
        rest = F.greatest(share * total - before, F.lit(0.0))
        slope = (w1 - w0) / (t1 - t0)
        root = F.sqrt(F.greatest(F.lit(w0 * w0) + 2 * slope * rest, F.lit(0.0)))
        before += area
        parts.append((before, F.lit(t0) + F.try_divide(2 * rest, F.lit(w0) + root)))
    for end, inverse in reversed(parts):
        time = F.when(share * total < end, inverse).otherwise(time)
    return time


def source_targets(
    totals: DataFrame, weights: Sequence[int] = WEIGHTS, most_repeats: int = MOST_REPEATS
) -> DataFrame:
    """Words to take from each source: source, source_size, turn, target.

    ``totals`` has one row per source (null included) with its ``source_size``.
    Sources reach their limit in the order of limit per weight, so one running sum
    in that order finds all that stop there; the rest share what is left by weight.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("turn") % len(weights) + 1).cast("int"))
    every = Window.partitionBy()
    earlier = Window.orderBy(F.col("limit") / F.col("weight"), "turn").rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranked = (
        totals.withColumn("turn", turn)
        .withColumn("weight", weight.cast("double"))
        .withColumn("limit", most_repeats * F.col("source_size").cast("double"))
        .withColumn("words", F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0)))
        .withColumn("weights", F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0)))
        .withColumn("level", F.col("words") / F.col("weights"))
        .withColumn("stops", F.col("weight") * F.col("level") >= F.col("limit"))
    )
    level = F.min(F.when(~F.col("stops"), F.struct(F.col("limit") / F.col("weight"), "turn", "level"))).over(every)
    return ranked.withColumn("shared", level["level"]).select(
        "source", "source_size", "turn",
        F.when(F.col("stops"), F.col("limit")).otherwise(F.col("weight") * F.col("shared")).alias("target"),
    )


def mix(
    docs: DataFrame,
    weights: Sequence[int] = WEIGHTS,
    schedules: Sequence[Schedule] = SCHEDULES,
    most_repeats: int = MOST_REPEATS,
) -> DataFrame:
    """The documents with size, source_size, target, taken and ``takes``.

    ``takes`` lists each time a document is used: its number of words and its
    training position from 0 to 1. Where a source's target ends within a document,
    only that many of its words are taken. Documents without words are never taken.
    The order depends on doc_id and text alone, so reruns agree; repeated rows are
    documents of their own. Input columns of these names are replaced.
    """
    made = ("size", "source_size", "target", "taken", "takes")
    place = F.shiftrightunsigned("_order", 64 - SLICE_BITS)
    docs, own = set_aside(docs.drop(*made), "doc_id", "source", "text")
    sized = (
        docs.withColumn("size", count_words(F.col("text").cast("binary")))
        .withColumn("_order", row_key())
        .withColumn("_slice", place)
    )
    slices = materialize(sized.groupBy("source", "_slice").agg(F.sum("size").alias("words")))
    targets = source_targets(slices.groupBy("source").agg(F.sum("words").alias("source_size")))
    earlier = Window.partitionBy("source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.withColumn("start", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
    starts = starts.alias("a").join(
        targets.alias("b"), F.col("a.source").eqNullSafe(F.col("b.source"))
    ).select(
        F.col("a.source").alias("_source"), F.col("_slice").alias("_in"), F.col("start").alias("_start"),
        F.col("turn").alias("_turn"), "source_size", "target",
    )
    starts = broadcast_if_small(starts, slices.count())
    within = (
        Window.partitionBy("source", "_slice").orderBy("_order").rowsBetween(Window.unboundedPreceding, -1)
    )
    placed = (
        sized.withColumn("_before", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_slice") == F.col("_in")))
        .withColumn("_before", F.col("_before") + F.col("_start"))
    )

    def take(turn: Column) -> Column:
        begin = F.col("_before") + turn * F.col("source_size")
        share = F.try_divide(begin.cast("double"), F.col("target"))
        time = F.lit(None).cast("double")
        for i, schedule in enumerate(schedules):
            time = F.when(F.col("_turn") % len(schedules) == i, demand_time(share, schedule)).otherwise(time)
        words = F.least(F.round("target").cast("long") - begin, F.col("size"))
        return F.struct(words.alias("words"), time.alias("position"))

    takes = F.filter(F.array(*(take(F.lit(k)) for k in range(most_repeats))), lambda t: t["words"] > 0)
    return placed.withColumn("takes", takes).withColumn(
        "taken", F.aggregate("takes", F.lit(0).cast("long"), lambda total, t: total + t["words"])
    ).select(*docs.columns, *made).withColumnsRenamed(own)


def training_order(mixed: DataFrame) -> DataFrame:
    """One row per use of a document, range-sorted by training position.

    The text of a use is cut after the words taken. Adds ``position`` and drops
    the columns that ``mix`` added. An input column ``position`` is replaced.
    """
    mixed = mixed.drop("source_size", "target", "taken", "position")
    mixed, own = set_aside(mixed, "doc_id", "source", "text", "size", "takes")
    used = mixed.withColumn("take", F.explode("takes"))
    cut = F.col("take.words") < F.col("size")
    start = first_words(F.when(cut, F.col("text")).cast("binary"), "take.words")
    return (
        used.withColumn("text", F.when(cut, start).otherwise(F.col("text")))
        .withColumn("position", F.col("take.position"))
        .drop("take", "size", "takes")
        .orderBy("position", "doc_id")
        .withColumnsRenamed(own)
    )


@F.pandas_udf(StringType())
def first_words(bodies: pd.Series, words: pd.Series) -> pd.Series:
    """The start of each text that ends with the given number of its words."""
    found = []
    for body, n in zip(bodies, words):
        if body is None:
            found.append(None)
        else:
            rest = body.split(None, n)[n:]
            found.append(body[: len(body) - len(rest[0])].rstrip().decode() if rest else body.decode())
    return pd.Series(found, dtype=object)


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words the mix takes of every document, in order of first training position."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "source", "text")
    return (
        mix(docs)
        .select("doc_id", "size", "source_size", "target", "taken", F.get("takes", 0)["position"].alias("position"))
        .orderBy(F.col("position").asc_nulls_last(), "doc_id")
    )
