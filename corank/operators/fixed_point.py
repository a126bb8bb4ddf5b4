"""Values that pages pass on along their links until they settle.

Each page has a constant and gets a share of the value of every page that links to it.
Only pages that are linked to and link on can change each other, so the loop runs over
them alone: pages without links to them have their constant, and pages that link nowhere
get their value once, at the end.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corank.session import keep, stored

# Steps between two jumps ahead.
STEPS = 5


def _sums(*parts: DataFrame) -> DataFrame:
    return reduce(DataFrame.union, parts).groupBy("page").agg(F.sum("value").alias("value"))


def _passed(links: DataFrame, values: DataFrame) -> DataFrame:
    """``page``, ``value``: what each link passes on."""
    sent = links.join(values, F.col("page") == F.col("src"))
    return sent.select(F.col("dst").alias("page"), (F.col("share") * F.col("value")).alias("value"))


def jump(products: np.ndarray) -> np.ndarray:
    """How much of each of the last states to take, so that the steps from them cancel out best.

    ``products`` are the scalar products of the steps.
    """
    size = np.sqrt(np.maximum(np.diag(products), 1e-300))
    # The small addition keeps it solvable where the steps cancel out entirely.
    shares = np.linalg.solve(products / np.outer(size, size) + 1e-13 * np.eye(len(size)), 1 / size) / size
    return shares / shares.sum()


def fixed_point(
    constants: DataFrame,
    links: DataFrame,
    start: DataFrame | None = None,
    known: DataFrame | None = None,
    least: float = 1e-300,
    tolerance: float = 1e-8,
    steps: int = STEPS,
    max_steps: int = 5000,
    accelerate: bool = True,
) -> tuple[DataFrame, int]:
    """``page``, ``value`` = constant + the sum of share * value(src) over the links to the page, and the steps taken.

    ``constants`` and ``start`` are (page, value), ``links`` are (src, dst, share), each pair
    once; all are read several times. Only pages with a constant and those that links lead to
    from there get a row. It ends when a step changes no value by more than ``tolerance`` of
    the value, to which that of ``known`` is added, or of ``least`` if that is more. Raises if
    ``max_steps`` are not enough.
    """
    sources, targets = links.select(F.col("src").alias("page")).distinct(), links.select(F.col("dst").alias("page")).distinct()
    middle = stored(sources.join(targets, "page", "left_semi"))
    rim = stored(constants.join(targets, "page", "left_anti").select("page", "value"))
    first = stored(_sums(constants.select("page", "value"), _passed(links, rim)).join(middle, "page", "left_semi"))
    inner = links.join(middle.toDF("src"), "src", "left_semi").join(middle.toDF("dst"), "dst", "left_semi")
    # A link to itself without a share hands a page's constant and earlier values on to its next row.
    inner = inner.select("src", "dst", "share").union(middle.select("page", "page", F.lit(None).cast("double")))
    inner = keep(inner.repartition(int(links.sparkSession.conf.get("spark.sql.shuffle.partitions")), "src"))
    itself = F.col("share").isNull()
    state = first.select("page", F.col("value").alias("constant"), F.col("value").alias("x0"))
    if start is not None:
        begun = start.join(middle, "page", "left_semi").select("page", F.lit(0.0).alias("constant"), F.col("value").alias("x0"))
        state = (
            first.select("page", F.col("value").alias("constant"), F.lit(0.0).alias("x0")).union(begun)
            .groupBy("page").agg(F.sum("constant").alias("constant"), F.sum("x0").alias("x0"))
        )
    taken, names = 0, [f"x{k}" for k in range(steps + 1)]
    try:
        while True:
            table = state
            for last, new in zip(names, names[1:]):
                held = [c for c in table.columns if c != "page"]
                sent = inner.join(table.hint("shuffle_hash"), F.col("page") == F.col("src")).select(
                    F.col("dst").alias("page"),
                    *(F.when(itself, F.col(c)).otherwise(0.0).alias(c) for c in held),
                    F.when(itself, F.col("constant")).otherwise(F.col("share") * F.col(last)).alias(new),
                )
                table = sent.groupBy("page").agg(*(F.sum(c).alias(c) for c in (*held, new)))
            table = stored(table)
            taken += steps
            total = F.col(names[-1])
            compared = table
            if known is not None:
                compared = table.join(known.select("page", F.col("value").alias("known")), "page", "left")
                total = total + F.coalesce("known", F.lit(0.0))
            moves = [(F.col(b) - F.col(a)) / F.greatest(F.abs(total), F.lit(least)) for a, b in zip(names, names[1:])]
            *products, change = compared.agg(*(F.sum(a * b) for a in moves for b in moves), F.max(F.abs(moves[-1]))).first()
            if not change or change < tolerance:
                break
            if taken >= max_steps:
                raise RuntimeError(f"values did not converge in {taken} steps: the last one changed one by {change:.3g} of its value")
            weights = jump(np.array(products).reshape(steps, steps)) if accelerate else np.eye(steps)[-1]
            ahead = sum(F.lit(float(w)) * F.col(x) for w, x in zip(weights, names[1:]))
            state = table.select("page", "constant", ahead.alias("x0"))
    finally:
        inner.unpersist()
    settled = table.select("page", F.col(names[-1]).alias("value"))
    return stored(_sums(constants.select("page", "value"), _passed(links, rim.union(settled)))), taken
