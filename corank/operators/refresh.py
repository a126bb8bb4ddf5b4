"""Bring converged ranks up to date after the link graph changed.

Multiplied by the number of declared pages N, the fixed point of the rank update does not
depend on N. A page's scaled rank can therefore only change if a chain of links leads to it
from a page whose own links changed. Only such pages are visited: each holds its own
change and passes it on along its links until all changes have settled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corank.operators.fixed_point import fixed_point
from corank.operators.graph import DAMPING, teleport_share
from corank.session import materialize, stored

# The search ends when a step changes no rank by more than this share of it.
TOLERANCE = 1e-8


def _link_lists(edges: DataFrame, name: str) -> DataFrame:
    """src, and under ``name`` its number of links and a digest of them."""
    digest = F.sum(F.xxhash64("dst").cast("decimal(38, 0)"))
    return edges.groupBy("src").agg(F.struct(F.count(F.lit(1)).alias("degree"), digest.alias("digest")).alias(name))


def refreshed_ranks(
    ranks: DataFrame,
    n_before: int,
    before: DataFrame,
    pages: DataFrame,
    after: DataFrame,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
) -> tuple[DataFrame, DataFrame]:
    """The ranks of the changed graph (page, rank), and the pages that were visited (page, change).

    ``ranks`` are the converged ranks of the graph with ``n_before`` declared pages and the
    links ``before``. The new graph has the declared ``pages`` and the links ``after``; links
    are (src, dst), one row for each occurrence. ``change`` is that of the scaled rank.
    """
    base = teleport_share(damping)
    scaled = ranks.select("page", (F.col("rank") * F.lit(n_before)).alias("scaled"))
    vertices = pages.select("page").union(after.select("dst")).distinct()
    lists = _link_lists(before, "old").join(_link_lists(after, "new"), "src", "full_outer")
    changed = lists.where(~F.col("old").eqNullSafe(F.col("new"))).join(scaled, F.col("src") == F.col("page"))
    changed = materialize(changed.select("src", "scaled", F.col("old.degree").alias("old"), F.col("new.degree").alias("new")))
    sent = F.lit(damping) * F.col("scaled")
    first = (
        after.join(changed, "src").select(F.col("dst").alias("page"), (sent / F.col("new")).alias("waiting"))
        .union(before.join(changed, "src").select("dst", -sent / F.col("old")))
        .union(vertices.join(scaled, "page", "left_anti").select("page", F.lit(base)))
    )
    names = stored(vertices.select("page", F.monotonically_increasing_id().alias("id")))
    degrees = after.groupBy("src").agg(F.count(F.lit(1)).alias("degree"))
    pairs = after.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("times")).join(degrees, "src")
    links = stored(
        pairs.join(names.toDF("src", "from"), "src").join(names.toDF("dst", "to"), "dst")
        .select(F.col("from").alias("src"), F.col("to").alias("dst"), (F.lit(damping) * F.col("times") / F.col("degree")).alias("share"))
    )
    waiting = first.groupBy("page").agg(F.sum("waiting").alias("value")).join(names, "page").select(F.col("id").alias("page"), "value")
    known = stored(scaled.join(names, "page").select(F.col("id").alias("page"), F.col("scaled").alias("value")))
    found = fixed_point(stored(waiting), links, known=known, least=base, tolerance=tolerance)[0]
    changes = names.join(found.toDF("id", "change"), "id").select("page", "change")
    total = F.coalesce("scaled", F.lit(0.0)) + F.coalesce("change", F.lit(0.0))
    n_pages = pages.select("page").distinct().count()
    result = vertices.join(scaled, "page", "left").join(changes, "page", "left")
    return result.select("page", (total / F.lit(max(n_pages, 1))).alias("rank")), changes
