"""Rank-state lines: ``page<TAB>rank<TAB>link...``.

A rank state is written after every PageRank step so that a stopped run can
resume. Fields are split as in adjacency lines. The second field is the rank
in JVM notation (``1``, ``0.0375``, ``1.2E-4``); the rest are the page's links
in order. A page without links ends with a tab after the rank. A line whose
rank is missing or not a number is invalid and gives no row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corank.functions.numbers import double_text, jvm_double
from corank.functions.text import fields, tail
from corank.sources.corpus import distinct_lines


def parse_rank_state(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid rank-state lines as ``line_id``, ``*keep``, ``page``, ``rank``, ``links``.

    Input columns: ``line_id``, ``line`` and the ``keep`` columns. Rows that
    repeat a ``line_id`` count once.
    """
    return _valid_states(distinct_lines(lines.select("line_id", *keep, "line")), keep)


def _valid_states(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``parse_rank_state`` for lines whose ``line_id`` never repeats; moves no row."""
    parsed = lines.select("line_id", *keep, fields("line").alias("fields"))
    rank = jvm_double(F.col("fields")[1])
    return (
        parsed.where(F.size("fields") >= 2)
        .select("line_id", *keep, F.col("fields")[0].alias("page"), rank.alias("rank"), "fields")
        .where(F.col("rank").isNotNull())
        .select("line_id", *keep, "page", "rank", tail("fields", 3).alias("links"))
    )


def rank_state_line(page: str = "page", rank: str = "rank", links: str = "links") -> "F.Column":
    """The line of one state row: the page, a tab, the rank, then a tab before each link.

    A page without links ends with a single tab after the rank.
    """
    link_part = F.coalesce(
        F.transform(F.col(links), lambda x: F.concat(F.lit("\t"), x)), F.array().cast("array<string>")
    )
    return F.concat(
        F.col(page),
        F.lit("\t"),
        double_text(rank),
        F.when(F.size(link_part) == 0, F.lit("\t")).otherwise(F.array_join(link_part, "")),
    )


def read_rank_state_file(spark: SparkSession, path: str) -> DataFrame:
    """Rank-state text files as ``line_id``, ``page``, ``rank``, ``links``."""
    df = spark.read.text(path)
    if not df.inputFiles():
        raise FileNotFoundError(f"no readable rank-state file at {path}")
    return _valid_states(
        df.select(F.monotonically_increasing_id().alias("line_id"), F.col("value").alias("line"))
    )
