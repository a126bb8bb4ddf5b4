"""Stopword lists: one exact entry per stored line.

Entries are taken exactly as stored, with no trimming, case folding or
Unicode normalisation, so ``'the '``, ``'The'`` and a byte-order mark glued to
``the`` are distinct entries that each match only an identical token. A list
that has no rows is an error rather than an empty list, so that a misspelt
list name cannot silently turn stopword removal off.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class WordList:
    """A set of exact words (one ``word`` column, distinct) with its row count."""

    words: DataFrame
    size: int


def stopword_entries(stopword_lines: DataFrame) -> DataFrame:
    """One row per distinct ``(list_name, word)`` with a non-null word."""
    return (
        stopword_lines.where(F.col("word").isNotNull())
        .select("list_name", "word")
        .distinct()
    )


def load_stopword_list(stopword_lines: DataFrame, list_name: str) -> WordList:
    """The entries of one named list; raises ``LookupError`` if the list has no rows."""
    rows = stopword_lines.where(F.col("list_name") == F.lit(list_name))
    words = rows.where(F.col("word").isNotNull()).select("word").distinct()
    stats = rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("word").alias("entries"),
    ).first()
    if stats["rows"] == 0:
        raise LookupError(f"stopword list {list_name!r} has no rows")
    return WordList(words, int(stats["entries"]))


def word_list(words: DataFrame) -> WordList:
    """A ``WordList`` from any frame with a ``word`` column (nulls dropped, repeats merged)."""
    distinct = words.where(F.col("word").isNotNull()).select("word").distinct()
    return WordList(distinct, distinct.count())


def fixed_word_list(spark: SparkSession, words: tuple[str, ...] | list[str]) -> WordList:
    """A ``WordList`` of words given in code, planned as a local relation."""
    distinct = sorted(set(words))
    frame = spark.range(1).select(
        F.explode(F.array(*[F.lit(w) for w in distinct]).cast("array<string>")).alias("word")
    )
    return WordList(frame, len(distinct))


def read_stopword_file(spark: SparkSession, path: str) -> WordList:
    """A stopword list file, one entry per line, read as UTF-8.

    Raises ``FileNotFoundError`` when no readable file matches the path.
    """
    df = spark.read.text(path)
    if not df.inputFiles():
        raise FileNotFoundError(f"no readable stopword file at {path}")
    return word_list(df.select(F.col("value").alias("word")))
