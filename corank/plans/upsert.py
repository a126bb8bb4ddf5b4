"""Merging the counts of newly arrived corpus lines into an existing word-count table.

A line counts once however often it is delivered. New rows whose
``line_id`` was already counted are skipped with an anti join against the
counted line ids, new words are inserted and known words updated by a
full outer join of the two count tables on (corpus, word).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corank.operators.words import remove_stopwords, tokenize, word_counts
from corank.plans.common_words import DEFAULT_STOPWORD_LIST, stopwords_for
from corank.session import scratch_path
from corank.sources.corpus import distinct_lines
from corank.sources.sinks import path_exists, write_table
from corank.sources.stopwords import WordList
from corank.sources.tables import read_table

# Cutoff between the counted and the newly arrived rows when none is given: 45 days
# into the tables' 90-day span that starts on 2026-01-05 (UTC).
DEFAULT_CUTOFF = dt.datetime(2026, 2, 19, tzinfo=dt.timezone.utc)


def count_lines(lines: DataFrame, stopwords: WordList | None) -> DataFrame:
    """``corpus``, ``word``, ``occurrences`` of deduplicated lines."""
    clean = distinct_lines(lines.select("line_id", "corpus", "text"))
    return word_counts(remove_stopwords(tokenize(clean), stopwords))


def unseen_lines(new_lines: DataFrame, counted_ids: DataFrame) -> DataFrame:
    """The new lines whose ``line_id`` is not among the already counted ids."""
    return new_lines.join(counted_ids.select("line_id").distinct(), "line_id", "left_anti")


def merge_counts(existing: DataFrame, delta: DataFrame) -> DataFrame:
    """``corpus``, ``word``, ``occurrences``: existing counts plus the delta, per key."""
    joined = existing.withColumnRenamed("occurrences", "_old").join(
        delta.withColumnRenamed("occurrences", "_new"), ["corpus", "word"], "full_outer"
    )
    total = F.coalesce("_old", F.lit(0)) + F.coalesce("_new", F.lit(0))
    return joined.select("corpus", "word", total.cast("long").alias("occurrences"))


def _version_path(table: str, version: int) -> str:
    return f"{table.rstrip('/')}/version={version}"


def table_versions(spark: SparkSession, table: str) -> tuple[int | None, int]:
    """The version that readers of the count table see, and the number of the next one.

    A version holds the counts and then the ids of the counted lines, so it is whole
    once the ids are; one that broke off is passed over.
    """
    current, version = None, 0
    while path_exists(spark, _version_path(table, version)):
        if path_exists(spark, f"{_version_path(table, version)}/line_ids/_SUCCESS"):
            current = version
        version += 1
    return current, version


def read_word_counts(spark: SparkSession, table: str) -> DataFrame:
    """``corpus``, ``word``, ``occurrences`` as the count table stands now."""
    version, _ = table_versions(spark, table)
    if version is None:
        return spark.createDataFrame([], "corpus string, word string, occurrences long")
    return spark.read.parquet(f"{_version_path(table, version)}/counts")


def run_word_counts_upsert(table: str, new_lines: DataFrame, stopwords: WordList | None) -> DataFrame:
    """Add new lines to the count table at ``table`` in place; returns the updated counts.

    Lines already counted add nothing. Counts and counted ids change together: a
    failed run leaves the table as it was, and can simply be repeated.
    """
    spark = new_lines.sparkSession
    current, following = table_versions(spark, table)
    if current is None:
        counted = new_lines.select("line_id").limit(0)
    else:
        counted = spark.read.parquet(f"{_version_path(table, current)}/line_ids")
    fresh = unseen_lines(new_lines, counted)
    path = _version_path(table, following)
    write_table(merge_counts(read_word_counts(spark, table), count_lines(fresh, stopwords)), f"{path}/counts")
    write_table(counted.unionByName(fresh.select("line_id")).distinct(), f"{path}/line_ids")
    return read_word_counts(spark, table)


def word_counts_upsert(
    spark: SparkSession,
    base_dir: str,
    cutoff: dt.datetime = DEFAULT_CUTOFF,
    stopword_list: str | None = DEFAULT_STOPWORD_LIST,
) -> DataFrame:
    """Counts of the rows that arrived before ``cutoff``, updated with those that arrived after."""
    stop = stopwords_for(spark, base_dir, stopword_list)
    lines = read_table(spark, base_dir, "corpus_lines").select("line_id", "corpus", "text", "arrived_at")
    table = scratch_path(spark, "word-counts")
    run_word_counts_upsert(table, lines.where(F.col("arrived_at") < F.lit(cutoff)), stop)
    return run_word_counts_upsert(table, lines.where(F.col("arrived_at") >= F.lit(cutoff)), stop)
