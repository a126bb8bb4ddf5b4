"""Loading and scanning jobs: clean line tables, stopword sets, tokens and parsed text outputs.

Each function takes ``(spark, base_dir)`` and reads the input tables from
``base_dir``; the work itself is done by the operators and sources they call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corank.operators.words import (
    LEFT_SIDE,
    RIGHT_SIDE,
    remove_stopwords,
    tagged_union,
    tokenize,
    word_counts,
)
from corank.plans.common_words import DEFAULT_LEFT, DEFAULT_RIGHT, DEFAULT_STOPWORD_LIST, stopwords_for
from corank.sources.corpus import clean_line_table, corpus_lines, repeated_row_count
from corank.sources.rank_state import parse_rank_state
from corank.sources.sinks import read_written_lines, refuse_existing, write_lines, write_table
from corank.sources.stopwords import stopword_entries
from corank.sources.tables import read_table
from corank.sources.word_counts import classify_word_count_lines, parse_word_counts


def corpus_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean line table: one row per ``line_id``, every column and the text unchanged."""
    return clean_line_table(read_table(spark, base_dir, "corpus_lines"))


def run_corpus_ingest(spark: SparkSession, base_dir: str, output_path: str) -> int:
    """Write the clean line table as Parquet and return the number of repeated rows dropped."""
    raw = read_table(spark, base_dir, "corpus_lines")
    write_table(clean_line_table(raw), output_path)
    return repeated_row_count(raw)


def stopword_list_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """``list_name``, ``word``: every stored entry of every list, exactly as stored."""
    return stopword_entries(read_table(spark, base_dir, "stopword_lines"))


def tokenize_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """``line_id``, ``corpus``, ``position``, ``token``: every token occurrence of every line."""
    return tokenize(corpus_lines(spark, base_dir))


def stopword_removal(
    spark: SparkSession, base_dir: str, stopword_list: str = DEFAULT_STOPWORD_LIST
) -> DataFrame:
    """The token rows that are not an entry of the named list (which must have rows)."""
    stop = stopwords_for(spark, base_dir, stopword_list)
    return remove_stopwords(tokenize(corpus_lines(spark, base_dir)), stop)


def tagged_tokens(
    spark: SparkSession,
    base_dir: str,
    left: str = DEFAULT_LEFT,
    right: str = DEFAULT_RIGHT,
    stopword_list: str | None = DEFAULT_STOPWORD_LIST,
) -> DataFrame:
    """``side``, ``line_id``, ``position``, ``token``: both corpora's tokens tagged f1 / f2.

    A corpus named on both sides appears once per side.
    """
    stop = stopwords_for(spark, base_dir, stopword_list)
    toks = remove_stopwords(tokenize(corpus_lines(spark, base_dir, [left, right])), stop)
    left_toks = toks.where(F.col("corpus") == left).select("line_id", "position", "token")
    right_toks = toks.where(F.col("corpus") == right).select("line_id", "position", "token")
    return tagged_union(left_toks, right_toks, LEFT_SIDE, RIGHT_SIDE)


def corpus_word_counts(
    spark: SparkSession, base_dir: str, stopword_list: str | None = DEFAULT_STOPWORD_LIST
) -> DataFrame:
    """``corpus``, ``word``, ``occurrences`` over every corpus, stopwords removed."""
    stop = stopwords_for(spark, base_dir, stopword_list)
    return word_counts(remove_stopwords(tokenize(corpus_lines(spark, base_dir)), stop))


def word_count_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """``line_id``, ``word``, ``count`` of every valid ``word<TAB>count`` line."""
    return parse_word_counts(read_table(spark, base_dir, "count_lines"))


def word_count_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """``line_id``, ``line``, ``reason`` of every invalid word-count line."""
    classified = classify_word_count_lines(read_table(spark, base_dir, "count_lines"))
    return classified.where(F.col("reason").isNotNull()).select("line_id", "line", "reason")


def word_ranking_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """``common_count``, ``word``: valid word-count lines ranked by count, repeats kept."""
    valid = parse_word_counts(read_table(spark, base_dir, "count_lines"))
    return valid.select(F.col("count").alias("common_count"), "word").orderBy(
        F.col("common_count").desc(), F.col("word").asc()
    )


def run_word_ranking_job(
    spark: SparkSession, base_dir: str, ranking_path: str, quarantine_path: str
) -> DataFrame:
    """Write the invalid lines with their reason (Parquet) and the ``count<TAB>word`` ranking."""
    refuse_existing(spark, quarantine_path, ranking_path)
    write_table(word_count_quarantine(spark, base_dir), quarantine_path)
    ranked = word_ranking_job(spark, base_dir)
    line = F.concat(F.col("common_count").cast("string"), F.lit("\t"), F.col("word"))
    write_lines(ranked.select(line.alias("line")), ranking_path)
    return read_written_lines(spark, ranking_path)


def rank_state_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """``line_id``, ``run_id``, ``step``, ``page``, ``rank``, ``links`` of every valid state line."""
    return parse_rank_state(read_table(spark, base_dir, "rank_snapshots"), keep=("run_id", "step"))
