"""The two jobs over plain text files, as a user runs them from the command line.

* ``common_words_files``: two corpora (text files or folders), an optional
  stopword file, and two output folders - ``word<TAB>count`` lines and the
  ``count<TAB>word`` ranking, highest count first.
* ``pagerank_files``: an adjacency-list file or folder, the output folder of
  the ``rank<TAB>page`` ranking, and optionally a folder for the rank state
  after every step and one for the quarantined lines.

Outputs must not exist yet; every input must match at least one readable file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corank.operators.words import ranking_order
from corank.plans.common_words import count_line, rank_common_words, ranking_line
from corank.plans.pagerank import run_pagerank_job
from corank.sources.adjacency import read_adjacency_file
from corank.sources.corpus import read_text_corpus
from corank.sources.sinks import read_written_lines, refuse_existing, write_lines
from corank.sources.stopwords import read_stopword_file

LEFT = "left"
RIGHT = "right"


def common_words_files(
    spark: SparkSession,
    left_path: str,
    right_path: str,
    counts_path: str,
    ranking_path: str,
    stopwords_path: str | None = None,
) -> DataFrame:
    """Compare two text corpora and write both outputs; returns the ranking as written."""
    refuse_existing(spark, counts_path, ranking_path)
    lines = read_text_corpus(spark, left_path, LEFT).unionByName(
        read_text_corpus(spark, right_path, RIGHT)
    )
    stop = read_stopword_file(spark, stopwords_path) if stopwords_path else None
    ranked = rank_common_words(lines, LEFT, RIGHT, stop).persist()
    try:
        write_lines(ranked.select(count_line().alias("line")), counts_path)
        write_lines(ranked.orderBy(*ranking_order()).select(ranking_line().alias("line")), ranking_path)
    finally:
        ranked.unpersist()
    return read_written_lines(spark, ranking_path)


def pagerank_files(
    spark: SparkSession,
    adjacency_path: str,
    ranking_path: str,
    state_dir: str | None = None,
    quarantine_path: str | None = None,
    iterations: int = 10,
) -> DataFrame:
    """Rank the pages of an adjacency-list file and write the ranking; returns it as written."""
    lines = read_adjacency_file(spark, adjacency_path)
    return run_pagerank_job(spark, lines, ranking_path, quarantine_path, state_dir, iterations)
