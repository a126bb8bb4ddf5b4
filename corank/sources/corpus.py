"""Corpus line tables: removing re-delivered copies and reading raw text files.

A corpus line table has one row per line read from a file. Rows that share a
``line_id`` are re-deliveries of the same line and are identical, so keeping
any one of them gives the clean table. The deduplication is one shuffle on
``line_id`` with map-side partial aggregation; filters on the corpus are
applied before it so that they reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corank.sources.tables import read_table

CORPUS_LINE_COLUMNS = ("line_id", "corpus", "file_path", "line_no", "text", "written_at", "arrived_at")


def distinct_lines(lines: DataFrame, key: str = "line_id") -> DataFrame:
    """One row per ``key``; the table's copies of a line are identical, so any one is kept.

    Because copies are whole-row repeats, a distinct over the selected columns
    is the same as keeping one row per ``key``. It plans as a hash aggregate
    with map-side partial deduplication, where keeping the first row per key
    would need a sort-based aggregate over the text.
    """
    if key not in lines.columns:
        raise ValueError(f"missing key column {key!r}")
    return lines.distinct()


def corpus_lines(
    spark: SparkSession,
    base_dir: str,
    corpora: Iterable[str] | None = None,
    columns: Iterable[str] = ("line_id", "corpus", "text"),
) -> DataFrame:
    """Deduplicated corpus lines, optionally only of the named corpora, with only ``columns``.

    Corpus names match exactly, case included.
    """
    df = read_table(spark, base_dir, "corpus_lines")
    if corpora is not None:
        names = sorted(set(corpora))
        df = df.where(F.col("corpus").isin(names))
    return distinct_lines(df.select(*columns))


def clean_line_table(lines: DataFrame) -> DataFrame:
    """The clean line table: every column unchanged, one row per ``line_id``."""
    return distinct_lines(lines.select(*CORPUS_LINE_COLUMNS))


def repeated_row_count(lines: DataFrame) -> int:
    """How many rows the deduplication drops (rows minus distinct ``line_id``)."""
    row = lines.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("line_id").alias("ids")).first()
    return int(row["rows"] - row["ids"])


def read_text_corpus(spark: SparkSession, path: str, corpus: str, recursive: bool = False) -> DataFrame:
    """Lines of the text files at ``path`` as a corpus: ``corpus``, ``file_path``, ``text``.

    Raises if the path matches no file, since Spark silently skips files whose
    names start with ``_`` or ``.``.
    """
    reader = spark.read.option("recursiveFileLookup", "true") if recursive else spark.read
    df = reader.text(path)
    if not df.inputFiles():
        raise FileNotFoundError(f"no readable text file at {path}")
    return df.select(
        F.lit(corpus).alias("corpus"),
        F.input_file_name().alias("file_path"),
        F.col("value").alias("text"),
    )
