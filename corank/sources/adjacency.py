"""Adjacency-list lines: ``page<TAB>link<TAB>link...``.

A line is split into fields at runs of space, tab, CR, LF, vertical tab and
form feed. The first field is a declared page and the rest are its out-links,
in order, repeats and self-links kept. Lines that cannot be used are set
aside with a reason instead of being guessed at:

* ``null`` - the line is null;
* ``blank`` - the line is empty or holds only separators;
* ``leading_whitespace`` - the line has fields but starts with a separator,
  so its first field may be a link whose page was lost.

A page declared on several lines gets the links of all of them, in ascending
``line_id`` order, and counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corank.functions.text import fields, starts_with_separator, tail
from corank.sources.corpus import distinct_lines

REASON_NULL = "null"
REASON_BLANK = "blank"
REASON_LEADING_WHITESPACE = "leading_whitespace"


def classify_adjacency_lines(lines: DataFrame) -> DataFrame:
    """Deduplicated lines with their ``fields`` and a ``reason`` that is null for usable lines.

    Input columns: ``line_id``, ``file_path``, ``line``.
    """
    f = fields("line")
    reason = (
        F.when(F.col("line").isNull(), F.lit(REASON_NULL))
        .when(F.size(f) == 0, F.lit(REASON_BLANK))
        .when(starts_with_separator("line"), F.lit(REASON_LEADING_WHITESPACE))
    )
    return (
        distinct_lines(lines.select("line_id", "file_path", "line"))
        .select("line_id", "file_path", f.alias("fields"), reason.alias("reason"))
    )


def quarantine(classified: DataFrame) -> DataFrame:
    """The unusable lines: ``line_id``, ``file_path``, ``reason``."""
    return classified.where(F.col("reason").isNotNull()).select("line_id", "file_path", "reason")


def declarations(classified: DataFrame) -> DataFrame:
    """One row per usable line: ``line_id``, ``page``, ``links`` (ordered, possibly empty)."""
    return classified.where(F.col("reason").isNull()).select(
        "line_id",
        F.col("fields")[0].alias("page"),
        tail("fields", 2).alias("links"),
    )


def adjacency_table(decls: DataFrame) -> DataFrame:
    """One row per declared page: ``page``, ``links`` of its lines in ``line_id`` order, ``n_links``."""
    merged = decls.groupBy("page").agg(
        F.sort_array(F.collect_list(F.struct("line_id", "links"))).alias("parts")
    )
    links = F.flatten(F.transform("parts", lambda p: p["links"]))
    return merged.select("page", links.alias("links")).withColumn(
        "n_links", F.size("links").cast("long")
    )


def link_occurrences(decls: DataFrame) -> DataFrame:
    """One row per link occurrence of the usable lines: ``line_id``, ``src``, ``dst``."""
    return decls.select("line_id", F.col("page").alias("src"), F.explode("links").alias("dst"))


def adjacency_from_lines(lines: DataFrame) -> DataFrame:
    """The adjacency table of a raw line table."""
    return adjacency_table(declarations(classify_adjacency_lines(lines)))


def read_adjacency_file(spark: SparkSession, path: str) -> DataFrame:
    """Lines of adjacency-list text files as ``line_id``, ``file_path``, ``line``.

    ``line_id`` follows the order in which the files are read, so a page
    declared on several lines keeps the links in file order.
    """
    df = spark.read.text(path)
    if not df.inputFiles():
        raise FileNotFoundError(f"no readable adjacency file at {path}")
    return df.select(
        F.monotonically_increasing_id().alias("line_id"),
        F.input_file_name().alias("file_path"),
        F.col("value").alias("line"),
    )
