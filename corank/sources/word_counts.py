"""Word-count lines: ``word<TAB>count``, the output of an earlier counting job.

The word is the text before the first tab and the count is all the text after
it. A line is valid only if it has a tab, a non-empty word and a count made
of an optional ``+`` or ``-`` and ASCII digits within the signed 64-bit range.
Invalid lines carry a reason so they can be quarantined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corank.functions.numbers import INTEGER_PATTERN, strict_long

REASON_NO_TAB = "no_tab"
REASON_EMPTY_WORD = "empty_word"
REASON_BAD_COUNT = "bad_count"
REASON_OUT_OF_RANGE = "count_out_of_range"


def classify_word_count_lines(lines: DataFrame) -> DataFrame:
    """``line_id``, ``line``, ``word``, ``count`` and ``reason`` (null for valid lines) per input line.

    Input columns: ``line_id`` and ``line``.
    """
    line = F.col("line")
    tab = F.instr(line, "\t")
    word = F.when(tab > 0, F.expr("substring(line, 1, instr(line, '\t') - 1)"))
    rest = F.when(tab > 0, F.expr("substring(line, instr(line, '\t') + 1)"))
    count = strict_long(rest)
    reason = (
        F.when(line.isNull() | (tab == 0), F.lit(REASON_NO_TAB))
        .when(word == "", F.lit(REASON_EMPTY_WORD))
        .when(~rest.rlike(INTEGER_PATTERN), F.lit(REASON_BAD_COUNT))
        .when(count.isNull(), F.lit(REASON_OUT_OF_RANGE))
    )
    return lines.select("line_id", "line", word.alias("word"), count.alias("count"), reason.alias("reason"))


def parse_word_counts(lines: DataFrame) -> DataFrame:
    """Valid lines only: ``line_id``, ``word``, ``count``."""
    return (
        classify_word_count_lines(lines)
        .where(F.col("reason").isNull())
        .select("line_id", "word", "count")
    )


def read_word_count_file(spark: SparkSession, path: str) -> DataFrame:
    """Word-count text files as ``line_id``, ``line``, in file order."""
    df = spark.read.text(path)
    if not df.inputFiles():
        raise FileNotFoundError(f"no readable word-count file at {path}")
    return df.select(F.monotonically_increasing_id().alias("line_id"), F.col("value").alias("line"))
