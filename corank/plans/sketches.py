"""Approximate word statistics: distinct words, heavy hitters and score percentiles.

All three are one aggregation each, with map-side partial aggregation:
HyperLogLog++ for distinct counts, a per-corpus total broadcast against the
per-word counts for heavy hitters, and Spark's approximate percentile
(a mergeable quantile summary) for score percentiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corank.functions.text import tokens
from corank.operators.words import remove_stopwords, tokenize
from corank.plans.common_words import DEFAULT_STOPWORD_LIST, common_word_counts, stopwords_for
from corank.sources.corpus import corpus_lines

# Relative standard deviation asked of the HyperLogLog++ distinct count.
DISTINCT_RSD = 0.01
# Share of a corpus's tokens from which a word is heavy.
HEAVY_SHARE = 0.001
# Percentiles reported for the common-word scores, and the summary's accuracy.
SCORE_PERCENTILES = (0.25, 0.5, 0.75, 0.9, 0.99)
PERCENTILE_ACCURACY = 10_000


def approx_distinct_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """``corpus``, ``distinct_words_estimate``: HyperLogLog++ estimate of distinct tokens."""
    lines = corpus_lines(spark, base_dir)
    # A corpus without any token keeps a row, with an estimate of 0.
    toks = lines.select("corpus", F.explode_outer(tokens("text")).alias("token"))
    return toks.groupBy("corpus").agg(
        F.approx_count_distinct("token", rsd=DISTINCT_RSD).cast("double").alias("distinct_words_estimate")
    )


def heavy_words(toks: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """``corpus``, ``word``, ``count_estimate``: words making up at least ``share`` of their corpus.

    Word counts are exact (so the estimate never undercounts) and come from
    one partial-then-final aggregation; the per-corpus totals are summed from
    them. They are one row per corpus, so adaptive execution broadcasts them.
    """
    counts = toks.groupBy("corpus", F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("corpus").agg(F.sum("n").alias("total"))
    joined = counts.join(totals, "corpus")
    return joined.where(F.col("n") >= F.lit(share) * F.col("total")).select(
        "corpus", "word", F.col("n").cast("long").alias("count_estimate")
    )


def approx_heavy_words(
    spark: SparkSession, base_dir: str, stopword_list: str | None = DEFAULT_STOPWORD_LIST
) -> DataFrame:
    """Per corpus, the words with at least 0.1% of its tokens after stopword removal."""
    stop = stopwords_for(spark, base_dir, stopword_list)
    return heavy_words(remove_stopwords(tokenize(corpus_lines(spark, base_dir)), stop))


def score_percentiles(scores: DataFrame, column: str = "common_count") -> DataFrame:
    """``p``, ``value``: approximate percentiles of ``column``; no rows for an empty input."""
    ps = list(SCORE_PERCENTILES)
    summary = scores.agg(
        F.percentile_approx(column, ps, PERCENTILE_ACCURACY).alias("values")
    )
    return (
        summary.where(F.col("values").isNotNull())
        .select(F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in ps]), "values")).alias("z"))
        .select(F.col("z")["0"].cast("double").alias("p"), F.col("z")["values"].cast("long").alias("value"))
    )


def approx_common_count_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate percentiles of the default comparison's common_count scores."""
    return score_percentiles(common_word_counts(spark, base_dir))
