"""When corpora use their words, and how they spell them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corank.operators import phrases, usage
from corank.operators.words import remove_stopwords, tokenize, word_counts
from corank.plans.common_words import DEFAULT_STOPWORD_LIST, stopwords_for
from corank.session import materialize, stored
from corank.sources.corpus import corpus_lines


def word_bursts(spark: SparkSession, base_dir: str, stopword_list: str | None = DEFAULT_STOPWORD_LIST) -> DataFrame:
    """``corpus``, ``word``, ``first_day``, ``last_day``, ``occurrences``, ``strength``: topics that rise and fade.

    Days are UTC days of writing; lines without a time of writing are left out.
    """
    stop = stopwords_for(spark, base_dir, stopword_list)
    lines = corpus_lines(spark, base_dir, columns=("line_id", "corpus", "text", "written_at"))
    # Whole days since the epoch are UTC days, whatever the session's time zone.
    day = F.date_from_unix_date(F.floor(F.unix_seconds("written_at") / 86400).cast("int"))
    dated = lines.where(F.col("written_at").isNotNull()).withColumn("day", day)
    toks = remove_stopwords(tokenize(dated, keep=("corpus", "day")), stop)
    daily = toks.groupBy("corpus", F.col("token").alias("word"), "day").agg(F.count(F.lit(1)).alias("occurrences"))
    return usage.bursts(materialize(daily))


def word_forms(spark: SparkSession, base_dir: str) -> DataFrame:
    """``corpus``, ``form``, ``occurrences``, ``word``, ``word_occurrences``: each word's count by spelling."""
    return usage.forms(word_counts(tokenize(corpus_lines(spark, base_dir))))


def frequent_phrases(
    spark: SparkSession, base_dir: str, stopword_list: str | None = DEFAULT_STOPWORD_LIST, share: int = 10_000
) -> DataFrame:
    """``corpus``, ``phrase``, ``words``, ``occurrences``: what each corpus keeps repeating, up to whole passages.

    Phrases make up one in ``share`` of a corpus's words or more, and occur twice at least.
    Phrases of stopwords alone are left out.
    """
    stop = stopwords_for(spark, base_dir, stopword_list)
    lines = stored(phrases.distinct_token_lines(corpus_lines(spark, base_dir)))
    found = phrases.frequent_phrases(lines, share).select(
        "corpus", F.array_join("tokens", " ").alias("phrase"), F.size("tokens").alias("words"), "occurrences",
        F.explode(F.array_distinct("tokens")).alias("token"),
    )
    return remove_stopwords(found, stop).drop("token").distinct()
