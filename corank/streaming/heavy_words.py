"""The most used words of an endless stream of lines, in bounded memory.

A table of all words grows for as long as the stream runs. Here each corpus keeps a fixed
number of counters. When a batch brings more words than that, all counters lose the same
amount and those at zero go (Misra and Gries). What was lost is known, and it never
exceeds a fixed share of all tokens, so no word above that share can be missed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corank.operators.words import remove_stopwords, tokenize, word_counts
from corank.plans.common_words import DEFAULT_STOPWORD_LIST, stopwords_for
from corank.session import broadcast_if_small, keep, scratch_path
from corank.sources.sinks import path_exists
from corank.sources.stopwords import WordList
from corank.streaming.corpus import corpus_stream
from corank.streaming.sinks import run_until_caught_up

# Counters of each corpus; a count is at most one part in COUNTERS of all tokens too low.
COUNTERS = 4000
# Words with at least this share of a corpus's tokens are reported.
LEAST_SHARE = 0.001
SUMMARY_SCHEMA = "corpus string, word string, count bigint, lost bigint, batch_id bigint"


def merge_summaries(parts: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """``corpus``, ``word``, ``count``, ``lost``: one summary from the rows of several.

    The row with a null word has the corpus's number of tokens and what its counters have
    lost. ``parts`` is read twice.
    """
    added = parts.groupBy("corpus", "word").agg(F.sum("count").alias("count"), F.sum("lost").alias("lost"))
    # Many words share a count, so this has far fewer rows than there are words.
    sizes = added.where(F.col("word").isNotNull()).groupBy("corpus", "count").agg(F.count(F.lit(1)).alias("words"))
    down = Window.partitionBy("corpus").orderBy(F.desc("count"))
    cuts = sizes.withColumn("words", F.sum("words").over(down)).where(F.col("words") > counters)
    cuts = cuts.groupBy(F.col("corpus").alias("in")).agg(F.max("count").alias("cut"))
    joined = added.join(broadcast_if_small(cuts, cuts.count()), F.col("corpus").eqNullSafe(F.col("in")), "left")
    cut, total = F.coalesce("cut", F.lit(0)), F.col("word").isNull()
    return joined.where(total | (F.col("count") > cut)).select(
        "corpus", "word",
        F.when(total, F.col("count")).otherwise(F.col("count") - cut).alias("count"),
        F.when(total, F.col("lost") + cut).otherwise(F.lit(0)).alias("lost"),
    )


class HeavyWords:
    """The ``foreachBatch`` function that keeps the summary of all lines so far under ``root``.

    Batches write to two folders in turn. The one before stays whole until the next is
    done, so a batch that is repeated after a stop starts from the same summary again.
    """

    def __init__(self, root: str, stopwords: WordList | None, counters: int = COUNTERS):
        self.root, self.stopwords, self.counters = root.rstrip("/"), stopwords, counters

    def path(self, batch_id: int) -> str:
        return f"{self.root}/{'even' if batch_id % 2 == 0 else 'odd'}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        toks = remove_stopwords(tokenize(batch, keep=("corpus",)), self.stopwords)
        counts = keep(word_counts(toks).select("corpus", "word", F.col("occurrences").alias("count"), F.lit(0).alias("lost")))
        try:
            totals = counts.groupBy("corpus").agg(F.sum("count").alias("count"))
            parts = counts.union(totals.select("corpus", F.lit(None).cast("string"), "count", F.lit(0)))
            if batch_id > 0:
                before = batch.sparkSession.read.schema(SUMMARY_SCHEMA).parquet(self.path(batch_id - 1))
                parts = parts.union(before.drop("batch_id"))
            merged = merge_summaries(parts, self.counters).withColumn("batch_id", F.lit(batch_id).cast("long"))
            merged.write.mode("overwrite").parquet(self.path(batch_id))
        finally:
            counts.unpersist()

    def current(self, spark: SparkSession, least_share: float = LEAST_SHARE) -> DataFrame:
        """``corpus``, ``word``, ``count_estimate``: all words with at least ``least_share`` of their corpus.

        An estimate is never too low. It is too high by what the counters have lost at most.
        """
        whole = [p for p in map(self.path, (0, 1)) if path_exists(spark, f"{p}/_SUCCESS")]
        if not whole:
            return spark.createDataFrame([], "corpus string, word string, count_estimate bigint")
        rows = spark.read.schema(SUMMARY_SCHEMA).parquet(*whole)
        last = rows.agg(F.max("batch_id").alias("batch_id")).first()[0]
        corpus = Window.partitionBy("corpus")
        total, lost = F.max("count").over(corpus), F.max("lost").over(corpus)
        rows = rows.where(F.col("batch_id").eqNullSafe(F.lit(last))).select("corpus", "word", "count", total.alias("total"), lost.alias("lost"))
        estimate = F.col("count") + F.col("lost")
        found = rows.where(F.col("word").isNotNull() & (estimate >= F.lit(least_share) * F.col("total")))
        return found.select("corpus", "word", estimate.alias("count_estimate"))


def keep_heavy_words(lines: DataFrame, heavy: HeavyWords, checkpoint: str) -> None:
    """Count the lines available now; each row counts, copies that are delivered again too."""
    run_until_caught_up(lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(heavy))


def stream_heavy_words(spark: SparkSession, base_dir: str, stopword_list: str | None = DEFAULT_STOPWORD_LIST) -> DataFrame:
    """``corpus``, ``word``, ``count_estimate``: the heavy words of every corpus, kept current by a stream."""
    root = scratch_path(spark, "heavy-words")
    heavy = HeavyWords(f"{root}/summary", stopwords_for(spark, base_dir, stopword_list))
    keep_heavy_words(corpus_stream(spark, base_dir), heavy, f"{root}/checkpoint")
    return heavy.current(spark)
