"""Streaming word jobs over corpus lines as they arrive.

Each line counts once however often, and however late, it is delivered:
the stream is deduplicated on ``line_id`` with Spark's streaming
deduplication, whose state (one key per line) lives in the checkpointed
state store and is partitioned like any aggregation. Counts are streaming
aggregations in update mode; each micro-batch's changed rows are written
by ``corank.streaming.sinks`` so the current table is always the latest
row per key. For very large key sets, run the session with the RocksDB
state store provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corank.operators.words import remove_stopwords, tokenize
from corank.plans.common_words import (
    DEFAULT_LEFT,
    DEFAULT_RIGHT,
    DEFAULT_STOPWORD_LIST,
    stopwords_for,
)
from corank.session import scratch_path
from corank.sources.stopwords import WordList
from corank.sources.tables import read_table
from corank.streaming.sinks import (
    batch_writer,
    latest_rows,
    read_batches,
    run_until_caught_up,
    table_pattern,
)

# How far behind the stream's progress (in writing time) a line may be and still count.
WATERMARK_DELAY = "1 day"


def corpus_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """``corpus_lines`` of ``base_dir`` read as a stream of files."""
    schema = read_table(spark, base_dir, "corpus_lines").schema
    return spark.readStream.schema(schema).parquet(table_pattern(base_dir, "corpus_lines"))


def distinct_stream(lines: DataFrame) -> DataFrame:
    """The stream with every ``line_id`` once, however often or late it arrives."""
    return lines.dropDuplicates(["line_id"])


def word_count_stream(lines: DataFrame, stopwords: WordList | None) -> DataFrame:
    """``corpus``, ``word``, ``occurrences``: running token counts (update mode)."""
    toks = remove_stopwords(tokenize(distinct_stream(lines)), stopwords)
    return toks.groupBy("corpus", F.col("token").alias("word")).agg(
        F.count(F.lit(1)).alias("occurrences")
    )


def common_word_stream(
    lines: DataFrame, left: str, right: str, stopwords: WordList | None
) -> DataFrame:
    """``word``, ``count1``, ``count2``: running per-side counts of two corpora."""
    lines = lines.where(F.col("corpus").isin(left, right))
    toks = remove_stopwords(tokenize(distinct_stream(lines)), stopwords)
    c = F.col("corpus")
    return toks.groupBy(F.col("token").alias("word")).agg(
        F.count_if(c == F.lit(left)).cast("long").alias("count1"),
        F.count_if(c == F.lit(right)).cast("long").alias("count2"),
    )


def hourly_word_count_stream(lines: DataFrame, stopwords: WordList | None) -> DataFrame:
    """``corpus``, ``hour``, ``word``, ``occurrences`` by hour of writing, late lines included."""
    dated = distinct_stream(lines).where(F.col("written_at").isNotNull())
    toks = remove_stopwords(
        tokenize(dated, keep=("line_id", "corpus", "written_at")), stopwords
    )
    # Whole hours since the epoch are UTC hours, whatever the session's time zone.
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("written_at") / 3600) * 3600)
    return toks.groupBy(
        "corpus", hour.alias("hour"), F.col("token").alias("word")
    ).agg(F.count(F.lit(1)).alias("occurrences"))


def watermarked_hourly_word_count_stream(
    lines: DataFrame, stopwords: WordList | None, delay: str = WATERMARK_DELAY
) -> DataFrame:
    """Hourly counts that drop lines written more than ``delay`` behind the stream's progress.

    The watermark bounds both the deduplication state and the window state.
    """
    dated = (
        lines.where(F.col("written_at").isNotNull())
        .withWatermark("written_at", delay)
        .dropDuplicatesWithinWatermark(["line_id"])
    )
    toks = remove_stopwords(tokenize(dated, keep=("line_id", "corpus", "written_at")), stopwords)
    counts = toks.groupBy(
        "corpus", F.window("written_at", "1 hour"), F.col("token").alias("word")
    ).agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.select("corpus", F.col("window.start").alias("hour"), "word", "occurrences")


def keep_current(
    stream: DataFrame, table: str, checkpoint: str, output_mode: str = "update"
) -> None:
    """Run ``stream`` on the data available now, keeping ``table`` current batch by batch."""
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(batch_writer(table))
    )
    run_until_caught_up(writer)


def _run(spark: SparkSession, stream: DataFrame, label: str, schema: str, keys: list[str]) -> DataFrame:
    root = scratch_path(spark, label)
    keep_current(stream, f"{root}/table", f"{root}/checkpoint")
    return latest_rows(read_batches(spark, f"{root}/table", schema), keys)


def run_corpus_ingest_stream(lines: DataFrame, output_path: str, checkpoint: str) -> None:
    """Append every new distinct line to the Parquet table at ``output_path`` (exactly once)."""
    writer = (
        distinct_stream(lines)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint)
    )
    run_until_caught_up(writer)


def stream_corpus_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The deduplicated line table kept by a stream over ``corpus_lines``."""
    root = scratch_path(spark, "corpus-ingest")
    run_corpus_ingest_stream(corpus_stream(spark, base_dir), f"{root}/table", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/table")


def stream_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """``corpus``, ``word``, ``occurrences`` kept current by a stream."""
    stop = stopwords_for(spark, base_dir, DEFAULT_STOPWORD_LIST)
    counts = word_count_stream(corpus_stream(spark, base_dir), stop)
    return _run(
        spark, counts, "word-counts", "corpus string, word string, occurrences bigint", ["corpus", "word"]
    )


def stream_common_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """``word``, ``common_count`` of the default corpora, kept current by a stream."""
    stop = stopwords_for(spark, base_dir, DEFAULT_STOPWORD_LIST)
    sides = common_word_stream(corpus_stream(spark, base_dir), DEFAULT_LEFT, DEFAULT_RIGHT, stop)
    current = _run(spark, sides, "common-words", "word string, count1 bigint, count2 bigint", ["word"])
    return current.where((F.col("count1") > 0) & (F.col("count2") > 0)).select(
        "word", F.least("count1", "count2").alias("common_count")
    )


def stream_hourly_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """``corpus``, ``hour``, ``word``, ``occurrences`` kept current by a stream."""
    stop = stopwords_for(spark, base_dir, DEFAULT_STOPWORD_LIST)
    counts = hourly_word_count_stream(corpus_stream(spark, base_dir), stop)
    return _run(
        spark,
        counts,
        "hourly-counts",
        "corpus string, hour timestamp, word string, occurrences bigint",
        ["corpus", "hour", "word"],
    )


def stream_hourly_word_counts_watermarked(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly counts from a stream that drops lines more than a day behind its progress."""
    stop = stopwords_for(spark, base_dir, DEFAULT_STOPWORD_LIST)
    counts = watermarked_hourly_word_count_stream(corpus_stream(spark, base_dir), stop)
    return _run(
        spark,
        counts,
        "hourly-counts-watermarked",
        "corpus string, hour timestamp, word string, occurrences bigint",
        ["corpus", "hour", "word"],
    )
