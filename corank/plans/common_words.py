"""Common-words jobs: the words two corpora share, each scored by the smaller of its two counts.

The plan of one comparison is a single lazy Spark plan:

    Parquet scan (corpus filter pushed down, three columns read)
      -> deduplicate on line_id (one shuffle, partial aggregation)
      -> generate tokens (regexp_extract_all + posexplode)
      -> broadcast anti join with the size-checked stopword list
      -> partial count per (word, side) -> shuffle on word -> final count
      -> filter both counts > 0 -> least(count1, count2)
      -> range-partitioned sort (common_count desc, word asc)

There is no K: every shared word is output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corank.operators.ordering import number_rows, top_k
from corank.operators.words import (
    common_words,
    ranking_order,
    remove_stopwords,
    tokenize,
    word_frequencies,
)
from corank.functions.numbers import long_text
from corank.session import broadcast_if_small, spread
from corank.sources.corpus import corpus_lines, distinct_lines
from corank.sources.sinks import read_written_lines, refuse_existing, write_lines
from corank.sources.stopwords import (
    WordList,
    fixed_word_list,
    load_stopword_list,
    stopword_entries,
)
from corank.sources.tables import read_table

DEFAULT_STOPWORD_LIST = "sw4"
# The two corpora a comparison uses when none are named.
DEFAULT_LEFT = "web_crawl"
DEFAULT_RIGHT = "forum_posts"
# The fixed stopwords of the document comparison, matched exactly.
DOCUMENT_STOPWORDS = ("the", "of", "and", "to", "a", "in", "is", "that", "for", "it")


def stopwords_for(spark: SparkSession, base_dir: str, list_name: str | None) -> WordList | None:
    """The named list from ``stopword_lines``; ``None`` means no stopwords."""
    if list_name is None:
        return None
    return load_stopword_list(read_table(spark, base_dir, "stopword_lines"), list_name)


def corpus_tokens(
    spark: SparkSession,
    base_dir: str,
    corpora: list[str] | None,
    stopword_list: str | None = DEFAULT_STOPWORD_LIST,
) -> DataFrame:
    """Tokens (``line_id``, ``corpus``, ``position``, ``token``) after stopword removal.

    ``corpora`` limits the scan to the named corpora; ``None`` reads all.
    """
    stop = stopwords_for(spark, base_dir, stopword_list)
    return remove_stopwords(tokenize(corpus_lines(spark, base_dir, corpora)), stop)


def rank_common_words(
    lines: DataFrame, left: str, right: str, stopwords: WordList | None
) -> DataFrame:
    """``common_count``, ``word``: the ranked common words of two corpora of ``lines``.

    ``lines`` has ``corpus`` and ``text`` columns (already one row per line).
    """
    toks = remove_stopwords(tokenize(lines, keep=("corpus",)), stopwords)
    counts = common_words(word_frequencies(toks, left, right))
    return counts.select("common_count", "word").orderBy(*ranking_order())


def frequencies(
    spark: SparkSession,
    base_dir: str,
    left: str,
    right: str,
    stopword_list: str | None = DEFAULT_STOPWORD_LIST,
) -> DataFrame:
    """``word``, ``count1``, ``count2`` for the two named corpora."""
    toks = corpus_tokens(spark, base_dir, [left, right], stopword_list)
    return word_frequencies(toks, left, right)


def common_word_counts(
    spark: SparkSession,
    base_dir: str,
    left: str = DEFAULT_LEFT,
    right: str = DEFAULT_RIGHT,
    stopword_list: str | None = DEFAULT_STOPWORD_LIST,
) -> DataFrame:
    """``word``, ``common_count`` of two named corpora, unordered."""
    return common_words(frequencies(spark, base_dir, left, right, stopword_list))


def common_words_ranking(
    spark: SparkSession,
    base_dir: str,
    left: str = DEFAULT_LEFT,
    right: str = DEFAULT_RIGHT,
    stopword_list: str | None = DEFAULT_STOPWORD_LIST,
) -> DataFrame:
    """``common_count``, ``word``: the shared words, highest count first, then by word."""
    counts = common_word_counts(spark, base_dir, left, right, stopword_list)
    return counts.select("common_count", "word").orderBy(*ranking_order())


def common_words_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ranked common words of the default corpora under the default stopword list."""
    return common_words_ranking(spark, base_dir)


def count_line(word: str = "word", count: str = "common_count"):
    """``word<TAB>count`` with the word as is and the count in plain decimal."""
    return F.concat(F.col(word), F.lit("\t"), long_text(count))


def ranking_line(word: str = "word", count: str = "common_count"):
    """``count<TAB>word``: the ranking's line format."""
    return F.concat(long_text(count), F.lit("\t"), F.col(word))


def run_common_words_job(
    spark: SparkSession,
    base_dir: str,
    counts_path: str,
    ranking_path: str,
    left: str = DEFAULT_LEFT,
    right: str = DEFAULT_RIGHT,
    stopword_list: str | None = DEFAULT_STOPWORD_LIST,
) -> DataFrame:
    """Write the ``word<TAB>count`` table and the ``count<TAB>word`` ranking; return the ranking.

    Fails if the stopword list has no rows or either output path exists.
    The counts are materialised once and both outputs are written from them.
    """
    refuse_existing(spark, counts_path, ranking_path)
    counts = common_word_counts(spark, base_dir, left, right, stopword_list).persist()
    try:
        write_lines(counts.select(count_line().alias("line")), counts_path)
        ranked = counts.select("common_count", "word").orderBy(*ranking_order())
        write_lines(ranked.select(ranking_line().alias("line")), ranking_path)
    finally:
        counts.unpersist()
    return read_written_lines(spark, ranking_path)


def word_count_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """``line``: one ``word<TAB>count`` line per common word of the default comparison."""
    return common_word_counts(spark, base_dir).select(count_line().alias("line"))


def ranking_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """``position``, ``line``: the ``count<TAB>word`` ranking lines, numbered in order."""
    numbered = number_rows(common_word_counts(spark, base_dir), ranking_order())
    return numbered.select("position", ranking_line().alias("line"))


def common_words_top_k(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """``position``, ``word``, ``common_count``: the ``k`` highest-scored common words."""
    head = top_k(common_word_counts(spark, base_dir), ranking_order(), k)
    return head.select(F.col("position").cast("int"), "word", "common_count")


def multiset_intersection(spark: SparkSession, base_dir: str) -> DataFrame:
    """``word``, ``multiplicity``: the multiset intersection of the two corpora's token bags."""
    return common_word_counts(spark, base_dir).select(
        "word", F.col("common_count").alias("multiplicity")
    )


def word_frequencies_two_corpora(spark: SparkSession, base_dir: str) -> DataFrame:
    """``word``, ``count1``, ``count2`` over the default corpora, one-sided words included."""
    return frequencies(spark, base_dir, DEFAULT_LEFT, DEFAULT_RIGHT)


def shared_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """``word``, ``count1``, ``count2`` for the words both default corpora use."""
    freq = frequencies(spark, base_dir, DEFAULT_LEFT, DEFAULT_RIGHT)
    return freq.where((F.col("count1") > 0) & (F.col("count2") > 0))


def document_common_words(documents: DataFrame, stopwords: WordList | None) -> DataFrame:
    """Common words of even against odd ``doc_id`` documents, ranked."""
    docs = documents.select(
        F.when(F.col("doc_id") % 2 == 0, F.lit("even")).otherwise(F.lit("odd")).alias("corpus"),
        "text",
    )
    toks = remove_stopwords(tokenize(docs, keep=("corpus",)), stopwords)
    counts = common_words(word_frequencies(toks, "even", "odd"))
    return counts.select("common_count", "word").orderBy(*ranking_order())


def common_words_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """``common_count``, ``word``: common words of the shared documents split by ``doc_id`` parity."""
    stop = fixed_word_list(spark, DOCUMENT_STOPWORDS)
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return document_common_words(spread(documents), stop)


# --- Many comparisons in one run ------------------------------------------------------------


def _counts_by_corpus(lines: DataFrame) -> DataFrame:
    """``corpus``, ``word``, ``n``: occurrences of every token per corpus (no stopwords removed)."""
    return tokenize(lines).groupBy("corpus", F.col("token").alias("word")).agg(
        F.count(F.lit(1)).alias("n")
    )


def requests_with_reason(requests: DataFrame, stopword_lines: DataFrame) -> DataFrame:
    """Every request with ``reason``: null when it can run, else why it is rejected."""
    lists = stopword_lines.select(F.col("list_name").alias("_list")).distinct()
    joined = requests.join(lists, requests["stopword_list"] == lists["_list"], "left")
    reason = F.when(
        F.col("stopword_list").isNotNull() & F.col("_list").isNull(), F.lit("unknown_stopword_list")
    )
    return joined.select(*requests.columns, reason.alias("reason"))


def rejected_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """``request_id``, ``reason``: requests that cannot be answered."""
    checked = requests_with_reason(
        read_table(spark, base_dir, "compare_requests"), read_table(spark, base_dir, "stopword_lines")
    )
    return checked.where(F.col("reason").isNotNull()).select("request_id", "reason")


def answer_requests(requests: DataFrame, lines: DataFrame, stopword_lines: DataFrame) -> DataFrame:
    """``request_id``, ``word``, ``common_count`` for every runnable request.

    Token counts per (corpus, word) are computed once for all requested
    corpora. Each request picks its two sides by corpus name; the request
    table is broadcast when its checked size allows, so a corpus holding a
    large share of all rows never lands in one join task. Each side's
    stopwords are removed by an anti join on (list, word) before the two
    sides meet on (request_id, word).
    """
    checked = requests_with_reason(requests, stopword_lines)
    runnable = checked.where(F.col("reason").isNull()).select(
        "request_id", "left_corpus", "right_corpus", "stopword_list"
    )
    n_requests = runnable.count()
    if n_requests == 0:
        return requests.sparkSession.createDataFrame(
            [], "request_id bigint, word string, common_count bigint"
        )
    names = runnable.select(F.col("left_corpus").alias("corpus")).unionByName(
        runnable.select(F.col("right_corpus").alias("corpus"))
    ).distinct()
    wanted = lines.join(broadcast_if_small(names, 2 * n_requests), "corpus", "left_semi")
    counts = _counts_by_corpus(distinct_lines(wanted.select("line_id", "corpus", "text")))
    req = broadcast_if_small(runnable, n_requests)

    entries = stopword_entries(stopword_lines)
    n_entries = entries.count()
    stop = broadcast_if_small(
        entries.select(F.col("list_name").alias("_list"), F.col("word").alias("_word")), n_entries
    )

    def side(corpus_col: str, count_name: str) -> DataFrame:
        picked = counts.join(req, counts["corpus"] == req[corpus_col]).select(
            "request_id", "stopword_list", "word", F.col("n").alias(count_name)
        )
        kept = picked.join(
            stop,
            (picked["stopword_list"] == stop["_list"]) & (picked["word"] == stop["_word"]),
            "left_anti",
        )
        return kept.select("request_id", "word", count_name)

    both = side("left_corpus", "c1").join(side("right_corpus", "c2"), ["request_id", "word"])
    return both.select("request_id", "word", F.least("c1", "c2").alias("common_count"))


def common_words_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """``request_id``, ``word``, ``common_count``: every comparison asked for in ``compare_requests``."""
    return answer_requests(
        read_table(spark, base_dir, "compare_requests"),
        read_table(spark, base_dir, "corpus_lines"),
        read_table(spark, base_dir, "stopword_lines"),
    )


def all_pairs(counts: DataFrame) -> DataFrame:
    """``left_corpus``, ``right_corpus``, ``word``, ``common_count`` for every pair of corpora.

    ``counts`` holds one row per (corpus, word). A self-join on word pairs
    the corpora that share it; a word has at most one row per corpus on
    each side, so every joined row is an output row.
    """
    left = counts.select(F.col("corpus").alias("left_corpus"), "word", F.col("n").alias("c1"))
    right = counts.select(F.col("corpus").alias("right_corpus"), "word", F.col("n").alias("c2"))
    joined = left.join(right, "word").where(F.col("left_corpus") < F.col("right_corpus"))
    return joined.select(
        "left_corpus", "right_corpus", "word", F.least("c1", "c2").alias("common_count")
    )


def common_words_all_pairs(
    spark: SparkSession, base_dir: str, stopword_list: str | None = DEFAULT_STOPWORD_LIST
) -> DataFrame:
    """Common-word counts for every unordered pair of distinct corpora."""
    stop = stopwords_for(spark, base_dir, stopword_list)
    toks = remove_stopwords(tokenize(corpus_lines(spark, base_dir)), stop)
    counts = toks.groupBy("corpus", F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("n"))
    return all_pairs(counts)
