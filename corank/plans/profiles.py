"""Profiles of the inputs: degree tables, special pages of the rank rule, corpus totals.

These reports check the data against the rules the jobs apply: which pages
leak rank (no links), which receive rank without counting in N (targets
never declared), how many lines each loader sets aside, and how much a
stopword list actually removes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corank.functions.text import tokens
from corank.operators.words import stopword_flag, tokenize
from corank.plans.common_words import DEFAULT_STOPWORD_LIST, stopwords_for
from corank.plans.pagerank import load_graph
from corank.session import broadcast_if_small
from corank.sources.adjacency import REASON_BLANK, REASON_LEADING_WHITESPACE, REASON_NULL
from corank.sources.corpus import corpus_lines
from corank.sources.tables import read_table


def _link_stats(edges: DataFrame) -> DataFrame:
    """``page``, ``in_links``, ``in_sources`` per link target.

    The distinct count plans as a partial aggregate on (target, source)
    first, so a hub that receives a large share of all links is spread over
    many tasks before its final count.
    """
    return edges.groupBy(F.col("dst").alias("page")).agg(
        F.count(F.lit(1)).alias("in_links"), F.count_distinct("src").alias("in_sources")
    )


def in_degrees(spark: SparkSession, base_dir: str) -> DataFrame:
    """``page``, ``declared``, ``in_links``, ``in_sources`` for every declared page or link target."""
    parsed = load_graph(spark, base_dir)
    declared = parsed.pages.select("page", F.lit(True).alias("_declared"))
    joined = declared.join(_link_stats(parsed.edges), "page", "full_outer")
    return joined.select(
        "page",
        F.coalesce("_declared", F.lit(False)).alias("declared"),
        F.coalesce("in_links", F.lit(0)).cast("long").alias("in_links"),
        F.coalesce("in_sources", F.lit(0)).cast("long").alias("in_sources"),
    )


def target_only_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """``page``, ``in_links``, ``sources``: link targets that are never declared."""
    parsed = load_graph(spark, base_dir)
    stats = _link_stats(parsed.edges)
    return stats.join(parsed.pages, "page", "left_anti").select(
        "page", "in_links", F.col("in_sources").alias("sources")
    )


def dangling_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """``page``, ``lines``: declared pages without links on any of their lines."""
    decls = load_graph(spark, base_dir).decls
    per_page = decls.groupBy("page").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.size("links")).alias("_links")
    )
    return per_page.where(F.col("_links") == 0).select("page", "lines")


def graph_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row profiling the adjacency input (see the column names).

    Each figure is a small aggregate; they are stacked as (metric, value)
    rows and pivoted into one row, so no join of one-row frames is needed.
    """
    parsed = load_graph(spark, base_dir)
    reason = F.col("reason")
    line_metrics = parsed.classified.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(reason.isin(REASON_NULL, REASON_BLANK)).alias("skipped_lines"),
        F.count_if(reason == REASON_LEADING_WHITESPACE).alias("malformed_lines"),
    )
    page_metrics = (
        parsed.decls.groupBy("page")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.sum(F.size("links")).alias("n_links"))
        .agg(
            F.count(F.lit(1)).alias("n_pages"),
            F.count_if(F.col("n_lines") > 1).alias("repeat_declared"),
            F.coalesce(F.sum("n_links"), F.lit(0)).alias("links"),
            F.count_if(F.col("n_links") == 0).alias("dangling"),
        )
    )
    edge_metrics = (
        parsed.edges.groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(
            F.coalesce(F.sum(F.when(F.col("src") == F.col("dst"), F.col("n"))), F.lit(0)).alias(
                "self_links"
            ),
            F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("repeated_links"),
        )
    )
    targets = parsed.edges.select(F.col("dst").alias("page")).distinct()
    target_metrics = targets.join(parsed.pages, "page", "left_anti").agg(
        F.count(F.lit(1)).alias("target_only")
    )

    def stacked(df: DataFrame) -> DataFrame:
        pairs = [F.struct(F.lit(c).alias("metric"), F.col(c).cast("long").alias("value")) for c in df.columns]
        return df.select(F.explode(F.array(*pairs)).alias("m")).select("m.metric", "m.value")

    order = [
        "lines", "skipped_lines", "malformed_lines", "n_pages", "repeat_declared",
        "links", "dangling", "target_only", "self_links", "repeated_links",
    ]
    rows = (
        stacked(line_metrics)
        .unionByName(stacked(page_metrics))
        .unionByName(stacked(edge_metrics))
        .unionByName(stacked(target_metrics))
    )
    wide = rows.groupBy().pivot("metric", order).agg(F.first("value"))
    return wide.select(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in order])


def corpus_token_totals(
    spark: SparkSession, base_dir: str, stopword_list: str | None = DEFAULT_STOPWORD_LIST
) -> DataFrame:
    """Per corpus: lines, blank lines, tokens and distinct words, before and after stopword removal."""
    stop = stopwords_for(spark, base_dir, stopword_list)
    # A line without tokens keeps one row with a null token, so lines and tokens are
    # counted in the same pass: each line once, where its first row is.
    rows = corpus_lines(spark, base_dir).select("corpus", F.posexplode_outer(tokens("text")).alias("pos", "token"))
    token = F.col("token")
    per_word = stopword_flag(rows, stop).groupBy("corpus", "token").agg(
        F.count("token").alias("n"),
        F.count_if(token.isNotNull() & ~F.col("is_stopword")).alias("kept"),
        F.count_if(F.coalesce("pos", F.lit(0)) == 0).alias("lines"),
    )
    return per_word.groupBy("corpus").agg(
        F.sum("lines").alias("lines"),
        F.coalesce(F.sum(F.when(token.isNull(), F.col("lines"))), F.lit(0)).alias("blank_lines"),
        F.sum("n").alias("tokens"),
        F.count("token").alias("distinct_words"),
        F.sum("kept").alias("tokens_kept"),
        F.count_if(F.col("kept") > 0).alias("distinct_kept"),
    )


def stopword_hits(
    spark: SparkSession, base_dir: str, stopword_list: str = DEFAULT_STOPWORD_LIST
) -> DataFrame:
    """``corpus``, ``word``, ``removed``: token occurrences each list entry removes per corpus.

    Every (corpus, entry) pair gets a row, 0 when the entry never occurs: the report is
    the product of the list and the corpus names, a handful of rows on one side. A semi
    join picks the matching tokens out of the token stream.
    """
    stop = stopwords_for(spark, base_dir, stopword_list)
    lines = corpus_lines(spark, base_dir)
    words = broadcast_if_small(stop.words, stop.size)
    toks = tokenize(lines)
    hits = (
        toks.join(words, toks["token"] == words["word"], "left_semi")
        .groupBy("corpus", F.col("token").alias("word"))
        .agg(F.count(F.lit(1)).alias("removed"))
    )
    corpora = read_table(spark, base_dir, "corpus_lines").select("corpus").distinct()
    grid = words.select("word").crossJoin(corpora)
    return grid.join(hits, ["corpus", "word"], "left").select(
        "corpus", "word", F.coalesce("removed", F.lit(0)).cast("long").alias("removed")
    )
