"""What sets corpora, pages and parts of the graph apart.

``distinctive_words`` is the counterpart of the common words, ``page_rank_changes``
compares two states of the crawl, and ``link_components`` finds the parts of the link
graph between which no rank can flow.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corank.operators.components import connected_components
from corank.plans.common_words import DEFAULT_STOPWORD_LIST
from corank.plans.ingest import corpus_word_counts
from corank.plans.pagerank import fixed_iteration_ranks, linked_pages, links_by_id, page_ids, parse_graph
from corank.session import join_values, materialize, stored
from corank.sources.tables import read_table

# The likelihood ratio that chance reaches once in a thousand times.
LEAST_SCORE = 10.83
# The crawl's earlier state is what had been fetched by then (UTC).
DEFAULT_EARLIER = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def distinctive_words(
    spark: SparkSession,
    base_dir: str,
    stopword_list: str | None = DEFAULT_STOPWORD_LIST,
    least_score: float = LEAST_SCORE,
) -> DataFrame:
    """``corpus``, ``word``, ``occurrences``, ``elsewhere``, ``score``: words a corpus uses more than the others.

    The score is the log-likelihood ratio of the word being as frequent in the corpus
    as in all others together. A lone corpus has nothing to be compared with.
    """
    counts = materialize(corpus_word_counts(spark, base_dir, stopword_list))
    words = counts.groupBy("word").agg(F.sum("occurrences").alias("everywhere"))
    sizes = counts.groupBy("corpus").agg(F.sum("occurrences").alias("here"))
    total = counts.agg(F.coalesce(F.sum("occurrences"), F.lit(0))).first()[0]
    a, here = F.col("occurrences"), F.col("here")
    b = F.col("everywhere") - a
    everywhere = F.col("everywhere").cast("double")  # a product of two counts can exceed 64 bits
    expected = here * everywhere / F.lit(total)
    expected_elsewhere = (F.lit(total) - here) * everywhere / F.lit(total)
    score = 2 * (a * F.ln(a / expected) + F.when(b > 0, b * F.ln(b / expected_elsewhere)).otherwise(0.0))
    return (
        counts.join(words, "word")
        .join(sizes, "corpus")
        .where((here < F.lit(total)) & (a > expected))
        .select("corpus", "word", "occurrences", b.alias("elsewhere"), score.alias("score"))
        .where(F.col("score") >= least_score)
    )


def page_rank_changes(spark: SparkSession, base_dir: str, earlier: dt.datetime = DEFAULT_EARLIER) -> DataFrame:
    """``page``, ``rank_before``, ``rank_after``, ``growth`` since the crawl's state at ``earlier``."""
    lines = read_table(spark, base_dir, "adjacency_lines")
    known = lines.where(F.col("fetched_at") < F.lit(earlier)).select("line_id", F.lit(True).alias("known")).distinct()
    decls = parse_graph(lines).decls.join(known, "line_id", "left")
    decls = stored(decls.select("page", "links", F.coalesce("known", F.lit(False)).alias("known")))
    names = page_ids(decls)
    declared = stored(decls.groupBy("page").agg(F.max("known").alias("known")).join(names, "page").select(F.col("id").alias("page"), "known"))
    links = links_by_id(decls.select(F.col("page").alias("src"), F.explode("links").alias("dst"), "known"), names)
    after = fixed_iteration_ranks(declared, links).select(F.col("page").cast("long").alias("id"), F.col("rank").alias("rank_after"))
    before = fixed_iteration_ranks(declared.where("known"), links.where("known")).select(F.col("page").cast("long").alias("id"), F.col("rank").alias("rank_before"))
    growth = F.col("rank_after") / F.col("rank_before")
    joined = names.join(after, "id").join(before, "id", "left")
    return joined.select("page", "rank_before", "rank_after", growth.alias("growth"))


def link_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """``page``, ``component``, ``component_pages``: the part of the link graph each page is in.

    A component is named by its smallest page id.
    """
    names, links = linked_pages(spark, base_dir)
    alone = names.select(F.col("id").alias("a"), F.col("id").alias("b"))
    found = stored(connected_components(links.toDF("a", "b").unionByName(alone)))
    return named_components(names, found.toDF("id", "component"))


def named_components(names: DataFrame, found: DataFrame) -> DataFrame:
    """``page``, ``component``, ``component_pages`` and further columns of ``found``, which has ids for pages and components."""
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("component_pages"))
    sizes = stored(sizes.join(names.toDF("name", "component"), "component"))
    named = join_values(found, sizes, "component", "component_pages").join(names, "id")
    others = [c for c in found.columns if c not in ("id", "component")]
    return named.select("page", F.col("name").alias("component"), "component_pages", *others)
