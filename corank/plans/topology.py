"""Where pages stand in the link graph, and ranks that follow its changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corank.operators import graph as g
from corank.operators import topology
from corank.operators.refresh import refreshed_ranks
from corank.plans.contrasts import DEFAULT_EARLIER, named_components
from corank.plans.pagerank import linked_pages, load_graph, parse_graph
from corank.session import materialize, scratch_path
from corank.sources.tables import read_table


def _graph(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """All pages, declared or only linked to, and the links between them."""
    parsed = load_graph(spark, base_dir)
    edges = materialize(parsed.edges.select("src", "dst").distinct())
    return materialize(parsed.pages.select("page").union(edges.select("dst")).distinct()), edges


def crawl_bow_tie(spark: SparkSession, base_dir: str) -> DataFrame:
    """``page``, ``component``, ``component_pages``, ``region``: where rank circulates in the crawl.

    The core is the largest set of pages that all reach each other. Pages of region ``in``
    feed it, those of region ``out`` are fed by it.
    """
    names, links = linked_pages(spark, base_dir)
    found = topology.bow_tie(names.select(F.col("id").alias("page")), links)
    return named_components(names, found.withColumnRenamed("page", "id"))


def dense_link_cores(spark: SparkSession, base_dir: str) -> DataFrame:
    """``page``, ``core``: how densely the pages around each page are linked, as in link farms."""
    return topology.core_numbers(*_graph(spark, base_dir))


def link_clustering(spark: SparkSession, base_dir: str) -> DataFrame:
    """``page``, ``neighbours``, ``triangles``, ``clustering``: how many of a page's neighbours are linked themselves."""
    n, triangles = F.col("neighbours"), F.col("triangles")
    pairs = n.cast("double") * (n - 1) / 2
    return topology.triangle_counts(*_graph(spark, base_dir)).withColumn("clustering", F.when(n > 1, triangles / pairs))


def page_closeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """``page``, ``closeness``: how few links lead to each page from all others, within a few percent."""
    return topology.closeness(*_graph(spark, base_dir))


def pagerank_refresh(spark: SparkSession, base_dir: str, earlier: dt.datetime = DEFAULT_EARLIER) -> DataFrame:
    """``page``, ``rank``: the converged ranks of the whole crawl, brought up to date from those at ``earlier``.

    Both rankings are written to a fresh folder under the checkpoint folder.
    """
    lines = read_table(spark, base_dir, "adjacency_lines")
    before, after = parse_graph(lines.where(F.col("fetched_at") < F.lit(earlier))), parse_graph(lines)
    folder = scratch_path(spark, "refreshed-ranks")
    with before.held(), after.held():
        n_before = before.pages.count()
        ranks = spark.createDataFrame([], "page string, rank double")
        if n_before:
            with g.link_graph(before.pages, before.edges, g.rank_base(n_before)) as graph:
                ranks = g.converge_ranks(graph, g.base_ranks(graph))[0]
        ranks.write.parquet(f"{folder}/earlier")
        ranks = spark.read.parquet(f"{folder}/earlier")
        refreshed_ranks(ranks, n_before, before.edges, after.pages, after.edges)[0].write.parquet(f"{folder}/refreshed")
    return spark.read.parquet(f"{folder}/refreshed")
