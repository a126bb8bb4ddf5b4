"""PageRank jobs over adjacency-list lines: load, rank for a fixed number of steps, write.

``pagerank_job`` is the headline: parse the adjacency lines (setting
malformed ones aside), count N, run ten steps and order the pages by rank
descending, then page id. Only N and a few table statistics come back to
the Spark driver; every step runs as distributed joins and one aggregation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corank.functions.numbers import double_text
from corank.operators import graph as g
from corank.operators.ordering import number_rows, top_k
from corank.session import keep, materialize, stored
from corank.sources.adjacency import (
    adjacency_table,
    classify_adjacency_lines,
    declarations,
    link_occurrences,
    quarantine,
)
from corank.sources.rank_state import rank_state_line
from corank.sources.sinks import free_path, read_written_lines, refuse_existing, write_lines, write_table
from corank.sources.tables import read_table


@dataclass
class ParsedGraph:
    """The parsed adjacency input.

    ``classified``: every distinct line with ``fields`` and ``reason``;
    ``decls``: usable lines (``line_id``, ``page``, ``links``);
    ``pages``: distinct declared pages; ``edges``: ``src``, ``dst`` per link occurrence.
    """

    classified: DataFrame
    decls: DataFrame
    pages: DataFrame
    edges: DataFrame

    def adjacency(self) -> DataFrame:
        return adjacency_table(self.decls)

    def quarantine(self) -> DataFrame:
        return quarantine(self.classified)

    @contextmanager
    def held(self) -> Iterator[None]:
        """Keep the parsed lines at hand while a job reads them several times.

        They are dropped at the end, also after an error: a cached table would
        otherwise answer later reads of the same path, whatever it holds by then.
        """
        keep(self.classified)
        keep(self.pages)
        try:
            yield
        finally:
            self.classified.unpersist()
            self.pages.unpersist()


def parse_graph(lines: DataFrame) -> ParsedGraph:
    """Parse raw adjacency lines (lazily)."""
    classified = classify_adjacency_lines(lines)
    decls = declarations(classified)
    pages = decls.select("page").distinct()
    edges = link_occurrences(decls).select("src", "dst")
    return ParsedGraph(classified, decls, pages, edges)


def load_graph(spark: SparkSession, base_dir: str) -> ParsedGraph:
    """The parsed ``adjacency_lines`` table of ``base_dir``."""
    return parse_graph(read_table(spark, base_dir, "adjacency_lines"))


def page_ids(decls: DataFrame) -> DataFrame:
    """``page``, ``id`` of all pages, declared or only linked to. Ids are in the order of the pages.

    What goes over the links many times moves these numbers instead of page names.
    """
    pages = stored(decls.select("page").union(decls.select(F.explode("links"))).distinct())
    return stored(pages.orderBy("page").withColumn("id", F.monotonically_increasing_id()))


def links_by_id(edges: DataFrame, names: DataFrame) -> DataFrame:
    """``edges`` with the ids of their pages as ``src`` and ``dst``."""
    others = [c for c in edges.columns if c not in ("src", "dst")]
    named = edges.join(names.toDF("src", "from"), "src").join(names.toDF("dst", "to"), "dst")
    return stored(named.select(F.col("from").alias("src"), F.col("to").alias("dst"), *others))


def linked_pages(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """``page``, ``id`` of all pages, and the distinct links ``src``, ``dst`` between their ids."""
    decls = stored(load_graph(spark, base_dir).decls.select("page", "links"))
    names = page_ids(decls)
    return names, links_by_id(decls.select(F.col("page").alias("src"), F.explode("links").alias("dst")).distinct(), names)


def rank_order() -> list:
    """The page ranking order: rank descending, then page by code point."""
    return [F.col("rank").desc(), F.col("page").asc()]


def _empty_ranks(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "page string, rank double")


def fixed_iteration_ranks(
    pages: DataFrame,
    edges: DataFrame,
    iterations: int = g.ITERATIONS,
    damping: float = g.DAMPING,
    n_pages: int | None = None,
    on_step: Callable[[int, DataFrame], None] | None = None,
    **graph_options,
) -> DataFrame:
    """``page``, ``rank`` after ``iterations`` steps from rank 1 on the declared ``pages``.

    ``n_pages`` defaults to the number of distinct declared pages. An empty
    graph gives no rows. ``on_step(0, ranks)`` is called with the initial state too.
    """
    spark = pages.sparkSession
    n = pages.select("page").distinct().count() if n_pages is None else n_pages
    if n == 0:
        return _empty_ranks(spark)
    with g.link_graph(pages, edges, g.rank_base(n, damping), **graph_options) as graph:
        ranks = g.start_ranks(graph, pages)
        if on_step is not None or iterations == 0:
            ranks = materialize(ranks)
            if on_step is not None:
                on_step(0, ranks)
        return g.iterate_ranks(graph, ranks, iterations, damping, on_step)


def continue_ranks(
    state: DataFrame,
    n_pages: int,
    iterations: int,
    damping: float = g.DAMPING,
    on_step: Callable[[int, DataFrame], None] | None = None,
    **graph_options,
) -> DataFrame:
    """``page``, ``rank`` after ``iterations`` more steps from a state ``page, rank, links``.

    N cannot be recovered from a state that already holds link targets, so
    it is given. Pages keep the links of their state row. ``on_step`` is called with
    the number of each further step, from 1, and its ranks.
    """
    spark = state.sparkSession
    if n_pages <= 0:
        return _empty_ranks(spark)
    pages = state.select("page")
    edges = state.select(F.col("page").alias("src"), F.explode("links").alias("dst"))
    with g.link_graph(pages, edges, g.rank_base(n_pages, damping), **graph_options) as graph:
        start = state.select("page", "rank").repartition(graph.partitions, "page")
        if iterations <= 0:
            return materialize(start)
        return g.iterate_ranks(graph, start, iterations, damping, on_step)


def pagerank_ranks(parsed: ParsedGraph, iterations: int = g.ITERATIONS, **options) -> DataFrame:
    """``page``, ``rank`` of the parsed graph after ``iterations`` steps."""
    with parsed.held():
        return fixed_iteration_ranks(parsed.pages, parsed.edges, iterations, **options)


def pagerank_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """``rank``, ``page``: every page after ten steps, highest rank first, then by page."""
    ranks = pagerank_ranks(load_graph(spark, base_dir))
    return ranks.select("rank", "page").orderBy(*rank_order())


def run_pagerank_job(
    spark: SparkSession,
    lines: DataFrame,
    ranking_path: str,
    quarantine_path: str | None = None,
    state_dir: str | None = None,
    iterations: int = g.ITERATIONS,
    damping: float = g.DAMPING,
) -> DataFrame:
    """Rank the pages of raw adjacency lines and write the outputs.

    Writes the quarantined lines (Parquet) when ``quarantine_path`` is given,
    the rank state after every step as ``page<TAB>rank<TAB>link...`` lines under
    ``state_dir/step=K`` when given, and the final ``rank<TAB>page`` ranking
    to ``ranking_path``. Returns the ranking read back. With ``state_dir``, a run that
    stops can be finished by ``corank.plans.continued``.
    """
    refuse_existing(spark, quarantine_path, ranking_path, state_dir)
    parsed = parse_graph(lines)
    with parsed.held():
        if quarantine_path is not None:
            write_table(parsed.quarantine(), quarantine_path)
        if state_dir is None:
            ranks = fixed_iteration_ranks(parsed.pages, parsed.edges, iterations, damping)
        else:
            n_pages = parsed.pages.count()
            write_run(spark, state_dir, n_pages, iterations, damping)
            # The link lists are built once, not again for every state.
            links = keep(by_page(parsed.adjacency().select("page", "links")))
            try:
                ranks = fixed_iteration_ranks(
                    parsed.pages, parsed.edges, iterations, damping, n_pages,
                    lambda step, ranks: write_rank_state(attach_links(ranks, links), state_path(state_dir, step)),
                )
            finally:
                links.unpersist()
    return write_ranking(ranks, ranking_path)


def write_ranking(ranks: DataFrame, path: str) -> DataFrame:
    """Write ``rank<TAB>page`` lines, highest rank first, and return them read back."""
    write_lines(ranks.orderBy(*rank_order()).select(page_ranking_line().alias("line")), path)
    return read_written_lines(ranks.sparkSession, path)


def state_path(state_dir: str, step: int) -> str:
    """The folder of the state after ``step``."""
    return f"{state_dir.rstrip('/')}/step={step}"


def run_path(state_dir: str) -> str:
    """The folder of the table that describes a run."""
    return f"{state_dir.rstrip('/')}/run"


def write_run(spark: SparkSession, state_dir: str, n_pages: int, iterations: int, damping: float) -> None:
    """Write what continuing a run needs besides its states: N, its steps and its damping."""
    run = spark.createDataFrame([(n_pages, iterations, damping)], "n_pages long, iterations int, damping double")
    write_table(run.coalesce(1), free_path(spark, run_path(state_dir)))


def by_page(table: DataFrame) -> DataFrame:
    """``table`` dealt out by page. Kept like this, its link lists stay in place whenever ranks are joined to them."""
    return table.repartition(int(table.sparkSession.conf.get("spark.sql.shuffle.partitions")), "page")


def attach_links(ranks: DataFrame, links: DataFrame) -> DataFrame:
    """``page``, ``rank``, ``links``: the ranks with each page's links, empty for link targets."""
    return ranks.join(links, "page", "left").select(
        "page", "rank", F.coalesce("links", g.empty_links()).alias("links")
    )


def write_rank_state(state: DataFrame, path: str) -> None:
    """Write a state ``page, rank, links`` as rank-state lines in gzip files; fails if ``path`` exists.

    Every step writes all links again, so plain text would take most of a run's disk.
    """
    write_lines(state.select(rank_state_line().alias("line")), path, compression="gzip")


def page_ranking_line():
    """``rank<TAB>page`` with the rank printed so that it reads back exactly."""
    return F.concat(double_text("rank"), F.lit("\t"), F.col("page"))


# --- Queries over the parsed graph ---------------------------------------------------------


def adjacency_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """``page``, ``links``, ``n_links``: one row per declared page, links in line order."""
    return load_graph(spark, base_dir).adjacency()


def adjacency_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """``line_id``, ``file_path``, ``reason``: the adjacency lines the loader cannot use."""
    return load_graph(spark, base_dir).quarantine()


def declared_page_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """``n_pages``: N, the number of declared pages (one row)."""
    return load_graph(spark, base_dir).pages.agg(F.count(F.lit(1)).alias("n_pages"))


def initial_ranks(spark: SparkSession, base_dir: str) -> DataFrame:
    """``page``, ``rank``, ``links``: the step-0 state."""
    return g.initial_ranks(load_graph(spark, base_dir).adjacency())


def out_degrees(spark: SparkSession, base_dir: str) -> DataFrame:
    """``page``, ``out_degree``, ``share`` for every declared page."""
    decls = load_graph(spark, base_dir).decls
    degree = decls.groupBy("page").agg(F.sum(F.size("links")).cast("long").alias("out_degree"))
    return degree.withColumn("share", F.try_divide(F.lit(1.0), F.col("out_degree")))


def first_credit(decls: DataFrame) -> DataFrame:
    """``source``, ``link_index``, ``target``, ``credit``: the credit of pages with rank 1.

    Links are taken from the declaring lines as they are: a page's degree and the
    number of links on its earlier lines are running sums over its lines, so no page's
    links are gathered in one array.
    """
    lines = Window.partitionBy("page")
    earlier = lines.orderBy("line_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = decls.select(
        "page",
        "links",
        F.sum(F.size("links")).over(lines).alias("_degree"),
        F.coalesce(F.sum(F.size("links")).over(earlier), F.lit(0)).alias("_before"),
    )
    exploded = placed.select("page", "_degree", "_before", F.posexplode("links").alias("_pos", "target"))
    return exploded.select(
        F.col("page").alias("source"),
        (F.col("_before") + F.col("_pos") + 1).cast("int").alias("link_index"),
        "target",
        (F.lit(1.0) / F.col("_degree")).alias("credit"),
    )


def fan_out_credit(spark: SparkSession, base_dir: str) -> DataFrame:
    """``source``, ``link_index``, ``target``, ``credit``: credit rows of the first step."""
    return first_credit(load_graph(spark, base_dir).decls)


def inbound_credit(spark: SparkSession, base_dir: str) -> DataFrame:
    """``page``, ``credit_sum``: credit received in the first step."""
    return g.inbound_credit(first_credit(load_graph(spark, base_dir).decls))


def reattach_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """``page``, ``credit_sum``, ``links``: first-step credit joined back to the link lists."""
    adjacency = load_graph(spark, base_dir).adjacency()
    sums = g.inbound_credit(g.fan_out_credit(g.initial_ranks(adjacency)))
    return g.reattach_links(adjacency, sums)


def pagerank_step(spark: SparkSession, base_dir: str) -> DataFrame:
    """``page``, ``rank``, ``links``: one step applied to the initial state."""
    parsed = load_graph(spark, base_dir)
    n = parsed.pages.count()
    if n == 0:
        return spark.createDataFrame([], "page string, rank double, links array<string>")
    return g.pagerank_step(g.initial_ranks(parsed.adjacency()), g.rank_base(n))


def pagerank_fixed_iterations(
    spark: SparkSession, base_dir: str, iterations: int = g.ITERATIONS, damping: float = g.DAMPING
) -> DataFrame:
    """``page``, ``rank``, ``links``: the full state after ``iterations`` steps."""
    parsed = load_graph(spark, base_dir)
    ranks = pagerank_ranks(parsed, iterations, damping=damping)
    return attach_links(ranks, parsed.adjacency().select("page", "links"))


def ranked_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """``position``, ``rank``, ``page``: the final ranking, numbered from 1."""
    ranks = pagerank_ranks(load_graph(spark, base_dir))
    return number_rows(ranks, rank_order()).select("position", "rank", "page")


def top_k_pages(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """``position``, ``page``, ``rank``: the ``k`` highest-ranked pages."""
    ranks = pagerank_ranks(load_graph(spark, base_dir))
    return top_k(ranks, rank_order(), k).select(F.col("position").cast("int"), "page", "rank")


def page_ranking_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """``position``, ``page``, ``line``: the ``rank<TAB>page`` output lines, numbered in order."""
    ranks = pagerank_ranks(load_graph(spark, base_dir))
    numbered = number_rows(ranks, rank_order())
    return numbered.select("position", "page", page_ranking_line().alias("line"))


def rank_state_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """``page``, ``line``: the final state written as rank-state lines."""
    state = pagerank_fixed_iterations(spark, base_dir)
    return state.select("page", rank_state_line().alias("line"))


def pagerank_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """``step``, ``page``, ``rank`` for steps 0 to 10."""
    states: list[DataFrame] = []
    pagerank_ranks(
        load_graph(spark, base_dir),
        on_step=lambda step, ranks: states.append(
            ranks.select(F.lit(step).cast("int").alias("step"), "page", "rank")
        ),
    )
    if not states:
        return spark.createDataFrame([], "step int, page string, rank double")
    history = states[0]
    for s in states[1:]:
        history = history.unionByName(s)
    return history


def pagerank_convergence_trace(spark: SparkSession, base_dir: str) -> DataFrame:
    """``step``, ``pages``, ``total_rank``, ``max_change`` for steps 1 to 10."""
    traces: list[DataFrame] = []
    previous: list[DataFrame] = []

    def record(step: int, ranks: DataFrame) -> None:
        if previous:
            old = previous[-1].withColumnRenamed("rank", "_old")
            change = F.abs(F.col("rank") - F.coalesce("_old", F.lit(0.0)))
            traces.append(
                ranks.join(old, "page", "left").agg(
                    F.lit(step).cast("int").alias("step"),
                    F.count(F.lit(1)).alias("pages"),
                    F.sum("rank").alias("total_rank"),
                    F.max(change).alias("max_change"),
                )
            )
        previous.append(ranks)

    pagerank_ranks(load_graph(spark, base_dir), on_step=record)
    if not traces:
        return spark.createDataFrame(
            [], "step int, pages bigint, total_rank double, max_change double"
        )
    trace = traces[0]
    for t in traces[1:]:
        trace = trace.unionByName(t)
    return trace


def pagerank_converged(spark: SparkSession, base_dir: str, tolerance: float = 1e-8) -> DataFrame:
    """``page``, ``rank``: the fixed point of the rank update for every vertex."""
    parsed = load_graph(spark, base_dir)
    with parsed.held():
        n = parsed.pages.count()
        if n == 0:
            return _empty_ranks(spark)
        with g.link_graph(parsed.pages, parsed.edges, g.rank_base(n)) as graph:
            return g.converge_ranks(graph, g.base_ranks(graph), tolerance=tolerance)[0]


def customer_part_graph(
    customer: DataFrame, orders: DataFrame, lineitem: DataFrame, min_quantity: float = 47
) -> tuple[DataFrame, DataFrame]:
    """Declared pages (every customer key) and links customer -> part of bulk line items.

    Customer and part keys share one id space on purpose. Line items whose
    order has no customer that is a declared page add nothing.
    """
    pages = customer.where(F.col("c_custkey").isNotNull()).select(
        F.col("c_custkey").cast("string").alias("page")
    )
    bulk = lineitem.where(
        (F.col("l_quantity") >= min_quantity) & F.col("l_partkey").isNotNull()
    ).select("l_orderkey", "l_partkey")
    buyers = orders.where(F.col("o_custkey").isNotNull()).select("o_orderkey", "o_custkey")
    links = bulk.join(buyers, bulk["l_orderkey"] == buyers["o_orderkey"]).select(
        F.col("o_custkey").cast("string").alias("src"),
        F.col("l_partkey").cast("string").alias("dst"),
    )
    edges = links.join(pages.withColumnRenamed("page", "src"), "src", "left_semi")
    return pages, edges


def pagerank_customer_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """``page``, ``rank``: ten steps over the customer-to-bulk-part graph."""
    pages, edges = customer_part_graph(
        read_table(spark, base_dir, "customer"),
        read_table(spark, base_dir, "orders"),
        read_table(spark, base_dir, "lineitem"),
    )
    return fixed_iteration_ranks(pages, edges)
