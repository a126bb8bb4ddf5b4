"""The shape of a directed link graph: components, cores, triangles and distances.

Links are (src, dst); repeated links and links from a page to itself do not matter. Every
loop keeps one row per page or per link and ends when a step changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corank.session import keep, materialize, stored

# Steps of a search between two checkpoints of all pages found so far.
MERGE_EVERY = 8
# Steps between two writes of all sketches. Each step uses the state before it twice, so plans double until then.
CUT_EVERY = 4
# Sketches of 2 ** SKETCH_BITS bytes count distinct pages with a standard error of 2.3 %.
SKETCH_BITS = 11


def plain_links(edges: DataFrame) -> DataFrame:
    """Distinct links between different pages."""
    return edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct()


def neighbours(edges: DataFrame) -> DataFrame:
    """Distinct pairs (page, near) of pages with a link in either direction, each pair both ways."""
    links = plain_links(edges)
    return links.select(F.col("src").alias("page"), F.col("dst").alias("near")).union(links.select("dst", "src")).distinct()


def reached(links: DataFrame, start: DataFrame) -> DataFrame:
    """``start`` (page) and every page that a chain of ``links`` leads to from there."""
    found = newest = materialize(start.select("page").distinct())
    steps = 0
    while not newest.isEmpty():
        ahead = newest.join(links, F.col("page") == F.col("src")).select(F.col("dst").alias("page")).distinct()
        newest = stored(ahead.join(found, "page", "left_anti"))
        found = found.union(newest)
        steps += 1
        if steps % MERGE_EVERY == 0:
            found = materialize(found)
    return materialize(found)


def by_source(links: DataFrame) -> DataFrame:
    """Keep ``links`` (src, dst) dealt out by their source, so that the steps of a search leave them in place."""
    return keep(links.select("src", "dst").repartition(int(links.sparkSession.conf.get("spark.sql.shuffle.partitions")), "src"))


def _reversed(links: DataFrame) -> DataFrame:
    return links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def _without(links: DataFrame, pages: DataFrame) -> DataFrame:
    """The links that touch none of ``pages``."""
    left = links.join(pages.select(F.col("page").alias("src")), "src", "left_anti")
    return left.join(pages.select(F.col("page").alias("dst")), "dst", "left_anti").select("src", "dst")


def _trimmed(links: DataFrame) -> DataFrame:
    """The links that can lie on a cycle: those whose source is linked to and whose target links on."""
    count = links.count()
    while count:
        targets, sources = links.select(F.col("dst").alias("src")).distinct(), links.select(F.col("src").alias("dst")).distinct()
        links = stored(links.join(targets, "src", "left_semi").join(sources, "dst", "left_semi").select("src", "dst"))
        before, count = count, links.count()
        if count == before:
            break
    return links


def _smallest_sources(links: DataFrame) -> DataFrame:
    """page, colour: the smallest page from which a chain of links leads to the page, itself included."""
    pages = links.select(F.col("src").alias("page")).union(links.select("dst")).distinct()
    colours = stored(pages.select("page", F.col("page").alias("colour"), F.lit(True).alias("new")))
    while not colours.where("new").isEmpty():
        sent = colours.where("new").join(links, F.col("page") == F.col("src")).groupBy(F.col("dst").alias("page")).agg(F.min("colour").alias("sent"))
        smaller = F.coalesce(F.col("sent") < F.col("colour"), F.lit(False))
        colours = stored(
            colours.join(sent, "page", "left").select(
                "page", F.when(smaller, F.col("sent")).otherwise(F.col("colour")).alias("colour"), smaller.alias("new")
            )
        )
    return colours.select("page", "colour")


def _well_linked(links: DataFrame) -> DataFrame:
    """The page with many links both ways, which most likely lies in the largest component."""
    ends = links.select(F.col("src").alias("page"), F.lit(1).alias("out"), F.lit(0).alias("into")).union(
        links.select("dst", F.lit(0), F.lit(1))
    )
    degrees = ends.groupBy("page").agg(F.sum("out").alias("out"), F.sum("into").alias("into"))
    return stored(degrees.orderBy(F.desc(F.least("out", "into")), "page").limit(1).select("page"))


def _strong_components(pages: DataFrame, links: DataFrame, large: DataFrame) -> DataFrame:
    """page, component: the smallest page among those that the page reaches and that reach it.

    ``large`` (page) is a component found before. Pages that lie on no cycle are trimmed
    off. What is left is divided by the smallest page that reaches each page: those that
    reach it too are its component.
    """
    found = stored(large.crossJoin(F.broadcast(large.agg(F.min("page").alias("component")))))
    rest = stored(_without(links, found))
    while True:
        rest = _trimmed(rest)
        if rest.isEmpty():
            break
        colours = _smallest_sources(rest)
        source, target = colours.toDF("src", "from"), colours.toDF("dst", "to")
        inner = rest.join(source, "src").join(target, "dst").where(F.col("from") == F.col("to"))
        back = reached(_reversed(inner), colours.where(F.col("page") == F.col("colour")))
        new = stored(colours.join(back, "page", "left_semi").select("page", F.col("colour").alias("component")))
        found = found.union(new)
        rest = stored(_without(rest, new))
    return pages.select("page").join(found, "page", "left").select("page", F.coalesce("component", "page").alias("component"))


def bow_tie(pages: DataFrame, edges: DataFrame) -> DataFrame:
    """page, component, region: 'core' for the largest strong component, 'in' for what reaches it, 'out' for what it reaches.

    Most crawls have one large component; it is found first, from a page with many links
    both ways. What that page reaches and what reaches it are then also the sides of the core.
    """
    ahead = by_source(plain_links(edges))
    back = by_source(_reversed(ahead))
    try:
        start = _well_linked(ahead)
        after, before = reached(ahead, start), reached(back, start)
        found = stored(_strong_components(pages, ahead, stored(after.join(before, "page", "left_semi"))))
        sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("number"))
        largest = stored(sizes.orderBy(F.desc("number"), "component").limit(1).select("component"))
        core = found.join(F.broadcast(largest), "component", "left_semi").select("page")
        if core.join(start, "page", "left_semi").isEmpty():
            after, before = reached(ahead, core), reached(back, core)
        sides = after.select("page", F.lit(1).alias("side")).union(before.select("page", F.lit(2)))
        sides = sides.groupBy("page").agg(F.sum("side").alias("side"))
        region = F.when(F.col("side") == 3, "core").when(F.col("side") == 2, "in").when(F.col("side") == 1, "out").otherwise("other")
        return stored(found.join(sides, "page", "left").select("page", "component", region.alias("region")))
    finally:
        ahead.unpersist()
        back.unpersist()


def core_numbers(pages: DataFrame, edges: DataFrame) -> DataFrame:
    """page, core: the greatest k for which the page belongs to a set whose pages all have k neighbours in it.

    Every page starts with its number of neighbours and then takes the greatest h for which
    h of its neighbours have at least h, until nothing changes. Neighbours are counted by
    value, so a hub is never gathered in one place. Pages are numbered for the loop, and
    their pairs stay where they are: a step moves one number and one value for each pair.
    """
    named = stored(neighbours(edges))
    names = stored(named.groupBy("page").agg(F.count(F.lit(1)).alias("core")).withColumn("id", F.monotonically_increasing_id()))
    pairs = named.join(names.select("page", "id"), "page").join(names.select(F.col("page").alias("near"), F.col("id").alias("from")), "near")
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    near = keep(pairs.select("id", "from").repartition(parts, "from"))
    try:
        cores, before = names.select("id", F.col("core").cast("int").alias("core")), None
        while True:
            # Values never grow, so an equal sum means that none has changed.
            total = cores.agg(F.sum("core")).first()[0]
            if total == before:
                break
            before = total
            sent = near.join(cores.select(F.col("id").alias("from"), F.col("core").alias("value")), "from").select("id", "value")
            counts = sent.repartition(parts, "id").groupBy("id", "value").agg(F.count(F.lit(1)).alias("number"))
            downwards = Window.partitionBy("id").orderBy(F.desc("value"))
            reach = counts.withColumn("number", F.sum("number").over(downwards))
            cores = stored(reach.groupBy("id").agg(F.max(F.least("value", "number")).cast("int").alias("core")))
    finally:
        near.unpersist()
    cores = names.select("page", "id").join(cores, "id")
    return pages.select("page").join(cores, "page", "left").select("page", F.coalesce("core", F.lit(0)).cast("long").alias("core"))


def triangle_counts(pages: DataFrame, edges: DataFrame) -> DataFrame:
    """page, neighbours, triangles: how many pairs of a page's neighbours are neighbours themselves.

    Each pair of neighbours points from the page with fewer of them to the other. No page
    then points to more than the square root of twice all pairs, so hubs give few pairs.
    """
    near = keep(neighbours(edges))
    try:
        degrees = near.groupBy("page").agg(F.count(F.lit(1)).alias("neighbours"))
        other = degrees.toDF("near", "others")
        upwards = F.struct("neighbours", "page") < F.struct(F.col("others").alias("neighbours"), F.col("near").alias("page"))
        arcs = materialize(near.join(degrees, "page").join(other, "near").where(upwards).select("page", "near"))
        degrees = materialize(degrees)
    finally:
        near.unpersist()
    wedges = arcs.toDF("a", "b").join(arcs.toDF("a", "c"), "a").where(F.col("b") != F.col("c"))
    closed = wedges.join(arcs.toDF("b", "c"), ["b", "c"])
    corners = closed.select(F.explode(F.array("a", "b", "c")).alias("page")).groupBy("page").agg(F.count(F.lit(1)).alias("triangles"))
    counts = pages.select("page").join(degrees, "page", "left").join(corners, "page", "left")
    return counts.select("page", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("neighbours", "triangles")))


def closeness(pages: DataFrame, edges: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """page, closeness: the sum of 1 / distance over all pages with a chain of links to the page.

    Every page holds a sketch of the pages that reach it within so many links, and passes
    it on along its links. The number of pages at each distance is the growth of the count.
    Only sketches that changed are passed on; links and pages stay where they are, so a step
    moves little once most counts are complete.
    """
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links = by_source(plain_links(edges))
    sketches = pages.select("page").repartition(parts, "page").groupBy("page").agg(F.hll_sketch_agg("page", F.lit(bits)).alias("sketch"))
    state = keep(sketches.select("page", "sketch", F.lit(1).cast("long").alias("reach"), F.lit(0.0).alias("closeness"), F.lit(True).alias("new")))
    distance = 0
    try:
        waiting = state.where("new").count()
        while waiting:
            distance += 1
            sent = state.where("new").join(links, F.col("page") == F.col("src")).groupBy(F.col("dst").alias("page")).agg(
                F.hll_union_agg("sketch").alias("sent")
            )
            merged = F.when(F.col("sent").isNull(), F.col("sketch")).otherwise(F.hll_union("sketch", F.coalesce("sent", "sketch")))
            after = state.join(sent, "page", "left").select("page", "reach", "closeness", merged.alias("sketch"))
            after = after.withColumn("now", F.greatest("reach", F.hll_sketch_estimate("sketch")))
            grown = F.col("now") - F.col("reach")
            after = after.select(
                "page", "sketch", F.col("now").alias("reach"),
                (F.col("closeness") + grown / F.lit(float(distance))).alias("closeness"), (grown > 0).alias("new"),
            )
            after = keep(after) if distance % CUT_EVERY else stored(after)
            # The count also fills the cache, before the last state is let go.
            waiting = after.where("new").count()
            state.unpersist()
            state = after
        return stored(state.select("page", "closeness"))
    finally:
        state.unpersist()
        links.unpersist()
