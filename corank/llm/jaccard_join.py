"""Near-duplicate documents by the Jaccard similarity of their word shingles.

The join is exact. Two sets as similar as ``PERCENT`` asks differ in few shingles, so
in any common order their first few shingles (a prefix) must meet, and the more so the
longer the prefix. Three steps use this to leave ever fewer documents:

1. By the smallest hashes of every document: those that too few others hold end here.
2. By all shingles of the rest: a document with too many shingles of its own ends here.
3. Documents that share shingles of a prefix are put into groups of similar ones. Each
   group keeps the union of its members' shingles; a document is compared with the
   members only if its overlap with the union is large enough.

Near copies of one text nearly all come into one group. Those of a crowded group are
first linked to a few of its members; sets linked this way are not compared with each
other. What is left to compare is divided into tasks of bounded size.

Equal sets are one from the second step on, so copies are never compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corank.llm.occurrences import OCCURRENCES, bucket_count, by_key, deal, home, repeats
from corank.llm.words import row_key, window_hashes, word_hashes
from corank.operators.components import connected_components
from corank.session import broadcast_if_small, materialize
from corank.sources.tables import read_table

SHINGLE = 5
PERCENT = 80
# A task compares fewer than twice as many distinct sets, on average, with about as many visitors at most.
GROUP_SETS = 1_000
GROUP_VISITORS = 5_000
# So many sets of a crowded group, on average, are compared with all others of it first.
REPRESENTATIVES = 16
# A class with at least 1 / COMMON of all near copies is common.
COMMON = 10_000


def shingles(body: bytes | None) -> np.ndarray:
    """Sorted hashes of the distinct shingles; a shorter text is one shingle, an empty one has none."""
    words = (body or b"").lower().split()
    return np.unique(window_hashes(word_hashes(words), min(SHINGLE, len(words)))) if words else np.empty(0, np.uint64)


def pack(body: bytes) -> bytes:
    """The words of a text, compressed: a third of the size of their hashes, which tasks find again."""
    return zstandard.ZstdCompressor().compress(b" ".join(body.lower().split()))


def unpack(words: bytes) -> np.ndarray:
    """The shingles of packed words."""
    return shingles(zstandard.ZstdDecompressor().decompress(words))


def spare(size: int) -> int:
    """How many shingles a set of this size may have that a similar set lacks."""
    return size - -(-size * PERCENT // 100)


def margin(size: int) -> int:
    """By how many shingles the first prefix is longer than needed to meet at all."""
    return max(1, size // 10)


def candidates(docs: DataFrame, buckets: int) -> DataFrame:
    """Keys of the documents whose smallest shingles are common enough: step 1."""

    def prefixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, keys, sizes = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for key, body in zip(batch.column("key").to_pylist(), batch.column("body")):
                own = shingles(body.as_py())
                first = own[: spare(len(own)) + margin(len(own))]
                hashes.append(first)
                keys.append(np.full(len(first), key))
                sizes.append(np.full(len(first), len(own)))
            yield deal(np.concatenate(hashes), np.concatenate(keys), np.concatenate(sizes), buckets)

    def enough(found: pa.Table) -> pa.Table:
        # A similar set is smaller by a fifth at most, and so is the overlap of the prefixes.
        keys = [k for k, sizes in by_key(found) if len(sizes) >= margin(-(-int(sizes[0]) * PERCENT // 100))]
        return pa.table({"candidate": pa.array(keys, pa.int64())})

    shared = repeats(docs.mapInArrow(prefixes, OCCURRENCES), buckets)
    return shared.groupBy("home").applyInArrow(enough, "candidate long")


def prefixes_in_common(sets: DataFrame, buckets: int) -> DataFrame:
    """Sets with few enough shingles of their own: set, words, and the shared part of a prefix: step 2.

    Shingles that no other set holds come first in the order, then the others by hash.
    """

    def spread(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [unpack(words) for words in batch.column("words").to_pylist()]
            sizes = [len(f) for f in found]
            places = [np.arange(n) for n in sizes] or [np.empty(0, np.int64)]
            keys = np.repeat(batch.column("set").to_numpy(), sizes)
            yield deal(np.concatenate([*found, np.empty(0, np.uint64)]), keys, np.concatenate(places), buckets)

    def choose(own: pa.Table, found: pa.Table) -> pa.Table:
        bodies = dict(zip(own.column("set").to_pylist(), own.column("words").to_pylist()))
        rows = []
        for key, places in by_key(found):
            hashes = unpack(bodies[key]).view(np.int64)
            left = spare(len(hashes)) + 1 - (len(hashes) - len(places))
            if left > 0:
                rows.append((key, bodies[key], hashes[np.sort(places)[:left]]))
        sets, kept, prefix = zip(*rows) if rows else ((), (), ())
        return pa.table(
            {
                "set": pa.array(sets, pa.int64()),
                "words": pa.array(kept, pa.binary()),
                "prefix": pa.array(prefix, pa.list_(pa.int64())),
            }
        )

    shared = repeats(sets.mapInArrow(spread, OCCURRENCES), buckets)
    homes = sets.withColumn("home", home(F.col("set"), buckets))
    return (
        homes.groupBy("home")
        .cogroup(shared.groupBy("home"))
        .applyInArrow(choose, "set long, words binary, prefix array<long>")
    )


def link_group(members: pa.Table, visitors: pa.Table) -> pa.Table:
    """Links between a group's members and its visitors (members included): a, b.

    Links that follow from others found here are left out.
    """
    own = members.column("set").to_pylist()
    sets = [unpack(words) for words in members.column("words").to_pylist()]
    sizes = np.array([len(s) for s in sets], np.int64)
    hashes = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    owners = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(hashes, kind="stable")
    hashes, owners = hashes[order], owners[order]
    root: dict[int, int] = {}

    def find(node: int) -> int:
        while (up := root.setdefault(node, node)) != node:
            root[node] = node = root[up]
        return node

    links = []
    for key, words in zip(visitors.column("visitor_set").to_pylist(), visitors.column("visitor_words").to_pylist()):
        query = unpack(words)
        start = np.searchsorted(hashes, query)
        counts = np.searchsorted(hashes, query, side="right") - start
        if 100 * np.count_nonzero(counts) < PERCENT * len(query):
            continue  # the union of the group overlaps too little
        before = np.cumsum(counts) - counts
        held = owners[np.repeat(start - before, counts) + np.arange(counts.sum())]
        both = np.bincount(held, minlength=len(sets))
        for other in np.flatnonzero(100 * both >= PERCENT * (sizes + len(query) - both)).tolist():
            a, b = find(key), find(own[other])
            if a != b:
                root[a] = b
                links.append((key, own[other]))
    a, b = zip(*links) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def divisions(size: Column) -> Column:
    """Into how many tasks a group of this size is divided."""
    return F.greatest(F.lit(1), F.floor(size / GROUP_SETS))


def link_families(grouped: DataFrame) -> DataFrame:
    """Links between sets of crowded groups and a few representatives of their group: a, b.

    Sets without a link get new representatives as long as their group is crowded and
    this links a tenth of them or more.
    """
    rest = grouped.select("group", "set", "words")
    links = grouped.select(F.col("set").alias("a"), F.col("set").alias("b")).limit(0)
    turn = 0
    while True:
        sizes = rest.groupBy("group").agg(F.count(F.lit(1)).alias("size"))
        crowded = materialize(sizes.where(divisions(F.col("size")) > 1))
        waiting = crowded.agg(F.sum("size")).first()[0]
        if not waiting:
            return links
        crowd = rest.join(crowded, "group")
        chosen = F.pmod(F.xxhash64("set", F.lit(turn)), F.col("size")) < REPRESENTATIVES
        tasks = F.explode(F.sequence(F.lit(0).cast("long"), divisions(F.col("size")) - 1))
        members = crowd.where(chosen).select("group", tasks.alias("task"), "set", "words")
        visitors = crowd.select(
            F.col("group").alias("visitor_group"),
            F.pmod(F.xxhash64("set"), divisions(F.col("size"))).alias("visitor_task"),
            F.col("set").alias("visitor_set"), F.col("words").alias("visitor_words"),
        )
        found = materialize(
            members.groupBy("group", "task")
            .cogroup(visitors.groupBy("visitor_group", "visitor_task"))
            .applyInArrow(link_group, "a long, b long")
        )
        links = links.unionByName(found)
        if 10 * found.count() < waiting:
            return links
        ends = found.select(F.col("a").alias("set")).union(found.select("b")).distinct()
        rest = rest.join(ends, "set", "left_anti")
        turn += 1


def similar_sets(sets: DataFrame) -> DataFrame:
    """Enough links between similar sets to connect all that are connected: a, b: step 3."""
    held = sets.select("set", F.explode("prefix").alias("shingle"))
    first = held.groupBy("shingle").agg(F.min("set").alias("first"))
    meeting = held.join(first, "shingle").select(F.col("set").alias("a"), F.col("first").alias("b"))
    near = connected_components(meeting.distinct())
    sizes = near.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    # Small components share groups; large ones are cut by the first shared shingle.
    shared = F.pmod(F.xxhash64("component"), F.lit(max(1, sets.count() // GROUP_SETS)))
    cut = F.pmod(F.get("prefix", 0), F.ceil(F.col("size") / GROUP_SETS))
    large = F.col("size") > GROUP_SETS
    grouped = materialize(
        sets.join(near, F.col("set") == F.col("node"))
        .join(sizes, "component")
        .select(
            "set", "words", "prefix",
            F.when(large, F.xxhash64("component", cut)).otherwise(shared).alias("group"),
        )
    )
    links = link_families(grouped)
    # The sets of a family are connected already; they leave their group for one of their own.
    families = connected_components(links).select(F.col("node").alias("set"), F.col("component").alias("family"))
    placed = grouped.select("set", "prefix", "group").join(families, "set", "left").withColumn(
        "group", F.when(F.col("family").isNotNull(), F.xxhash64("group", "family")).otherwise(F.col("group"))
    )
    sizes = placed.groupBy("group").agg(F.count(F.lit(1)).alias("size"))
    placed = materialize(
        placed.join(sizes, "group").select(
            "set", "prefix", "group", "size", F.col("family").isNotNull().alias("connected"),
            F.pmod(F.xxhash64("set"), divisions(F.col("size"))).alias("task"),
        )
    )
    # Of two groups, the sets of the smaller one visit the larger one.
    union = placed.select("group", "size", F.explode("prefix").alias("shingle")).distinct()
    own = placed.select(
        "set", "connected", "task", F.struct("size", "group").alias("own"), F.explode("prefix").alias("shingle")
    )
    other = F.struct("size", "group")
    last = F.when(F.col("own") == other, F.col("task")).otherwise(divisions(F.col("size")) - 1)
    visits = materialize(
        own.join(union, "shingle")
        .where((F.col("own") < other) | ((F.col("own") == other) & ~F.col("connected")))
        .select("set", "group", last.alias("last"))
        .distinct()
        .select("set", "group", F.explode(F.sequence(F.lit(0).cast("long"), "last")).alias("task"))
    )
    shares = visits.groupBy("group", "task").agg(F.ceil(F.count(F.lit(1)) / GROUP_VISITORS).alias("shares"))
    bodies = grouped.select("set", "words")
    members = (
        placed.select("set", "group", "task")
        .join(shares, ["group", "task"])
        .select("set", "group", "task", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)).alias("share"))
        .join(bodies, "set")
    )
    visitors = (
        visits.join(shares, ["group", "task"])
        .withColumn("share", F.pmod(F.xxhash64("set", "task"), F.col("shares")))
        .join(bodies, "set")
        .select(*(F.col(c).alias(f"visitor_{c}") for c in ("group", "task", "share", "set", "words")))
    )
    compared = (
        members.groupBy("group", "task", "share")
        .cogroup(visitors.groupBy("visitor_group", "visitor_task", "visitor_share"))
        .applyInArrow(link_group, "a long, b long")
    )
    return compared.unionByName(links)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    ``component_id`` is the smallest doc_id that can be reached over links, the
    document itself included. Texts without words have no shingles and no links.
    Repeated rows have links to each other; a row without doc_id has a component only
    through its links.
    """
    spark = docs.sparkSession
    buckets = bucket_count(spark)
    keyed = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), row_key().alias("key"), F.col("text").cast("binary").alias("body")
    )
    chosen = materialize(candidates(keyed.select("key", "body"), buckets))
    chosen = broadcast_if_small(chosen, chosen.count())

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sets, kept = [], [], []
            for candidate, body in zip(batch.column("candidate").to_pylist(), batch.column("body")):
                own = shingles(body.as_py())
                sizes.append(len(own))
                sets.append(None if candidate is None else xxhash.xxh3_64_intdigest(own.tobytes()) - 2**63)
                kept.append(None if candidate is None else pack(body.as_py()))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), pa.array(sizes, pa.int64()),
                    pa.array(sets, pa.int64()), pa.array(kept, pa.binary()),
                ],
                ["doc_id", "n_shingles", "set", "words"],
            )

    measured = materialize(
        keyed.join(chosen, F.col("key") == F.col("candidate"), "left")
        .select("doc_id", "body", "candidate")
        .mapInArrow(measure, "doc_id long, n_shingles long, set long, words binary")
    )
    sets = measured.where(F.col("set").isNotNull()).select("set", "words").dropDuplicates(["set"])
    links = similar_sets(materialize(prefixes_in_common(sets, buckets)))
    linked = connected_components(links)
    members = measured.where(F.col("set").isNotNull()).select("doc_id", "n_shingles", "set")
    named = materialize(
        members.join(linked, F.col("set") == F.col("node"), "left").select(
            "doc_id", "n_shingles", F.coalesce("component", "set").alias("class")
        )
    )
    least = named.groupBy("class").agg(F.min("doc_id").alias("component_id"), F.count(F.lit(1)).alias("size"))
    # A class of very many copies is looked up where its rows are; there are at most COMMON of these classes.
    large = F.col("size") * COMMON >= named.count()
    common = F.broadcast(least.where(large))
    rest = named.join(common, "class", "left_anti").join(least.where(~large), "class")
    columns = ("doc_id", "n_shingles", "component_id")
    alone = measured.where(F.col("set").isNull()).select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return named.join(common, "class").select(*columns).unionByName(rest.select(*columns)).unionByName(alone)


def grouped_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return near_duplicates(read_table(spark, base_dir, "documents"))


def one_per_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near duplicates: the first document of every group.

    ``docs`` is read more than once and must keep its order, as a written table does.
    Texts without words are kept.
    """
    numbered = docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number"))
    groups = near_duplicates(numbered.select(F.col("number").alias("doc_id"), "row.text"))
    extra = materialize(groups.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("number")))
    return numbered.join(broadcast_if_small(extra, extra.count()), "number", "left_anti").select("row.*")
