"""Phrases whose words occur together far more often than apart, per language.

Most runs of words in a corpus are rare, and holding a counter for each takes more memory
than the text. The first pass therefore only summarises: runs are hashed into partitions,
and each partition merges the counts of all tasks into a summary of bounded size that
cannot lose a frequent run (Misra and Gries). The survivors set bits in a filter of
bounded size. The second pass counts the runs that pass the filter exactly; those that
turn out to be rare are left out.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corank.llm.words import mix, span_hashes, window_hashes
from corank.session import materialize
from corank.sources.tables import read_table

LEAST = 10
LONGEST = 3
PER_LANGUAGE = 2000
# A phrase goes if a longer one that holds it has at least this share of its occurrences.
INSIDE_PERCENT = 50
NO_LANGUAGE = "und"

# A summary has so many times the counters that it needs to lose no frequent run, so that few others stay.
SLACK = 4
# Runs that a summary has to take in, on average, and runs that a task hashes before it hands them on.
PARTITION_RUNS = 1 << 23
TASK_RUNS = 4_000_000
# Text whose words are found together.
CHUNK_BYTES = 4 << 20
# The filter has at most 2 ** FILTER_BITS bits (64 MB), whatever the corpus.
FILTER_BITS = 29
# Counts of at least 1 / COMMON of all words are looked up in every task; there are at most LONGEST times as many.
COMMON = 100_000

# A byte that no text contains marks where a piece of text ends.
_EDGE = b"\xff"
_FOLD = bytes(0xFF if c in b".,;:!?\n\x0b\x0c\r" else 0x20 if c == 9 else c for c in bytes(range(256)).lower())


def texts(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
    """Lower-case texts of a language, with ``_EDGE`` between pieces, about ``CHUNK_BYTES`` at a time."""
    held: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}
    for lang, body in zip(batch.column("lang").to_pylist(), batch.column("body")):
        if text := body.as_py():
            held.setdefault(lang, []).append(text.translate(_FOLD))
            sizes[lang] = sizes.get(lang, 0) + len(text)
            if sizes[lang] >= CHUNK_BYTES:
                yield lang, _EDGE.join(held.pop(lang))
                del sizes[lang]
    for lang, parts in held.items():
        yield lang, _EDGE.join(parts)


class Runs:
    """The runs of words within the pieces of a text, by the places of their first words."""

    def __init__(self, lang: str, data: bytes):
        self.data = data
        values = np.frombuffer(_EDGE + data + _EDGE, np.uint8)
        inside = (values != 0x20) & (values != 0xFF)
        turns = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = turns[::2], turns[1::2]
        self.piece = np.cumsum(values == 0xFF, dtype=np.int32)[self.starts]
        language = np.uint64(xxhash.xxh3_64_intdigest(lang.encode()))
        self.words = mix(span_hashes(data, self.starts, self.ends) + language)

    def hashes(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and hashes of all runs of ``length`` words."""
        last = len(self.piece) - length + 1
        places = np.flatnonzero(self.piece[:last] == self.piece[length - 1 :]) if last > 0 else np.empty(0, np.int64)
        return places, window_hashes(self.words, length)[places]

    def phrases(self, places: np.ndarray, length: int) -> list[bytes]:
        """The runs at the given places, joined by one space."""
        spans = zip(self.starts[places].tolist(), self.ends[places + length - 1].tolist())
        return [b" ".join(self.data[a:b].split()) for a, b in spans]


def _counted(hashes: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes in order and the total count of each; without counts, ``hashes`` is sorted in place."""
    if counts is None:
        hashes.sort()
        starts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])[: len(hashes)])
        return hashes[starts], np.diff(starts, append=len(hashes))
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    starts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])[: len(hashes)])
    return hashes[starts], np.add.reduceat(counts[order], starts) if len(starts) else counts


class Summary:
    """Counts of the most frequent hashes; each is at most ``lost`` too low."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.hashes, self.counts, self.lost = np.empty(0, np.uint32), np.empty(0, np.int64), 0

    def merge(self, hashes: np.ndarray, counts: np.ndarray) -> None:
        """Add counts; if too many hashes remain, all lose as much as the first one beyond the capacity has."""
        self.hashes, self.counts = _counted(np.concatenate([self.hashes, hashes]), np.concatenate([self.counts, counts]))
        if len(self.counts) > self.capacity:
            place = len(self.counts) - self.capacity - 1
            excess = int(np.partition(self.counts, place)[place])
            kept = self.counts > excess
            self.hashes, self.counts = self.hashes[kept], self.counts[kept] - excess
            self.lost += excess

    def frequent(self, least: int) -> np.ndarray:
        """Every hash that can have occurred ``least`` times."""
        return self.hashes[self.counts + self.lost >= least]


def frequent_filter(docs: DataFrame, least: int, longest: int) -> tuple[np.ndarray, int]:
    """A bit for every value of the first bits of a hash, set for all frequent runs; and how many bits those are.

    ``docs`` has lang and body. The number of partitions follows the size of the texts.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.length("body"))).first()[0] or 0
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size * longest // 6 // PARTITION_RUNS, 1)
    top = (partitions - 1).bit_length()
    bits = min(FILTER_BITS, max(size.bit_length() - 3, top + 3, 16))

    def summarise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            # The first bits name the partition, the next 32 the run in it; what is joined here is parted in the second pass.
            keys = np.concatenate([*held, np.empty(0, np.uint64)])
            held.clear()
            keys >>= np.uint64(32 - top)
            keys, counts = _counted(keys)
            ends = np.searchsorted(keys, np.arange(1, (1 << top) + 1, dtype=np.uint64) << np.uint64(32)).tolist()
            rows = []
            for home, (a, b) in enumerate(zip([0, *ends], ends)):
                if b > a:
                    own, times = keys[a:b].astype(np.uint32), counts[a:b].astype(np.uint32)
                    again = times > 1
                    rows.append((home, own[~again].tobytes() + own[again].tobytes(), times[again].tobytes()))
            types = {"partition": pa.int32(), "hashes": pa.binary(), "counts": pa.binary()}
            columns = zip(*rows) if rows else [()] * 3
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values())], list(types))

        for batch in batches:
            for lang, data in texts(batch):
                found = Runs(lang, data)
                held += [found.hashes(length)[1] for length in range(1, longest + 1)]
                if sum(map(len, held)) >= TASK_RUNS:
                    yield flush()
        yield flush()

    def merge(table: pa.Table) -> pa.Table:
        hashes = [np.frombuffer(h, np.uint32) for h in table.column("hashes").to_pylist()]
        repeated = [np.frombuffer(c, np.uint32).astype(np.int64) for c in table.column("counts").to_pylist()]
        counts = [np.concatenate([np.ones(len(h) - len(c), np.int64), c]) for h, c in zip(hashes, repeated)]
        summary = Summary(SLACK * int(sum(c.sum() for c in counts)) // least + 1)
        while hashes:  # few merges, each with about as many hashes as the summary holds
            part, size = [], 0
            while hashes and size <= summary.capacity:
                part.append((hashes.pop(), counts.pop()))
                size += len(part[-1][0])
            summary.merge(*(np.concatenate(c) for c in zip(*part)))
        marks = np.zeros(1 << (bits - top), bool)
        marks[summary.frequent(least) >> np.uint32(32 - (bits - top))] = True
        packed = np.packbits(marks, bitorder="little").tobytes()
        return pa.table({"partition": table.column("partition")[:1], "marks": pa.array([packed], pa.binary())})

    parts = (
        docs.mapInArrow(summarise, "partition int, hashes binary, counts binary")
        .groupBy("partition")
        .applyInArrow(merge, "partition int, marks binary")
    )
    found = np.zeros((1 << top, 1 << (bits - top - 3)), np.uint8)
    for row in parts.collect():
        found[row.partition] = np.frombuffer(row.marks, np.uint8)
    return found.ravel(), bits


def frequent_runs(docs: DataFrame, least: int = LEAST, longest: int = LONGEST) -> DataFrame:
    """lang, phrase, words, count: every run of up to ``longest`` words that occurs ``least`` times or more.

    Runs do not cross punctuation or line ends; words are in lower case and joined by one
    space. An empty phrase counts all words of the language. Rows without lang count as
    ``NO_LANGUAGE``; null and empty texts have no words; repeated rows count again.
    """
    given = docs.select(
        F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), F.col("text").cast("binary").alias("body")
    )
    marks, bits = frequent_filter(given, least, longest)
    filters = docs.sparkSession.sparkContext.broadcast(marks)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = filters.value
        for batch in batches:
            for lang, data in texts(batch):
                found = Runs(lang, data)
                for length in range(1, longest + 1):
                    places, hashes = found.hashes(length)
                    slots = hashes >> np.uint64(64 - bits)
                    passed = marks[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1 > 0
                    _, first, counts = np.unique(hashes[passed], return_index=True, return_counts=True)
                    phrases = found.phrases(places[passed][first], length)
                    if length == 1:
                        phrases, counts = [*phrases, b""], np.append(counts, len(places))
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([lang], pa.string()).take(pa.array(np.zeros(len(phrases), np.int32))),
                            pa.array(phrases, pa.binary()),
                            pa.array(np.full(len(phrases), length, np.int32)),
                            pa.array(counts, pa.int64()),
                        ],
                        ["lang", "phrase", "words", "count"],
                    )

    counted = given.mapInArrow(count, "lang string, phrase binary, words int, count long")
    totals = counted.groupBy("lang", F.col("phrase").cast("string").alias("phrase"), "words").agg(F.sum("count").alias("count"))
    return totals.where((F.col("count") >= least) | (F.col("phrase") == ""))


def _part_counts(parts: DataFrame, counts: DataFrame, total: int) -> DataFrame:
    """``parts`` with the ``count`` of their ``part``; common ones are looked up without moving rows."""
    known = counts.select("lang", F.col("phrase").alias("part"), "count")
    common = F.broadcast(known.where(F.col("count") * COMMON >= total))
    rest = parts.join(common, ["lang", "part"], "left_anti").join(known.where(F.col("count") * COMMON < total), ["lang", "part"])
    return parts.join(common, ["lang", "part"]).unionByName(rest)


def _score(both: Column, left: Column, right: Column) -> Column:
    """floor(1000000 both both / (left right)) in exact arithmetic, for counts of up to 15 digits."""
    both, left, right = (c.cast("decimal(38, 0)") for c in (both, left, right))
    return F.call_function("div", F.lit(1_000_000) * both * both, left * right)


def collocations(
    docs: DataFrame, least: int = LEAST, longest: int = LONGEST, top: int = PER_LANGUAGE
) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    A phrase has 2 to ``longest`` words and occurs ``a`` times, at least ``least``. It is cut
    where its parts, with ``l`` and ``r`` occurrences, explain it best: where the score, a
    million times a * a / (l * r), is lowest, at the first such place. Phrases that mostly
    occur inside a longer one are left out. ``n`` counts all words of the language. Equal
    scores are ordered by ``a``, then by phrase.
    """
    counts = materialize(frequent_runs(docs, least, longest))
    languages = counts.where(F.col("phrase") == "").select("lang", F.col("count").alias("n"))
    total = languages.agg(F.sum("n")).first()[0] or 0
    phrases = counts.where(F.col("words") > 1).select("lang", "phrase", "words", F.col("count").alias("a"))

    # The part before the k-th cut has number k, the part after it -k.
    cut = F.explode(F.expr("flatten(transform(sequence(1, words - 1), k -> array(k, -k)))"))
    parts = phrases.select("*", cut.alias("cut")).withColumn(
        "part", F.expr("substring_index(phrase, ' ', if(cut > 0, cut, -cut - words))")
    )
    held = _part_counts(parts, counts, total).groupBy("lang", "phrase", "words", "a").agg(
        F.map_from_entries(F.collect_list(F.struct("cut", "count"))).alias("held")
    )

    def judged(cut: Column) -> Column:
        left, right = F.col("held")[cut], F.col("held")[-cut]
        return F.struct(_score(F.col("a"), left, right).alias("score"), cut.alias("cut"), left.alias("l"), right.alias("r"))

    cuts = F.transform(F.sequence(F.lit(1), F.col("words") - 1), judged)
    best = held.select("lang", "phrase", "a", F.array_min(cuts).alias("best"))

    inner = F.explode(
        F.expr(
            "flatten(transform(sequence(2, words - 1), n -> transform(sequence(1, words - n + 1), "
            "s -> array_join(slice(split(phrase, ' '), s, n), ' '))))"
        )
    )
    longer = phrases.where(F.col("words") > 2).select("lang", inner.alias("phrase"), "a")
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    alone = best.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < INSIDE_PERCENT * F.col("a"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    ranked = alone.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(languages) if languages.count() <= COMMON else languages, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score"
    )


def document_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The strongest collocations of each language of the documents."""
    return collocations(read_table(spark, base_dir, "documents").select("lang", "text"))
