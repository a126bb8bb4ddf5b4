"""Benchmark text inside training documents, found by a search for many strings at once.

Every run of ``WINDOW`` benchmark words is a string to look for. A document is not read
byte by byte: at each place the last bytes of the shortest string are looked up in a shift
table, which tells how far ahead the next possible start lies. Where the table gives no
shift, the bytes select the strings that can start there, and a direct comparison decides.
Many places of a text advance side by side, so the tables are read by vector operations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from corank.llm.words import mix, row_key
from corank.sources.tables import read_table

WINDOW = 10
# Benchmark text per set of tables, which every task holds; more text takes more passes over the documents.
TABLE_BYTES = 16 << 20
# Document text that is searched at a time, and how many places of it advance side by side.
CHUNK_BYTES = 8 << 20
LANES = 8192

# ASCII letters in lower case; every other ASCII character but digits separates words.
_FOLD = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in bytes(range(256)).lower())
_EDGE = b" \0 "
_FIELDS = "n_words long, hit_words array<int>, items array<string>"


def fold(body: bytes | None) -> bytes:
    """The words of a text in lower case, joined by one space."""
    return b" ".join((body or b"").translate(_FOLD).split())


class Text:
    """Texts joined so that every word has a space on both sides and no string crosses two texts."""

    def __init__(self, texts: list[bytes]):
        self.data = b" " + _EDGE.join(texts) + b" "
        self.spaces = np.flatnonzero(np.frombuffer(self.data, np.uint8) == 0x20)
        lengths = np.array([len(t) + len(_EDGE) for t in texts], np.int64)
        self.starts = np.cumsum(lengths) - lengths
        # The first space of each text, as a place in ``spaces``.
        self.first = np.searchsorted(self.spaces, self.starts)
        self.words = np.array([t.count(b" ") + 1 if t else 0 for t in texts], np.int64)
        # The eight bytes from every place on, as one number.
        self.blocks = np.ndarray(len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,))


class Strings:
    """Search tables for strings of similar length: ``data[start:end]`` of a text."""

    def __init__(self, text: Text, starts: np.ndarray, ends: np.ndarray):
        self.starts, self.ends = starts, ends
        self.shortest = int((ends - starts).min())
        width = min(8, (self.shortest + 1) // 2)
        self.mask = np.uint64(2 ** (8 * width) - 1)
        self.suffix = self.shortest - width
        entries = 4 * len(starts) * (self.suffix + 1)
        self.slots = np.uint64(2 ** min(24, max(12, entries.bit_length())) - 1)
        self.shifts = np.full(int(self.slots) + 1, min(self.suffix + 1, 255), np.uint8)
        for place in range(self.suffix + 1):  # later places give smaller shifts and win
            self.shifts[self._slot(text, starts + place)] = min(self.suffix - place, 255)
        keys = self._key(text, starts)
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]

    def _slot(self, text: Text, places: np.ndarray) -> np.ndarray:
        return mix(text.blocks[places] & self.mask) & self.slots

    def _key(self, text: Text, starts: np.ndarray) -> np.ndarray:
        return mix(text.blocks[starts + self.suffix] & self.mask) + (text.blocks[starts] & self.mask)

    def candidates(self, text: Text) -> tuple[np.ndarray, np.ndarray]:
        """Places of ``text`` and the strings whose first and last block lie there."""
        end = len(text.data) - self.shortest + 1
        at = np.arange(0, max(end, 0), max(1, end // LANES))
        stop = np.append(at[1:], max(end, 0))
        found = []
        while len(at):
            shift = self.shifts[self._slot(text, at + self.suffix)]
            found.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            on = at < stop
            at, stop = at[on], stop[on]
        places = np.concatenate(found) if found else at
        keys = self._key(text, places)
        left = np.searchsorted(self.keys, keys)
        many = np.searchsorted(self.keys, keys, side="right") - left
        before = np.cumsum(many) - many
        return np.repeat(places, many), self.order[np.repeat(left - before, many) + np.arange(many.sum())]


class Benchmark:
    """The windows of benchmark items, ready to be searched for."""

    def __init__(self, items: list[tuple[str | None, bytes]], width: int):
        folded = [(name, text) for name, body in items if (text := fold(body))]
        self.names = [name for name, _ in folded]
        self.text = Text([text for _, text in folded])
        sizes = np.minimum(self.text.words, width)
        windows = self.text.words - sizes + 1
        self.items = np.repeat(np.arange(len(folded)), windows)
        self.sizes = sizes[self.items]
        first = self.text.first[self.items] + np.arange(len(self.items)) - np.repeat(np.cumsum(windows) - windows, windows)
        starts, ends = self.text.spaces[first], self.text.spaces[first + self.sizes] + 1
        similar = np.log2(ends - starts).astype(np.int64) // 2
        self.groups = [np.flatnonzero(similar == s) for s in np.unique(similar)]
        self.tables = [Strings(self.text, starts[g], ends[g]) for g in self.groups]

    def search(self, bodies: list[bytes | None]) -> Iterator[tuple[int, list[int], list[str]]]:
        """For each text its number of words, the places of hit words and the items found."""
        text = Text([fold(b) for b in bodies])
        first, windows = [], []
        for group, table in zip(self.groups, self.tables):
            for place, string in zip(*(a.tolist() for a in table.candidates(text))):
                start, end = int(table.starts[string]), int(table.ends[string])
                if text.data[place : place + end - start] == self.text.data[start:end]:
                    first.append(place)
                    windows.append(group[string])
        docs = np.searchsorted(text.starts, first, side="right") - 1
        words = np.searchsorted(text.spaces, first) - text.first[docs]
        order = np.argsort(docs, kind="stable")
        matched = np.array(windows, np.int64)[order]
        ends = np.searchsorted(docs[order], np.arange(len(bodies) + 1))
        for n_words, a, b in zip(text.words.tolist(), ends, ends[1:]):
            if a == b:
                yield n_words, [], []
                continue
            hit, found = words[order[a:b]], matched[a:b]
            edges = np.zeros(n_words + 1, np.int64)
            np.add.at(edges, hit, 1)
            np.add.at(edges, hit + self.sizes[found], -1)
            names = {self.names[i] for i in np.unique(self.items[found]).tolist()} - {None}
            yield n_words, np.flatnonzero(np.cumsum(edges)).tolist(), sorted(names)


def _chunks(bodies: pa.Array) -> Iterator[list[bytes | None]]:
    """The texts in order, in lists of about ``CHUNK_BYTES``."""
    chunk, size = [], 0
    for body in bodies:
        chunk.append(body.as_py())
        size += len(chunk[-1] or b"")
        if size >= CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
    yield chunk


def search_text(docs: DataFrame, benchmark: Benchmark, name: str) -> DataFrame:
    """``docs`` with a struct column ``name`` of what was found in each text."""

    @F.arrow_udf(_FIELDS)
    def search(bodies: pa.Array) -> pa.Array:
        rows = [row for chunk in _chunks(bodies) for row in benchmark.search(chunk)]
        n_words, hits, items = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(n_words, pa.int64()), pa.array(hits, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.string()))],
            ["n_words", "hit_words", "items"],
        )

    return docs.withColumn(name, search(F.col("text").cast("binary")))


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW) -> DataFrame:
    """All columns of ``docs`` with n_words, hit_words and items.

    ``hit_words`` are the places (from 0) of words inside any run of ``width`` words of a
    benchmark text; ``items`` are the ids of the items with such runs, as strings in
    order. ``benchmark`` has item_id and text; an item with fewer words is one run, one
    without words is never found. Items of equal id are one item; the words of items
    without id are hit, but name no item. Null and empty texts have no words. Repeated
    rows are judged alike. Input columns of the three names are replaced.
    """
    made = ("n_words", "hit_words", "items")
    kept = [c for c in docs.columns if c not in made]
    rows = docs.select(F.struct(*kept).alias("row"), "text", row_key().alias("key"))
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("binary").alias("text"))
    items = items.where(F.length("text") > 0).distinct()
    parts = max(1, -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // TABLE_BYTES))
    part = F.pmod(F.xxhash64("text"), F.lit(parts))
    tables = [Benchmark([tuple(r) for r in items.where(part == p).collect()], width) for p in range(parts)]
    found = search_text(rows, tables[0], "found")
    if parts > 1:
        others = [search_text(rows.select("key", "text"), t, "other").where(F.size("other.hit_words") > 0) for t in tables[1:]]
        more = others[0]
        for other in others[1:]:
            more = more.unionByName(other)
        more = more.groupBy("key").agg(
            *(F.array_distinct(F.flatten(F.collect_list(f"other.{c}"))).alias(c) for c in made[1:])
        )
        both = [F.array_sort(F.array_union(f"found.{c}", F.coalesce(c, F.array()))).alias(c) for c in made[1:]]
        found = found.join(more, "key", "left").select("row", F.struct("found.n_words", *both).alias("found"))
    return found.select("row.*", "found.*")


@F.pandas_udf(StringType())
def names_digest(names: pd.Series) -> pd.Series:
    """SHA-256 of the comma-joined names of each list."""
    return pd.Series([hashlib.sha256(",".join(n).encode()).hexdigest() for n in names], dtype=object)


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much benchmark text every document holds, and from how many items."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = find_benchmark_text(docs, read_table(spark, base_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        names_digest("items").alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )
