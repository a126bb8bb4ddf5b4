"""Removal of long word sequences that occur more than once in a corpus.

Hashing every window of ``WINDOW`` words would move as many hashes as there are
words. Instead only anchors are hashed: shorter windows that start at positions
whose remainder by ``PERIOD`` lies in a difference cover. For any two offsets some
shift below the period brings both onto the cover, so two equal windows always share
an equal anchor at the same distance from their starts. Repeated anchors mark the
few windows around them that can repeat; those are hashed whole and compared.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from corank.llm.occurrences import FOUND, OCCURRENCES, bucket_count, by_key, deal, home, repeats
from corank.llm.words import row_key, window_hashes, word_hashes
from corank.sources.tables import read_table

WINDOW = 35
PERIOD = 21
# Every remainder by the period is a difference of two of these.
COVER = (0, 1, 4, 14, 16)
ANCHOR = WINDOW - PERIOD + 1

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def anchor_places(windows: int) -> np.ndarray:
    """The places below ``windows`` that lie on the cover."""
    places = np.arange(0, windows + PERIOD, PERIOD)[:, None] + np.array(COVER)
    return places[places < windows]


def near_anchors(anchors: np.ndarray, n_words: int) -> np.ndarray:
    """The windows of a document that contain one of its repeated anchors."""
    windows = n_words - WINDOW + 1
    marks = np.zeros(n_words + PERIOD + 1, np.int32)
    np.add.at(marks, np.maximum(anchors - PERIOD + 1, 0), 1)
    np.add.at(marks, anchors + 1, -1)
    return np.flatnonzero(np.cumsum(marks)[:windows])


def cut(body: bytes, windows: np.ndarray) -> tuple[bytes, int]:
    """The text without the words of the given windows, and how many words went.

    White space within the parts that stay is kept; a space joins the parts.
    """
    spans = [m.span() for m in _WORD.finditer(body)]
    edges = np.zeros(len(spans) + WINDOW + 1, np.int32)
    np.add.at(edges, windows, 1)
    np.add.at(edges, windows + WINDOW, -1)
    stays = np.concatenate([[False], np.cumsum(edges)[: len(spans)] == 0, [False]])
    turns = np.flatnonzero(stays[1:] != stays[:-1]).reshape(-1, 2)
    parts = [body[spans[a][0] : spans[b - 1][1]] for a, b in turns]
    return b" ".join(parts), len(spans) - int(stays.sum())


def remove_repeats(docs: DataFrame) -> DataFrame:
    """All columns of ``docs``, the text without repeated windows, with n_words and n_removed.

    A window is removed wherever its word sequence also starts at another place, in
    the same document or another one; windows are judged on the input. No copy
    stays. Documents shorter than a window and texts without repeats are unchanged;
    null texts stay null with 0 words. Repeated rows are copies of each other. Input
    columns named n_words or n_removed are replaced.
    """
    buckets = bucket_count(docs.sparkSession)
    kept = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    keyed = docs.select(
        F.struct(*(c for c in kept if c != "text")).alias("row"),
        F.col("text").cast("binary").alias("body"),
        row_key().alias("key"),
    )

    def anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, keys, places = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for key, body in zip(batch.column("key").to_pylist(), batch.column("body")):
                words = (body.as_py() or b"").split()
                if len(words) >= WINDOW:
                    found = window_hashes(word_hashes(words), ANCHOR)
                    at = anchor_places(len(found))
                    hashes.append(found[at])
                    keys.append(np.full(len(at), key))
                    places.append(at)
            yield deal(np.concatenate(hashes), np.concatenate(keys), np.concatenate(places), buckets)

    def extend(texts: pa.Table, found: pa.Table) -> pa.Table:
        hashes, keys, places = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        rows = index(texts)
        for key, at in by_key(found):
            for row in rows[key]:
                words = texts.column("body")[row].as_py().split()
                windows = near_anchors(at, len(words))
                hashes.append(window_hashes(word_hashes(words), WINDOW)[windows])
                keys.append(np.full(len(windows), key))
                places.append(windows)
        dealt = deal(np.concatenate(hashes), np.concatenate(keys), np.concatenate(places), buckets)
        return pa.Table.from_batches([dealt])

    def remove(texts: pa.Table, found: pa.Table) -> pa.Table:
        bodies = texts.column("body").to_pylist()
        removed = [0] * len(bodies)
        rows = index(texts)
        for key, at in by_key(found):
            for row in rows[key]:
                bodies[row], removed[row] = cut(bodies[row], at)
        n_words = [len((b or b"").split()) + r for b, r in zip(bodies, removed)]
        return pa.table(
            {
                "row": texts.column("row"),
                "body": pa.array(bodies, pa.binary()),
                "n_words": pa.array(n_words, pa.int64()),
                "n_removed": pa.array(removed, pa.int64()),
            }
        )

    def index(texts: pa.Table) -> dict[int, list[int]]:
        found: dict[int, list[int]] = {}
        for row, key in enumerate(texts.column("key").to_pylist()):
            found.setdefault(key, []).append(row)
        return found

    homes = keyed.withColumn("home", home(F.col("key"), buckets))
    shared = repeats(keyed.select("key", "body").mapInArrow(anchors, OCCURRENCES), buckets)
    windows = homes.groupBy("home").cogroup(shared.groupBy("home")).applyInArrow(extend, OCCURRENCES)
    again = repeats(windows, buckets)
    row_type = keyed.schema["row"].dataType.simpleString()
    result = homes.groupBy("home").cogroup(again.groupBy("home")).applyInArrow(
        remove, f"row {row_type}, body binary, n_words long, n_removed long"
    )
    return result.select(
        *(F.col("body").cast("string").alias("text") if c == "text" else F.col("row")[c].alias(c) for c in kept),
        "n_words",
        "n_removed",
    )


@F.pandas_udf(StringType())
def words_digest(bodies: pd.Series) -> pd.Series:
    """SHA-256 of the words of each binary text, joined by one space; null counts as empty."""
    return pd.Series([hashlib.sha256(b" ".join((b or b"").split())).hexdigest() for b in bodies], dtype=object)


def deduplicated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words removed from every document as repeated passages, and a digest of what stays."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs).select(
        "doc_id", "n_words", "n_removed", words_digest(F.col("text").cast("binary")).alias("kept_sha256")
    )
