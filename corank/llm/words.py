"""Words of documents as raw UTF-8 bytes.

A word is a run of characters other than space and the control characters from
tab to carriage return. ``bytes.split()`` cuts at exactly these characters and
``bytes.lower()`` changes exactly ``A-Z``, so tasks receive texts as binary
columns and never decode them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

# A word of more bytes is hashed on its own; shorter ones are hashed together, eight bytes at a time.
_LONG = 128
_FIRST_BYTES = np.array([2 ** (8 * n) - 1 for n in range(8)] + [2**64 - 1], np.uint64)
# Odd multipliers that make a hash of several words depend on their order.
_MIX = np.uint64(0x9E3779B97F4A7C15)
_FINISH = np.uint64(0xD6E8FEB86659FD93)


def row_key() -> Column:
    """A 64-bit key of a document row; only rows equal in doc_id and text share it."""
    return F.xxhash64("doc_id", "text")


def set_aside(docs: DataFrame, *used: str) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with all columns but the ``used`` ones renamed, and their own names by the new ones.

    An operator can then add columns of any name without touching one of the input's.
    """
    own = {f"given {i}": c for i, c in enumerate(docs.columns) if c not in used}
    return docs.withColumnsRenamed({c: name for name, c in own.items()}), own


def as_bytes(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """The given columns and the text of each document as binary ``body``."""
    return docs.select(*columns, F.col("text").cast("binary").alias("body"))


@F.pandas_udf(LongType())
def count_words(body: pd.Series) -> pd.Series:
    """Number of words of each binary text; 0 for null."""
    return pd.Series([len(b.split()) if b else 0 for b in body], dtype="int64")


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of every word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def span_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every ``data[start:end]``, without making objects of them."""
    blocks = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    hashes = (ends - starts).astype(np.uint64)
    for row in np.flatnonzero(ends - starts > _LONG).tolist():
        hashes[row] = xxhash.xxh3_64_intdigest(data[starts[row] : ends[row]])
    rows = np.flatnonzero(ends - starts <= _LONG)
    at, left = starts[rows], (ends - starts)[rows]
    while len(rows):
        hashes[rows] = mix(hashes[rows] * _MIX + (blocks[at] & _FIRST_BYTES[np.minimum(left, 8)]))
        more = left > 8
        rows, at, left = rows[more], at[more] + 8, left[more] - 8
    return hashes


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every run of ``width`` consecutive words; empty for fewer words.

    Runs of a power of two are combined from two halves, so a window of any
    width takes a few vector operations.
    """
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    run, length, start = hashes, 1, 0
    while True:
        if width & length:
            total = mix(total * _MIX + run[start : start + n])
            start += length
        length *= 2
        if length > width:
            return total
        half = length // 2
        run = mix(run[:-half] * _MIX + run[half:])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; different values stay different."""
    values = (values ^ (values >> np.uint64(32))) * _FINISH
    return values ^ (values >> np.uint64(29))
