"""Find hashes that occur more than once among billions of occurrences.

An occurrence is a hash, the key of the row it comes from and a place in that row.
Occurrences travel in columns: each task sends one row per bucket, holding three
packed arrays, instead of one row per occurrence. Buckets are as many as
``spark.sql.shuffle.partitions``, so that setting bounds what a task holds.

A hash that is frequent within one batch is already known to repeat. One occurrence
of it goes to its hash's bucket, where it makes those of other batches known; the
others are spread over all buckets, so no bucket receives a frequent hash whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corank.llm.words import mix

OCCURRENCES = "bucket int, hashes binary, keys binary, places binary"
FOUND = "home int, keys binary, places binary"
_KNOWN = np.int32(-(2**31))


def bucket_count(spark: SparkSession) -> int:
    """How many buckets occurrences and rows are dealt to."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def home(key: Column, buckets: int) -> Column:
    """The bucket that holds a row, from its 64-bit key."""
    return F.pmod(key, F.lit(buckets)).cast("int")


def _rows(names: list[str], bucket: np.ndarray, buckets: int, columns: list[np.ndarray]) -> pa.RecordBatch:
    """One row per bucket that has values, each column packed into one binary value."""
    order = np.argsort(bucket, kind="stable")
    ends = np.cumsum(np.bincount(bucket, minlength=buckets))
    used = np.flatnonzero(np.diff(ends, prepend=0))
    packed = [pa.array(used.astype(np.int32))]
    for values in columns:
        data = values[order]
        offsets = np.concatenate([[0], ends[used]]) * data.itemsize
        packed.append(
            pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(used), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
            ).cast(pa.binary())
        )
    return pa.RecordBatch.from_arrays(packed, names)


def deal(hashes: np.ndarray, keys: np.ndarray, places: np.ndarray, buckets: int) -> pa.RecordBatch:
    """The occurrences of one batch as rows of ``OCCURRENCES``.

    They stay in the order given, so that equal keys lie together and compress well.
    """
    order = np.argsort(hashes, kind="stable")
    same = hashes[order][1:] == hashes[order][:-1]
    later, repeated = np.zeros((2, len(hashes)), bool)
    later[order[1:][same]] = repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    places = places.astype(np.int32)
    target = hashes.copy()
    target[later] = mix(keys[later].view(np.uint64) + places[later].astype(np.uint64))
    places = np.where(repeated, places | _KNOWN, places)
    bucket = (mix(target) % np.uint64(buckets)).astype(np.int64)
    return _rows(["bucket", "hashes", "keys", "places"], bucket, buckets, [hashes, keys, places])


def unpack(table: pa.Table, column: str, dtype: type) -> np.ndarray:
    """The values of a packed column over all rows."""
    return np.frombuffer(b"".join(table.column(column).to_pylist()), dtype)


def repeats(occurrences: DataFrame, buckets: int) -> DataFrame:
    """Keys and places of all occurrences whose hash occurs again, packed by the home of the key."""

    def find(table: pa.Table) -> pa.Table:
        hashes = unpack(table, "hashes", np.uint64)
        keys, places = unpack(table, "keys", np.int64), unpack(table, "places", np.int32)
        order = np.argsort(hashes)
        same = hashes[order][1:] == hashes[order][:-1]
        found = places < 0
        found[order[1:][same]] = True
        found[order[:-1][same]] = True
        keys, places = keys[found], places[found] & ~_KNOWN
        rows = _rows(["home", "keys", "places"], keys % buckets, buckets, [keys, places])
        return pa.Table.from_batches([rows])

    return occurrences.groupBy("bucket").applyInArrow(find, FOUND)


def by_key(table: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """Each key of rows of ``FOUND`` with its places."""
    keys, places = unpack(table, "keys", np.int64), unpack(table, "places", np.int32)
    order = np.argsort(keys, kind="stable")
    keys, places = keys[order], places[order]
    starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
    return zip(keys[starts].tolist(), np.split(places, starts[1:]))
