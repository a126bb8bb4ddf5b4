"""Best-fit packing of tokenised documents into sequences of a fixed length.

Documents are tokenised once, in the tasks that read them. Only documents longer
than a sequence are cut: into full pieces, the first piece taking the remainder.
Full pieces are sequences of their own. The others are dealt at random into groups
of bounded size; each group is packed best-fit by decreasing length and then
improved by local search, which shifts tokens from underfull sequences to fuller
ones until sequences become empty.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corank.llm.words import as_bytes
from corank.session import materialize
from corank.sources.tables import read_table

SEQUENCE_LENGTH = 1024
END_ID = 2
# Pieces packed together in one task; a group wastes at most about one sequence.
GROUP_PIECES = 10_000
# How many of the least filled sequences the search tries to empty before it gives up.
DONORS = 10
# Distinct words whose ids a task remembers before it starts afresh.
REMEMBERED_WORDS = 400_000

SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
SPECIAL_TOKEN = "<|endoftext|>"
_SPACES = regex.compile(r"\s\s")


class ByteEncoder(dict):
    """Token ids of texts as little-endian unsigned 32-bit integers.

    The byte-level vocabulary never joins text across a single space, so a text
    is the concatenation of its words, each with the space before it, and the ids
    of a word are looked up once. Texts with adjacent white space or the special
    token are encoded as a whole.
    """

    def __init__(self, folder: str):
        import tiktoken

        super().__init__()
        self.folder = folder
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self.whole = tiktoken.Encoding(
            "byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary
        self.special = None

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        ids = self[word] = np.array(self.whole(word), "<u4").tobytes()
        return ids

    def encode(self, text: str) -> bytes:
        if SPECIAL_TOKEN in text:
            if self.special is None:
                from tokenizers import Tokenizer

                self.special = Tokenizer.from_file(os.path.join(self.folder, "byte_bpe_50k.json"))
            return np.array(self.special.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if _SPACES.search(text):
            return np.array(self.whole(text), "<u4").tobytes()
        first, *rest = text.split(" ")
        return self[first] + b"".join([self[" " + word] for word in rest])


def pieces(docs: DataFrame, tokenizer_dir: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Token pieces of at most ``length`` ids: doc_id, piece, start, length, ids_crc32, ids.

    A document is its ids and then ``END_ID``; a null or empty text is the end
    alone. Repeated rows are documents of their own.
    """
    size = 4 * length

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteEncoder(tokenizer_dir)
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            rows, numbers, starts, lengths, sums, parts = [], [], [], [], [], []
            for row, body in enumerate(batch.column("body")):
                text = body.as_py()
                ids = (encoder.encode(text.decode("utf-8", "replace")) if text else b"") + end
                cuts = [0, *range(len(ids) % size or size, len(ids) + 1, size)]
                for number, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    rows.append(row)
                    numbers.append(number)
                    starts.append(a // 4)
                    lengths.append((b - a) // 4)
                    sums.append(zlib.crc32(ids[a:b]))
                    parts.append(ids[a:b])
            ids = pa.array(np.frombuffer(b"".join(parts), "<i4"))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(rows, pa.int64())),
                    pa.array(numbers, pa.int32()),
                    pa.array(starts, pa.int64()),
                    pa.array(lengths, pa.int64()),
                    pa.array(sums, pa.int64()),
                    pa.ListArray.from_arrays(np.cumsum([0, *lengths], dtype=np.int32), ids),
                ],
                ["doc_id", "piece", "start", "length", "ids_crc32", "ids"],
            )

    return as_bytes(docs, F.col("doc_id").cast("long").alias("doc_id")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>"
    )


def pack(table: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Place every row of ``table`` by its ``length``: adds ``sequence_id`` and ``offset``.

    ``length`` must lie between 1 and ``capacity``. The table is read several
    times, so it should be a materialised one. Equal lengths are interchangeable;
    an empty table stays empty. Input columns of the added names are replaced.
    """
    full = (
        table.where(F.col("length") == capacity)
        .withColumn("sequence_id", -F.monotonically_increasing_id() - 1)
        .withColumn("offset", F.lit(0).cast("long"))
    )
    short = table.where(F.col("length") < capacity)
    groups = max(1, -(-short.count() // GROUP_PIECES))
    short = short.drop("sequence_id", "offset")
    schema = short.withColumns(
        {"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}
    ).schema

    def place(key: tuple, rows: pa.Table) -> pa.Table:
        # Rows can hold their tokens, so they stay in Arrow's buffers and never become objects.
        lengths = rows.column("length").to_numpy()
        bins = pack_lengths(lengths, capacity)
        order = np.argsort(bins, kind="stable")
        bins, lengths = bins[order], lengths[order]
        before = np.cumsum(lengths) - lengths
        offsets = before - before[np.searchsorted(bins, bins)]
        placed = rows.take(pa.array(order))
        return placed.append_column("sequence_id", pa.array((key[0].as_py() << 32) + bins)).append_column(
            "offset", pa.array(offsets, pa.int64())
        )

    group = F.pmod(F.xxhash64("doc_id", "piece", "start"), F.lit(groups))
    return short.groupBy(group).applyInArrow(place, schema).unionByName(full)


def pack_lengths(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of every length, using as few bins of ``capacity`` as the search finds."""
    sizes = lengths.tolist()
    bins: list[list[int]] = []
    free: list[int] = []
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    levels = 0  # bit f is set while some bin has f free places
    for item in np.argsort(-lengths, kind="stable").tolist():
        size = sizes[item]
        fitting = levels >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            target = open_bins[room].pop()
            if not open_bins[room]:
                levels &= ~(1 << room)
        else:
            room, target = capacity, len(bins)
            bins.append([])
            free.append(capacity)
        bins[target].append(item)
        free[target] = left = room - size
        if left:
            open_bins[left].append(target)
            levels |= 1 << left
    search(bins, free, sizes, capacity)
    found = np.empty(len(sizes), np.int64)
    for number, items in enumerate(b for b in bins if b):
        found[items] = number
    return found


def search(bins: list[list[int]], free: list[int], sizes: list[int], capacity: int) -> None:
    """Exchange and move pieces between underfull bins until no more bins become empty.

    Every step moves tokens to a fuller bin, so the sum of squared fills grows and the
    search ends. First bins are filled to the brim, which gathers the free places in few
    bins; then the least filled ones are emptied into the rest. It stops at the smallest
    possible number of bins, or when none of the ``DONORS`` least filled can be emptied.
    """
    used = sum(map(bool, bins))
    fewest = -(-sum(sizes) // capacity)
    while used > fewest:
        fill_up(bins, free, sizes)
        open_bins = sorted((b for b in range(len(bins)) if bins[b] and free[b]), key=free.__getitem__)
        for donor in open_bins[: -DONORS - 1 : -1]:
            while bins[donor] and any([improve(donor, b, bins, free, sizes) for b in open_bins if b != donor]):
                pass
            if not bins[donor]:
                break
        else:
            return
        used -= 1


def fill_up(bins: list[list[int]], free: list[int], sizes: list[int]) -> None:
    """Exchange one or two pieces of a bin for a larger one that fills it exactly.

    The larger piece comes from a bin with at least as many free places.
    """
    open_bins = sorted((b for b in range(len(bins)) if bins[b] and free[b]), key=free.__getitem__)
    owner = {item: b for b in open_bins for item in bins[b]}
    by_size: dict[int, set[int]] = {}
    for item in owner:
        by_size.setdefault(sizes[item], set()).add(item)
    for target in open_bins:
        own, room = bins[target], free[target]
        groups = [(a,) for a in own] + [(a, b) for i, a in enumerate(own) for b in own[i + 1 :]]
        for group in groups:
            fitting = by_size.get(room + sum(sizes[i] for i in group), ())
            item = next((i for i in fitting if owner[i] != target and free[owner[i]] >= room), None)
            if item is not None:
                giver = owner[item]
                bins[target] = [i for i in own if i not in group] + [item]
                bins[giver] = [i for i in bins[giver] if i != item] + list(group)
                owner |= dict.fromkeys(group, giver)
                free[giver] += room
                free[target] = 0
                for i in bins[target]:  # a full bin takes no more part
                    by_size[sizes[i]].discard(i)
                break


def improve(donor: int, other: int, bins: list[list[int]], free: list[int], sizes: list[int]) -> bool:
    """Take the step that fills ``other`` most from ``donor``; False if there is none."""
    room = free[other]
    given = bins[donor]
    if not room or not given or free[donor] < room:
        return False
    single = [(sizes[a], (a,)) for a in given]
    pairs = [
        (sizes[a] + sizes[b], (a, b)) for i, a in enumerate(given) for b in given[i + 1 :]
    ]
    best = max(((s, g, None) for s, g in single if s <= room), default=(0, (), None))
    for back in bins[other]:
        for total, group in (*single, *pairs):
            gain = total - sizes[back]
            if best[0] < gain <= room:
                best = (gain, group, back)
    gain, group, back = best
    if not gain:
        return False
    bins[donor] = [a for a in given if a not in group]
    bins[other].extend(group)
    if back is not None:
        bins[other].remove(back)
        bins[donor].append(back)
    free[other] -= gain
    free[donor] += gain
    return True


def packed_documents(
    spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Every token piece of the documents table with its place in a training sequence, without its ids."""
    table = pieces(read_table(spark, base_dir, "documents"), tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return pack(materialize(table.drop("ids")))
