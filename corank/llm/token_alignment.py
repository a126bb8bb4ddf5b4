"""Which tokens of one tokenizer stand for which tokens of another, over a whole corpus.

Both tokenizers cut the same bytes. Where both end a token just before a token that starts
with a space, the text falls into short windows that can be aligned on their own. The same
windows come again and again, so each is aligned once and then found by its token ids.

Within a window, tokens are linked if their bytes overlap, and places where both tokenizers
end a token cut it into groups: the smallest parts that both spell completely.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corank.llm.packing import SPLIT_PATTERN
from corank.llm.words import mix
from corank.session import keep, materialize
from corank.sources.tables import read_table

# Aligned windows that a task remembers before it starts afresh, and text that is aligned at a time.
REMEMBERED_WINDOWS = 300_000
CHUNK_BYTES = 2 << 20
# Linked pairs of ids that are looked up in every task (12 bytes each); more are joined.
MAX_PAIRS = 8_000_000
# An id pair is one number: the first id times this, plus the second id.
_SECOND = 1 << 15
# The fast encoder cannot take longer runs of white space.
_WIDE = re.compile(r"\s{20000}")

_FIELDS = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs binary, times binary"


class Aligner:
    """Aligns texts under the byte-level and the piece vocabulary of a folder."""

    def __init__(self, folder: str):
        import sentencepiece
        import tiktoken

        self.folder, self.wide = folder, None
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self.first = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
        ids = range(self.second.get_piece_size())
        if len(ids) > _SECOND:
            raise ValueError("the second vocabulary has too many ids")
        pieces = [self.second.id_to_piece(i) for i in ids]
        self.first_bytes = sorted(ranks, key=ranks.get)
        self.second_bytes = [
            bytes([int(p[1:-1], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids, pieces)
        ]
        self.first_sizes, self.second_sizes = (np.array([len(t) for t in b]) for b in (self.first_bytes, self.second_bytes))
        self.first_spaced, self.second_spaced = (
            np.array([t.startswith(b" ") for t in b]) for b in (self.first_bytes, self.second_bytes)
        )
        # The ids as text, with what follows them: within a group, at the end of its first and of its second half.
        self.written = [f"{i}{end}".encode() for end in ",|;" for i in range(max(len(self.first_bytes), len(ids)))]
        self.windows: dict[tuple[bytes, bytes], tuple[bytes, bytes]] = {}

    def encode(self, bodies: list[bytes]) -> Iterator[tuple[list[int], list[int]]]:
        """Both id lists of every text after a space; empty if one vocabulary changes its bytes."""
        texts = [body.decode("utf-8", "replace") for body in bodies]
        for body, text, second in zip(bodies, texts, self.second.encode(texts)):
            if _WIDE.search(text):
                if self.wide is None:
                    from tokenizers import Tokenizer

                    self.wide = Tokenizer.from_file(os.path.join(self.folder, "byte_bpe_50k.json"))
                    self.wide.encode_special_tokens = True
                first = self.wide.encode(" " + text, add_special_tokens=False).ids
            else:
                first = self.first.encode_ordinary(" " + text)
            spelled = b" " + body
            same = b"".join(map(self.first_bytes.__getitem__, first)) == spelled == b"".join(map(self.second_bytes.__getitem__, second))
            yield (first, second) if body and same else ([], [])

    def align(self, bodies: list[bytes]) -> Iterator[tuple[int, int, list[tuple[bytes, bytes]]]]:
        """The numbers of ids of every text, and its windows: their groups as text and their linked pairs, packed."""
        firsts, seconds = zip(*self.encode(bodies))
        sizes = np.array([[len(f), len(s)] for f, s in zip(firsts, seconds)])
        a, b = (np.fromiter(chain.from_iterable(ids), np.uint16, n) for ids, n in zip((firsts, seconds), sizes.sum(0)))
        del firsts, seconds
        starts_a, starts_b = (np.cumsum(size) - size for size in (self.first_sizes[a], self.second_sizes[b]))
        # Windows start where both have a token that starts with a space, as every text does.
        cuts_a, cuts_b = np.flatnonzero(self.first_spaced[a]), np.flatnonzero(self.second_spaced[b])
        _, in_a, in_b = np.intersect1d(starts_a[cuts_a], starts_b[cuts_b], assume_unique=True, return_indices=True)
        cuts_a, cuts_b = np.append(cuts_a[in_a], len(a)), np.append(cuts_b[in_b], len(b))
        keys = _tuple_hashes(a, cuts_a) + mix(_tuple_hashes(b, cuts_b))
        _, sample, window = np.unique(keys, return_index=True, return_inverse=True)
        found = self.lookup(a, b, np.stack([cuts_a[sample], cuts_a[sample + 1], cuts_b[sample], cuts_b[sample + 1]]))
        ends = np.searchsorted(cuts_a, np.cumsum(sizes[:, 0])).tolist()
        for (n_a, n_b), start, end in zip(sizes.tolist(), [0, *ends], ends):
            yield n_a, n_b, list(map(found.__getitem__, window[start:end].tolist()))

    def lookup(self, a: np.ndarray, b: np.ndarray, spans: np.ndarray) -> list[tuple[bytes, bytes]]:
        """The alignments of windows, given as spans of both id arrays; only new id tuples are aligned."""
        first, second = a.tobytes(), b.tobytes()
        keys = [(first[i:k], second[j:m]) for i, k, j, m in (2 * spans).T.tolist()]
        found = list(map(self.windows.get, keys))
        new = [n for n, window in enumerate(found) if window is None]
        if new:
            if len(self.windows) > REMEMBERED_WINDOWS:
                self.windows.clear()
            made = self.align_windows(*(np.frombuffer(b"".join([keys[n][side] for n in new]), np.uint16) for side in (0, 1)), spans[:, new])
            for n, window in zip(new, made):
                self.windows[keys[n]] = found[n] = window
        return found

    def align_windows(self, a: np.ndarray, b: np.ndarray, spans: np.ndarray) -> Iterator[tuple[bytes, bytes]]:
        """The groups and linked pairs of windows whose ids lie one after the other in ``a`` and ``b``."""
        ends_a, ends_b = np.cumsum(self.first_sizes[a]), np.cumsum(self.second_sizes[b])
        # Between two ends, of whichever side, lie the bytes that one pair of tokens shares.
        ends = np.union1d(ends_a, ends_b)
        pairs = a[np.searchsorted(ends_a, ends)].astype(np.uint32) * np.uint32(_SECOND) + b[np.searchsorted(ends_b, ends)]
        shared = np.intersect1d(ends_a, ends_b, assume_unique=True)
        group_a, group_b = np.searchsorted(shared, ends_a), np.searchsorted(shared, ends_b)
        last_a, last_b = shared[group_a] == ends_a, shared[group_b] == ends_b
        # The ids as written: each group's first half, then its second half.
        written = np.empty(len(a) + len(b), np.int64)
        step = len(self.written) // 3
        written[np.arange(len(a)) + np.searchsorted(group_b, group_a)] = a + step * last_a
        written[np.arange(len(b)) + np.searchsorted(group_a, group_b, side="right")] = b + 2 * step * last_b
        pieces = list(map(self.written.__getitem__, written.tolist()))
        to_a, to_b = np.cumsum(spans[1] - spans[0]), np.cumsum(spans[3] - spans[2])
        cuts = [0, *(to_a + to_b).tolist()]
        links = [0, *(4 * np.searchsorted(ends, ends_a[to_a - 1], side="right")).tolist()]
        packed = pairs.tobytes()
        for i, k, j, m in zip(cuts, cuts[1:], links, links[1:]):
            yield b"".join(pieces[i:k])[:-1], packed[j:m]


def _tuple_hashes(ids: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ids between each two cuts, by value and place."""
    places = np.arange(len(ids)) - np.repeat(cuts[:-1], np.diff(cuts))
    hashes = mix((places.astype(np.uint64) << np.uint64(16)) + ids + np.uint64(1))
    return np.add.reduceat(hashes, cuts[:-1]) if len(ids) else hashes


def _aligned(bodies: pa.Array, held: list[Aligner], tokenizer_dir: str) -> Iterator[tuple[int, int, list[tuple[bytes, bytes]]]]:
    """What ``Aligner.align`` finds, for about ``CHUNK_BYTES`` of text at a time."""
    if not held:
        held.append(Aligner(tokenizer_dir))
    chunk, size = [], 0
    for body in bodies:
        chunk.append(body.as_py() or b"")
        size += len(chunk[-1])
        if size >= CHUNK_BYTES:
            yield from held[0].align(chunk)
            chunk, size = [], 0
    if chunk:
        yield from held[0].align(chunk)


def token_groups(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """All columns of ``docs`` with ``groups``: the ids of both vocabularies, group by group.

    A group is written ``a1,a2|b1``; ``;`` stands between groups. It is empty for texts
    without tokens: null and empty ones and those whose bytes a vocabulary changes. An
    input column of that name is replaced.
    """
    held: list[Aligner] = []

    @F.arrow_udf("string")
    def align(bodies: pa.Array) -> pa.Array:
        found = [b";".join([groups for groups, _ in windows]) for _, _, windows in _aligned(bodies, held, tokenizer_dir)]
        return pa.array(found, pa.binary()).cast(pa.string())

    return docs.withColumn("groups", align(F.col("text").cast("binary")))


def _linked(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """row, the columns of ``docs`` but text, and the fields of ``_FIELDS``: what is linked in every document.

    ``pairs`` are the distinct linked pairs, those linked once before the others; ``times``
    says how often the others are linked.
    """
    held: list[Aligner] = []

    @F.arrow_udf(_FIELDS)
    def link(bodies: pa.Array) -> pa.Array:
        rows = []
        for n_a, n_b, windows in _aligned(bodies, held, tokenizer_dir):
            if not windows:
                rows.append((0, 0, 0, 0, "", b"", b""))
                continue
            texts, packed = zip(*windows)
            groups, links = b";".join(texts), np.frombuffer(b"".join(packed), np.uint32)
            pairs, times = np.unique(links, return_counts=True)
            pairs = np.concatenate([pairs[times == 1], pairs[times > 1]])
            rows.append((
                n_a, n_b, groups.count(b";") + 1, len(links), hashlib.sha256(groups).hexdigest(),
                pairs.tobytes(), times[times > 1].astype("<u4").tobytes(),
            ))
        names = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"]
        types = [pa.int64()] * 4 + [pa.string()] + [pa.binary()] * 2
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 7, types)], names)

    given = docs.select(F.struct(*(c for c in docs.columns if c != "text")).alias("row"), F.col("text").cast("binary").alias("body"))
    return given.select("row", link("body").alias("linked")).select("row", "linked.*")


def _unpack(pairs: bytes, times: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of a document and how often each is linked."""
    codes, more = np.frombuffer(pairs, "<u4"), np.frombuffer(times, "<u4")
    return codes, np.concatenate([np.ones(len(codes) - len(more), np.int64), more])


def pair_counts(linked: DataFrame) -> DataFrame:
    """pair, documents, best: in how many documents two ids are linked, and whether no id is linked to the first more often."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.frombuffer(b"".join(batch.column("pairs").to_pylist()), "<u4")
            pairs, documents = np.unique(codes, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(documents)], ["pair", "documents"])

    counts = linked.select("pairs").mapInArrow(count, "pair long, documents long")
    counts = counts.groupBy("pair").agg(F.sum("documents").alias("documents"))
    counts = counts.withColumn("first", F.shiftright("pair", _SECOND.bit_length() - 1))
    highest = counts.groupBy("first").agg(F.max("documents").alias("highest"))  # one row for each id of the vocabulary
    return counts.join(F.broadcast(highest), "first").select("pair", "documents", (F.col("documents") == F.col("highest")).alias("best"))


def align_corpus(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """How the tokens of each document align, measured against the whole corpus.

    All columns of ``docs`` but text, with the numbers of tokens in both vocabularies (n_a,
    n_b), of groups and of links; n_best, the links to a partner that no other partner of
    the first id exceeds in the number of documents that hold the link; count_sum, the sum
    of these numbers over the links; and a digest of the groups as ``token_groups`` writes
    them. Texts without tokens have zeros and an empty digest. Repeated rows are documents
    of their own. Input columns of these names are replaced.
    """
    made = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    columns = [c for c in docs.columns if c not in (*made, "text")]
    linked = materialize(_linked(docs.select(*columns, "text"), tokenizer_dir))
    counts = keep(pair_counts(linked))
    try:
        if counts.count() <= MAX_PAIRS:
            table = counts.toArrow().sort_by("pair")
            known, documents = table.column("pair").to_numpy(), table.column("documents").to_numpy()
            tables = docs.sparkSession.sparkContext.broadcast((known, documents, table.column("best").to_numpy()))

            @F.arrow_udf("n_best long, count_sum long")
            def weigh(pairs: pa.Array, times: pa.Array) -> pa.Array:
                known, documents, best = tables.value
                sums = []
                for codes, many in map(_unpack, pairs.to_pylist(), times.to_pylist()):
                    at = np.searchsorted(known, codes)
                    sums.append((int(many[best[at]].sum()), int((many * documents[at]).sum())))
                return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in list(zip(*sums)) or [(), ()]], ["n_best", "count_sum"])

            weighed = linked.withColumn("weight", weigh("pairs", "times"))
        else:
            weighed = _weigh_by_join(linked, materialize(counts))
    finally:
        counts.unpersist()
    sums = {c: F.col(f"weight.{c}") for c in ("n_best", "count_sum")}
    return weighed.select("row.*", *(sums.get(c, F.col(c)).alias(c) for c in made))


def _weigh_by_join(linked: DataFrame, counts: DataFrame) -> DataFrame:
    """``linked`` with the sums over its links, for more pairs than a task should hold."""
    numbered = linked.withColumn("number", F.monotonically_increasing_id())

    def spread(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, pairs, times in zip(*(batch.column(c).to_pylist() for c in ("number", "pairs", "times"))):
                codes, many = _unpack(pairs, times)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(codes), number)), pa.array(codes.astype(np.int64)), pa.array(many)],
                    ["number", "pair", "many"],
                )

    links = numbered.select("number", "pairs", "times").mapInArrow(spread, "number long, pair long, many long")
    sums = links.join(counts, "pair").groupBy("number").agg(
        F.sum(F.when(F.col("best"), F.col("many")).otherwise(0)).alias("n_best"),
        F.sum(F.col("many") * F.col("documents")).alias("count_sum"),
    )
    weight = F.struct(*(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("n_best", "count_sum")))
    return numbered.join(sums, "number", "left").withColumn("weight", weight)


def aligned_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The alignment of every document's tokens in the two vocabularies of ``$TOKENIZER_DIR``."""
    docs = read_table(spark, base_dir, "documents").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return align_corpus(docs, os.environ["TOKENIZER_DIR"])
