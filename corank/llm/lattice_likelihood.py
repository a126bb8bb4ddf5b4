"""Document likelihood under a subword model that sums over all segmentations.

A word can be cut into vocabulary pieces in many ways; its spelling probability is the
sum over all of them, found by a forward recursion over the word's lattice in log
space. Pieces never cross white space, so every distinct word is segmented once, however
often it occurs.

A word as a whole is one of its own segmentations. The share of words that are new,
estimated by absolute discounting from the words seen once and twice, is what the
pieces get; the rest goes to whole words by their frequency.

Whole words are weighed within parts of the corpus, such as its languages. Which part a
document belongs to is not assumed: its probability is the sum over the parts. Words that
a document has used already are likelier to come again (a Polya urn), which depends only
on how often each word occurs, not on their order.
"""

from __future__ import annotations

import base64
import math
import os
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corank.llm.labels import fold
from corank.llm.words import as_bytes, word_hashes
from corank.session import materialize
from corank.sources.tables import read_table

FOLDS = 10
VOCABULARY = "byte_bpe_50k.tiktoken"
# Words with at least 1 / FREQUENT_WORDS of all tokens are looked up in every task; there
# cannot be more of them than this. All others are joined.
FREQUENT_WORDS = 200_000
# Distinct words a task counts before it hands them on.
COUNTED_WORDS = 1_000_000
# Parts of the corpus whose words are weighed on their own; what is left is one more part.
MOST_PARTS = 8
# So many words must a document have before its own wording weighs as much as the corpus.
URN = 1600.0
# The token after the last word of a document; no word is empty.
END = b""


class Model(NamedTuple):
    """Counts of the training documents; arrays have one value per part of the corpus."""

    distinct: int
    once: int
    twice: int
    part_tokens: np.ndarray
    part_distinct: np.ndarray
    part_documents: np.ndarray
    pieces: dict[bytes, float]

    @property
    def tokens(self) -> int:
        """All training tokens."""
        return int(self.part_tokens.sum())

    def base(self, counts: np.ndarray) -> np.ndarray:
        """log10 probability in a word unigram model with 0.1 added to every count."""
        return np.log10((counts.sum(1) + 0.1) / (self.tokens + 0.1 * (self.distinct + 1)))

    def score(self, words: list[bytes], counts: np.ndarray) -> np.ndarray:
        """Natural log probability of each word or end as a token, by part of the corpus."""
        discount = min(max(self.once / max(self.once + 2 * self.twice, 1), 0.1), 0.9)
        with np.errstate(divide="ignore"):
            whole = np.log(np.maximum(counts - discount, 0) / np.maximum(self.part_tokens, 1))
        new = discount * self.part_distinct / self.part_tokens if self.tokens else np.ones(1)
        return np.logaddexp(whole, np.log(new) + spelling(words, self.pieces)[:, None])


def rising(start: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Log of start (start + 1) ... (start + times - 1), for rows of starts with a number of times each."""
    total = np.log(start)
    for more in range(1, min(times.max(initial=1), 32)):
        rows = times > more
        total[rows] += np.log(start[rows] + more)
    for row in np.flatnonzero(times > 32):
        total[row] = [math.lgamma(x + times[row]) - math.lgamma(x) for x in start[row]]
    return total


def word_counts(docs: DataFrame, parts: int) -> DataFrame:
    """word, counts: every distinct lower-case word and end, counted in each part.

    Only documents with a ``part`` are counted; words of the others get zeros.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int | None, Counter[bytes]] = defaultdict(Counter)

        def flush() -> Iterator[pa.RecordBatch]:
            for part, words in found.items():
                counts = [0] * len(words) if part is None else list(words.values())
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(words, pa.binary()),
                        pa.array([part] * len(words), pa.int32()),
                        pa.array(counts, pa.int64()),
                    ],
                    ["word", "part", "count"],
                )
            found.clear()

        for batch in batches:
            for part, body in zip(batch.column("part").to_pylist(), batch.column("body")):
                found[part].update([*(body.as_py() or b"").lower().split(), END])
                if sum(map(len, found.values())) > COUNTED_WORDS:
                    yield from flush()
        yield from flush()

    counted = as_bytes(docs, "part").mapInArrow(count, "word binary, part int, count long")
    sums = [F.sum(F.when(F.col("part") == k, F.col("count"))) for k in range(parts)]
    counts = F.array(*(F.coalesce(n, F.lit(0)) for n in sums))
    return counted.groupBy("word").agg(counts.alias("counts"))


def piece_scores(words: DataFrame, tokenizer_dir: str) -> dict[bytes, float]:
    """The natural log probability of every piece of the vocabulary, and of a word's end.

    A piece counts as often as the vocabulary's own segmentation of the distinct
    training words uses it; by its rank in the vocabulary it gets a share of one
    further count per piece, so none is impossible.
    """
    path = os.path.join(tokenizer_dir, VOCABULARY)

    def load() -> list[bytes]:
        with open(path, "rb") as lines:
            return [base64.b64decode(line.split()[0]) for line in lines]

    def segment(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        ranks = {piece: rank for rank, piece in enumerate(load())}
        encode = tiktoken.Encoding(
            "pieces", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary
        used = np.zeros(len(ranks) + 1, np.int64)
        for batch in batches:
            texts = [(b" " + w).decode("utf-8", "replace") for w in batch.column("word").to_pylist()]
            ids = [i for text in texts for i in encode(text)]
            used += np.bincount(ids, minlength=len(used))
            used[-1] += len(texts)
        rows = np.flatnonzero(used)
        yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(used[rows])], ["piece", "uses"])

    pieces = load()
    rows = (
        words.where(F.exists("counts", lambda n: n > 0) & (F.col("word") != END))
        .select("word")
        .mapInArrow(segment, "piece long, uses long")
        .groupBy("piece")
        .agg(F.sum("uses").alias("uses"))
        .collect()
    )
    uses = np.zeros(len(pieces) + 1)
    for row in rows:
        uses[row.piece] = row.uses
    prior = 1 / np.arange(10, len(uses) + 10)
    uses += prior / prior.sum() * len(uses)
    scores = np.log(uses / uses.sum()).tolist()
    return dict(zip(pieces, scores)) | {END: scores[-1]}


def spelling(words: list[bytes], scores: dict[bytes, float]) -> np.ndarray:
    """The natural log probability of each word, summed over all its segmentations.

    Words of one length go through the forward recursion together.
    """
    result = np.empty(len(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    get, never = scores.get, -math.inf
    sizes = sorted({len(piece) for piece in scores if piece != END})
    for length in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == length)
        same = [b" " + words[r] for r in rows]
        forward = np.full((length + 2, len(rows)), never)
        forward[0] = 0.0
        for end in range(1, length + 2):
            for start in (end - size for size in sizes if size <= end):
                piece = np.array([get(w[start:end], never) for w in same])
                forward[end] = np.logaddexp(forward[end], forward[start] + piece)
        result[rows] = forward[-1] + scores[END]
    return result


def corpus_parts(docs: DataFrame, column: str) -> DataFrame:
    """``docs`` with ``part``: the number of a training document's value of ``column``, null for others.

    The ``MOST_PARTS`` most frequent values have parts of their own, and all others share
    one more. Where there is no such column, everything is in one part.
    """
    if column not in docs.columns:
        return docs.withColumn("part", F.when(F.col("training"), F.lit(0)))
    sizes = docs.where("training").groupBy(column).count()
    common = sizes.orderBy(F.desc("count"), F.col(column)).limit(MOST_PARTS).collect()
    part = F.lit(len(common))
    for number, row in enumerate(common):
        part = F.when(F.col(column).eqNullSafe(F.lit(row[0])), F.lit(number)).otherwise(part)
    return docs.withColumn("part", F.when(F.col("training"), part))


def score(docs: DataFrame, tokenizer_dir: str, parts: str = "lang") -> DataFrame:
    """Score documents by a model of those where ``training`` is true.

    Returns doc_id, training, n_tokens, n_known, train_tokens, base_score and score,
    both scores being log10 probabilities. Null and empty texts consist of the end
    alone. Repeated rows are documents of their own. Without training documents the
    vocabulary's ranks alone weigh the pieces. ``parts`` names the column that divides
    the training documents; it is not read to score a document.
    """
    spark = docs.sparkSession
    docs = corpus_parts(docs, parts)
    n_parts = (docs.agg(F.max("part")).first()[0] or 0) + 1
    words = materialize(word_counts(docs, n_parts))
    every = F.aggregate("counts", F.lit(0).cast("long"), lambda total, n: total + n)
    by_part = [F.get("counts", k) for k in range(n_parts)]
    found = words.agg(
        F.count_if(every > 0), F.count_if(every == 1), F.count_if(every == 2),
        *(F.coalesce(F.sum(n), F.lit(0)) for n in by_part),
        *(F.count_if(n > 0) for n in by_part),
        *(F.coalesce(F.max(F.when(F.col("word") == END, n)), F.lit(0)) for n in by_part),
    ).first()
    numbers = np.array(found[3:], float).reshape(3, n_parts)
    model = Model(*found[:3], *numbers, piece_scores(words, tokenizer_dir))
    end = model.score([END], numbers[2:])[0]
    # A word's weight in the urn, given that the document does not end there.
    urn = math.log(URN) - np.log1p(-np.exp(end))
    prior = np.log(numbers[2] / numbers[2].sum()) if model.tokens else np.zeros(1)

    is_frequent = every >= max(1.0, model.tokens / FREQUENT_WORDS)
    frequent = words.where(is_frequent & (F.col("word") != END)).toArrow()
    known = frequent.column("word").to_pylist()
    counts = np.array(frequent.column("counts").to_pylist(), float).reshape(len(known), n_parts)
    table = (
        {word: row for row, word in enumerate(known)},
        model.base(counts),
        np.exp(model.score(known, counts) + urn),
    )
    lookup, shared = spark.sparkContext.broadcast(table), spark.sparkContext.broadcast(model)
    end_base, end_known = float(model.base(numbers[2:])[0]), int(numbers[2].sum() > 0)

    def look_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, base, weight = lookup.value
        for batch in batches:
            sums, totals, rare_words, rare_times = [], [], [], []
            for body in batch.column("body"):
                own = Counter((body.as_py() or b"").lower().split())
                n = own.total()
                rare = [word for word in own if word not in place]
                rare_words.append(word_hashes(rare).view(np.int64))
                rare_times.append([own.pop(word) for word in rare])
                rows = np.fromiter(map(place.__getitem__, own), np.int64, len(own))
                times = np.fromiter(own.values(), np.int64, len(own))
                sums.append((n + 1, int(times.sum()) + end_known, float(times @ base[rows]) + end_base))
                drawn = math.lgamma(URN + n) - math.lgamma(URN)
                totals.append(prior + end + n * np.log1p(-np.exp(end)) + rising(weight[rows], times).sum(0) - drawn)
            columns = list(zip(*sums)) or [()] * 3
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row"), batch.column("doc_id"), batch.column("training"),
                    pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                    pa.array(columns[2], pa.float64()),
                    pa.array(totals, pa.list_(pa.float64())),
                    pa.array(rare_words, pa.list_(pa.int64())), pa.array(rare_times, pa.list_(pa.int64())),
                ],
                ["row", "doc_id", "training", "n_tokens", "n_known", "base", "totals", "word", "n"],
            )

    def rate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("word").to_pylist()
            counts = np.array(batch.column("counts").to_pylist(), float).reshape(len(own), n_parts)
            weights = shared.value.score(own, counts) + urn
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(word_hashes(own).view(np.int64)),
                    pa.array(counts.sum(1) > 0),
                    pa.array(shared.value.base(counts)),
                    pa.array(list(weights), pa.list_(pa.float64())),
                ],
                ["word", "known", "word_base", "weights"],
            )

    looked_up = as_bytes(
        docs, F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "training"
    ).mapInArrow(
        look_up,
        "row long, doc_id long, training boolean, n_tokens long, n_known long, base double, totals array<double>, "
        "word array<long>, n array<long>",
    )
    rated = words.where(~is_frequent & (F.col("word") != END)).mapInArrow(
        rate, "word long, known boolean, word_base double, weights array<double>"
    )
    # Each document becomes one row for what was looked up, and one per rarer word. The
    # first has the row's number for a word, so these rows are spread evenly as well.
    own = F.struct(F.xxhash64("row").alias("word"), F.lit(None).cast("long").alias("n"))
    rows = looked_up.select(
        "row", "doc_id", "training", "n_tokens", "n_known", "base", "totals",
        F.inline(F.concat(F.array(own), F.arrays_zip("word", "n"))),
    )
    looked_up_sums = ("n_tokens", "n_known", "base", "totals")
    rows = rows.withColumns({c: F.when(F.col("n").isNull(), F.col(c)) for c in looked_up_sums})
    known_times = F.when(F.col("known"), F.col("n")).otherwise(0)

    def drawn(part: int) -> Column:
        """The urn's log weight of drawing a rarer word ``n`` times."""
        weight = F.get("weights", part)
        again = F.aggregate(
            F.sequence(F.lit(1).cast("long"), F.col("n") - 1), weight, lambda total, k: total + F.log(F.exp(weight) + k)
        )
        return F.when(F.col("n") > 1, again).otherwise(weight)

    summed = (
        rows.join(rated, "word", "left")
        .groupBy("row", "doc_id", "training")
        .agg(
            F.max("n_tokens").alias("n_tokens"),
            F.sum(F.coalesce("n_known", known_times)).alias("n_known"),
            F.sum(F.coalesce("base", F.col("n") * F.col("word_base"))).alias("base_score"),
            F.array(*(F.sum(F.coalesce(F.get("totals", k), drawn(k))) for k in range(n_parts))).alias("parts"),
        )
        .withColumn("best", F.array_max("parts"))
    )
    over_parts = F.aggregate("parts", F.lit(0.0), lambda total, x: total + F.exp(x - F.col("best")))
    return summed.select(
        "doc_id", "training", "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score",
        ((F.col("best") + F.log(over_parts)) / math.log(10)).alias("score"),
    )


def document_likelihood(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """log10 probability of every document, learned from the documents outside the held-out fold."""
    training = (fold(FOLDS) != 0).alias("training")
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang", training)
    scored = score(docs, tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return scored.withColumn("training", ~F.col("training")).withColumnRenamed("training", "held_out")
