"""Phrases that recur in a corpus, of any length.

Lengths grow by doubling. A phrase of up to twice a known length is named by the names
of its first and last part of that length, so no text is compared or moved, and it can
only be frequent where both parts are. Each corpus has few frequent words, and few frequent
phrases of one length, so their tables stay small; only the places where one begins go on.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corank.functions.text import tokens
from corank.session import broadcast_if_small, stored

_KEY = ["words", "name"]


def distinct_token_lines(lines: DataFrame) -> DataFrame:
    """``line``, ``corpus``, ``copies``, ``tokens``: lines of a corpus with equal tokens once, with their number."""
    words = F.array_join(tokens("text"), " ")
    return (
        lines.select("corpus", "line_id", words.alias("words"))
        .where("words != ''")
        .groupBy("corpus", "words")
        .agg(F.min("line_id").alias("line"), F.count(F.lit(1)).alias("copies"))
        .select("line", "corpus", "copies", F.split("words", " ").alias("tokens"))
    )


def named_words(lines: DataFrame, least: DataFrame) -> DataFrame:
    """``line``, ``copies``, ``least``, ``names``: every line's words by name, and what makes a phrase of its corpus frequent."""
    names = F.transform("tokens", lambda word: F.xxhash64("corpus", word))
    return stored(lines.join(least, "corpus").select("line", "copies", "least", names.alias("names")))


def _frequent(grown: DataFrame, *key: str) -> DataFrame:
    counts = grown.groupBy(*key).agg(F.sum("copies").alias("occurrences"), F.max("least").alias("least"))
    return stored(counts.where("occurrences >= least").drop("least"))


def word_pairs(named: DataFrame) -> DataFrame:
    """The phrases of two frequent words, one row per occurrence."""
    words = _frequent(named.select("copies", "least", F.explode("names").alias("name")), "name").select("name")
    words = broadcast_if_small(words, words.count())
    last = F.size("names") - 1
    none = F.array(F.lit(None).cast("long"))
    pairs = F.arrays_zip(
        F.sequence(F.lit(0), last - 1),
        F.slice("names", F.lit(1), last), F.slice("names", F.lit(2), last),
        F.concat(none, F.slice("names", F.lit(1), last - 1)), F.concat(F.slice("names", F.lit(3), last - 1), none),
    )
    return stored(
        named.where(F.size("names") > 1)
        .select("line", "copies", "least", F.inline(pairs).alias("place", "start", "end", "before", "after"))
        .join(words.toDF("start"), "start").join(words.toDF("end"), "end")
        .select("line", "copies", "least", "place", F.lit(2).alias("words"), F.xxhash64("start", "end").alias("name"), "before", "after")
    )


def _longer(known: DataFrame, length: int) -> DataFrame:
    """The phrases of ``length`` + 1 to twice ``length`` words made of two known ones, one row per occurrence.

    Where the same word always leads a known phrase, it leads all that begin with it too. They
    are part of longer phrases then, so only the longest of them is made, to go on from there.
    """
    more = F.explode(F.sequence(F.lit(1), F.least(F.lit(length), F.size("places") - 1)))
    number = F.size("places") - F.col("more")
    ends = F.arrays_zip(F.slice("places", F.lit(1), number), F.slice("places", F.col("more") + 1, number))
    return (
        known.where(F.size("places") > 1)
        .select("*", more.alias("more"))
        .select("line", "copies", "least", "more", F.inline(ends).alias("start", "end"))
        .where((F.col("end.place") == F.col("start.place") + F.col("more")) & (~F.col("start.led") | (F.col("more") == length)))
        .select(
            "line", "copies", "least", "start.place", (F.col("more") + length).alias("words"),
            F.xxhash64("more", "start.name", "end.name").alias("name"), "start.before", "end.after",
        )
    )


def _always_the_same(neighbour: str) -> Column:
    """Whether all occurrences of a phrase have the same word beside them, and none has none."""
    return (F.count(neighbour) == F.count(F.lit(1))) & (F.min(neighbour) == F.max(neighbour))


def frequent_phrases(lines: DataFrame, share: int) -> DataFrame:
    """``corpus``, ``tokens``, ``occurrences`` of all phrases of two or more words that recur often.

    ``lines`` comes from ``distinct_token_lines`` and is read several times. A phrase is
    frequent if it occurs twice or more and makes up one in ``share`` of its corpus's words. Phrases that
    only occur within a longer one are left out. Names are 64-bit hashes.
    """
    sizes = lines.groupBy("corpus").agg(F.sum(F.size("tokens") * F.col("copies")).alias("total"))
    least = stored(sizes.select("corpus", F.greatest(F.lit(2), F.ceil(F.col("total") / share)).alias("least")))
    least = broadcast_if_small(least, least.count())
    grown, length, found = word_pairs(named_words(lines, least)), 1, []
    while True:
        frequent = _frequent(grown, *_KEY)
        number = frequent.count()
        if not number and found:
            break
        described = stored(
            grown.join(broadcast_if_small(frequent, number), _KEY)
            .groupBy(*_KEY, "occurrences")
            .agg(
                _always_the_same("before").alias("led"), _always_the_same("after").alias("followed"),
                F.first("line").alias("line"), F.first("place").alias("place"),
            )
        )
        found.append(described.where("not led and not followed").select("line", "place", "words", "occurrences"))
        length *= 2
        going_on = described.where(F.col("words") == length).select(*_KEY, "led")
        place = F.struct("place", "name", "led", "before", "after")
        known = stored(
            grown.where(F.col("words") == length)
            .join(broadcast_if_small(going_on, number), _KEY)
            .groupBy("line", "copies", "least")
            .agg(F.sort_array(F.collect_list(place)).alias("places"))
        )
        grown = _longer(known, length)
    phrases = reduce(DataFrame.unionAll, found)
    return phrases.join(lines, "line").select(
        "corpus", F.slice("tokens", F.col("place") + 1, F.col("words")).alias("tokens"), "occurrences"
    )
