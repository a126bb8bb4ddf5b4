"""Word operators: tokenizing, stopword removal and comparing the words of two corpora.

The common-words rule: with ``c1(w)`` and ``c2(w)`` the occurrence counts of
token ``w`` in two corpora after stopword removal, the result holds
``(w, min(c1(w), c2(w)))`` for every ``w`` with both counts above zero.

The two counts come from *one* aggregation over the tokens of both corpora
(conditional counts per word), not from a join of two aggregates: Spark's
partial aggregation collapses a frequent word to one row per map task
before the shuffle, so a word that makes up a third of all tokens costs no
more than any other.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corank.functions.text import tokens
from corank.session import broadcast_if_small
from corank.sources.stopwords import WordList

# Side tags of the tagged token bag: the left corpus and the right corpus.
LEFT_SIDE = "f1"
RIGHT_SIDE = "f2"


def tokenize(
    lines: DataFrame, text: str = "text", keep: Iterable[str] = ("line_id", "corpus")
) -> DataFrame:
    """One row per token occurrence: the ``keep`` columns, ``position`` (from 1) and ``token``.

    Tokens keep their case, punctuation and Unicode form. Null text, or text
    made only of delimiters, gives no rows.
    """
    keep = list(keep)
    return lines.select(*keep, F.posexplode(tokens(text)).alias("pos", "token")).select(
        *keep, (F.col("pos") + 1).cast("int").alias("position"), "token"
    )


def remove_stopwords(df: DataFrame, stopwords: WordList | None, column: str = "token") -> DataFrame:
    """Drop the rows whose ``column`` exactly equals a stopword; ``None`` keeps every row.

    An anti join on exact equality. The list is broadcast when its checked
    size allows, so the token stream is never shuffled for it.
    """
    if stopwords is None:
        return df
    words = broadcast_if_small(stopwords.words, stopwords.size)
    return df.join(words, df[column] == words["word"], "left_anti")


def stopword_flag(df: DataFrame, stopwords: WordList | None, column: str = "token") -> DataFrame:
    """Add ``is_stopword`` (boolean) to every row instead of dropping stopwords."""
    if stopwords is None:
        return df.withColumn("is_stopword", F.lit(False))
    words = broadcast_if_small(stopwords.words, stopwords.size).select(
        F.col("word").alias("_stopword")
    )
    return (
        df.join(words, df[column] == words["_stopword"], "left")
        .withColumn("is_stopword", F.col("_stopword").isNotNull())
        .drop("_stopword")
    )


def tagged_union(
    left: DataFrame, right: DataFrame, left_side: str = LEFT_SIDE, right_side: str = RIGHT_SIDE
) -> DataFrame:
    """The union of two token bags, each row tagged with ``side``."""
    return left.select(F.lit(left_side).alias("side"), "*").unionByName(
        right.select(F.lit(right_side).alias("side"), "*")
    )


def word_frequencies(
    toks: DataFrame, left: str, right: str, corpus: str = "corpus", word: str = "token"
) -> DataFrame:
    """``word``, ``count1``, ``count2``: occurrences in the ``left`` and ``right`` corpus.

    ``toks`` may hold other corpora; only rows of the two named ones count. A
    corpus compared with itself gives ``count1 = count2``. Every word seen on
    at least one side gets a row.
    """
    c = F.col(corpus)
    return (
        toks.where(c.isin(left, right))
        .groupBy(F.col(word).alias("word"))
        .agg(
            F.count_if(c == F.lit(left)).cast("long").alias("count1"),
            F.count_if(c == F.lit(right)).cast("long").alias("count2"),
        )
    )


def shared_words(freq: DataFrame) -> DataFrame:
    """The words present on both sides, with both counts."""
    return freq.where((F.col("count1") > 0) & (F.col("count2") > 0))


def common_words(freq: DataFrame) -> DataFrame:
    """``word``, ``common_count``: each shared word with the smaller of its two counts."""
    return shared_words(freq).select("word", F.least("count1", "count2").alias("common_count"))


def ranking_order() -> list[Column]:
    """The common-word order: ``common_count`` descending, then ``word`` by code point."""
    return [F.col("common_count").desc(), F.col("word").asc()]


def word_counts(toks: DataFrame, corpus: str = "corpus", word: str = "token") -> DataFrame:
    """``corpus``, ``word``, ``occurrences``: every token occurrence counted per corpus."""
    return toks.groupBy(corpus, F.col(word).alias("word")).agg(
        F.count(F.lit(1)).alias("occurrences")
    )
