"""How words are used: the days on which a corpus takes a word up, and a word's spellings."""

from __future__ import annotations

import math
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from corank.session import broadcast_if_small

_RUN = "struct<first_day: date, last_day: date, occurrences: bigint, strength: double>"


def _path(gain: Column, raised: Column, runs: Column) -> Column:
    """A choice of raised days so far; of two, the greater one gains more, or as much with fewer days."""
    return F.struct(gain.alias("gain"), (-raised).cast("int").alias("unraised"), runs.alias("runs"))


def _runs_of_raised_days(days: Column, quiet: Column, start: Column) -> Column:
    """The best choice of runs over one word's ``days``, found in one pass.

    Days without the word lie between the elements of ``days``. They only cost, so no
    best run begins or ends there. Two paths are enough: the best one that has ended its
    last run, and the best one whose last run goes on.
    """
    none = F.array().cast(f"array<{_RUN}>")
    begin = F.struct(
        _path(F.lit(0.0), F.lit(0), none).alias("over"),
        _path(F.lit(-math.inf), F.lit(0), F.array(F.lit(None).cast(_RUN))).alias("open"),
        F.lit(0).cast("long").alias("through"),
        F.lit(0).alias("place"),
    )

    def run(first: Column, last: Column, occurrences: Column, strength: Column) -> Column:
        return F.struct(
            first.alias("first_day"), last.alias("last_day"), occurrences.alias("occurrences"), strength.alias("strength")
        )

    def add(state: Column, day: Column) -> Column:
        over, current = F.greatest(state["over"], state["open"]), state["open"]
        gain = day["occurrences"] * F.lit(math.log(2)) + (day["tokens"] - day["occurrences"]) * quiet
        more = gain + (day["through"] - day["tokens"] - state["through"]) * quiet
        last = F.element_at(current["runs"], -1)
        begun = _path(
            over["gain"] + gain - start,
            1 - over["unraised"],
            F.concat(over["runs"], F.array(run(day["day"], day["day"], day["occurrences"], gain))),
        )
        longer = run(last["first_day"], day["day"], last["occurrences"] + day["occurrences"], last["strength"] + more)
        gone_on = _path(
            current["gain"] + more,
            day["place"] - state["place"] - current["unraised"],
            F.concat(F.slice(current["runs"], 1, F.size(current["runs"]) - 1), F.array(longer)),
        )
        return F.struct(
            over.alias("over"), F.greatest(begun, gone_on).alias("open"), day["through"].alias("through"), day["place"].alias("place")
        )

    return F.aggregate(days, begin, add, lambda state: F.greatest(state["over"], state["open"])["runs"])


def bursts(daily: DataFrame) -> DataFrame:
    """``corpus``, ``word``, ``first_day``, ``last_day``, ``occurrences``, ``strength`` of every burst.

    ``daily`` has the ``occurrences`` of each word by corpus and day. On a raised day a word
    is taken to be twice as frequent as usual. A day's gain is the log-likelihood ratio of
    that, and beginning a run costs the logarithm of the corpus's number of days, so that
    chance alone rarely begins one. The runs with the greatest total are the bursts.
    A word's array has one element for each day with the word at most.
    """
    by_day = Window.partitionBy("corpus").orderBy("day")
    every = Window.partitionBy("corpus")
    days = (
        daily.groupBy("corpus", "day").agg(F.sum("occurrences").alias("tokens"))
        .withColumn("place", F.row_number().over(by_day))
        .withColumn("through", F.sum("tokens").over(by_day))
        .withColumn("n_days", F.count(F.lit(1)).over(every))
        .withColumn("total", F.sum("tokens").over(every))
    )
    days = broadcast_if_small(days, days.count())
    words = daily.join(days, ["corpus", "day"]).groupBy("corpus", "word", "n_days", "total").agg(
        F.sum("occurrences").alias("n"),
        F.sort_array(F.collect_list(F.struct("place", "day", "occurrences", "tokens", "through"))).alias("days"),
    )
    share, start = F.col("n") / F.col("total"), F.ln("n_days")
    # A word gains at most ln 2 an occurrence, so rare words cannot pay for a run.
    able = words.where((2 * F.col("n") < F.col("total")) & (F.col("n") * F.lit(math.log(2)) > start))
    able = able.withColumn("quiet", F.ln((1 - 2 * share) / (1 - share))).withColumn("start", start)
    runs = _runs_of_raised_days(F.col("days"), F.col("quiet"), F.col("start"))
    return able.select("corpus", "word", F.inline(runs))


def caseless(token: str) -> str:
    """What all forms of a word share: no punctuation at its ends, no case, one way to write accents."""
    start, end = 0, len(token)
    while start < end and unicodedata.category(token[start])[0] == "P":
        start += 1
    while end > start and unicodedata.category(token[end - 1])[0] == "P":
        end -= 1
    core = token[start:end] or token
    return unicodedata.normalize("NFD", unicodedata.normalize("NFD", core).casefold())


@F.pandas_udf(StringType())
def _caseless(tokens: pd.Series) -> pd.Series:
    return tokens.map(caseless)


def forms(counts: DataFrame) -> DataFrame:
    """``corpus``, ``form``, ``occurrences``, ``word``, ``word_occurrences`` from counts of distinct tokens.

    ``word`` is the most frequent form of the same word in the corpus, or the first by
    code point of several.
    """
    same = Window.partitionBy("corpus", "key")
    main = F.min(F.struct(-F.col("occurrences"), "form")).over(same)["form"]
    keyed = counts.select("corpus", F.col("word").alias("form"), "occurrences", _caseless("word").alias("key"))
    return keyed.select(
        "corpus", "form", "occurrences", main.alias("word"), F.sum("occurrences").over(same).alias("word_occurrences")
    )
