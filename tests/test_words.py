"""Golden cases and properties of tokenizing, stopword removal and common words."""

from __future__ import annotations

import glob
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from corank.functions.text import tokens
from corank.operators.words import remove_stopwords, tagged_union, tokenize, word_frequencies
from corank.plans.common_words import count_line, rank_common_words
from corank.sources.sinks import write_lines
from corank.sources.stopwords import fixed_word_list, load_stopword_list, read_stopword_file
from corank.sources.word_counts import parse_word_counts, read_word_count_file

LEFT = ["the cat sat on the mat", "The cat  saw\tthe dog", "", "cat dog, bird", None]
RIGHT = ["the dog and the cat", "The dog sat on a cat", "dog bird,"]


def corpus_frame(spark, left, right, left_name="l", right_name="r"):
    rows = [(left_name, t) for t in left] + [(right_name, t) for t in right]
    return spark.createDataFrame(rows, "corpus string, text string")


def ranked(spark, left, right, stop, left_name="l", right_name="r"):
    df = rank_common_words(corpus_frame(spark, left, right, left_name, right_name), left_name, right_name, stop)
    return [(r.word, r.common_count) for r in df.collect()]


def test_minimum_count_case_and_tie_order(spark):
    stop = fixed_word_list(spark, ["the", "on", "a", "and"])
    assert ranked(spark, LEFT, RIGHT, stop) == [("cat", 2), ("The", 1), ("dog", 1), ("sat", 1)]


def test_no_stopwords(spark):
    expected = [("cat", 2), ("the", 2), ("The", 1), ("dog", 1), ("on", 1), ("sat", 1)]
    assert ranked(spark, LEFT, RIGHT, None) == expected


def test_stopword_entries_are_not_trimmed_or_folded(spark):
    stop = fixed_word_list(spark, ["the ", "ON"])
    assert ranked(spark, LEFT, RIGHT, stop) == ranked(spark, LEFT, RIGHT, None)


def test_token_delimiters(spark):
    df = spark.createDataFrame([(" a\tb\x0bc\xa0d\fe  The the, ",)], "text string")
    got = df.select(tokens("text").alias("t")).first()["t"]
    assert got == ["a", "b\x0bc\xa0d", "e", "The", "the,"]


def test_positions_and_null_text(spark):
    df = spark.createDataFrame([(1, "c", "x  y"), (2, "c", None), (3, "c", " \t\r\n\f")],
                               "line_id long, corpus string, text string")
    rows = sorted(tuple(r) for r in tokenize(df).collect())
    assert rows == [(1, "c", 1, "x"), (1, "c", 2, "y")]


def test_empty_corpus_gives_no_rows(spark):
    assert ranked(spark, LEFT, [], None) == []
    assert ranked(spark, LEFT, [None, ""], None) == []


def test_corpus_against_itself_gives_its_counts(spark):
    df = spark.createDataFrame([("a", "x x y")], "corpus string, text string")
    got = [(r.word, r.common_count) for r in rank_common_words(df, "a", "a", None).collect()]
    assert got == [("x", 2), ("y", 1)]


def test_utf8_stopword_file(spark, scratch):
    path = f"{scratch}/sw.txt"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("für\n")
    stop = read_stopword_file(spark, path)
    df = spark.createDataFrame([("a", "für x")], "corpus string, text string")
    got = [(r.word, r.common_count) for r in rank_common_words(df, "a", "a", stop).collect()]
    assert got == [("x", 1)]


def test_missing_or_hidden_stopword_file_raises(spark, scratch):
    hidden = f"{scratch}/_sw.txt"
    with open(hidden, "w", encoding="utf-8") as fh:
        fh.write("the\n")
    with pytest.raises(Exception):
        read_stopword_file(spark, hidden)
    with pytest.raises(Exception):
        read_stopword_file(spark, f"{scratch}/missing.txt")


def test_unknown_stopword_list_raises(spark):
    lines = spark.createDataFrame([(1, "sw4", "the", 1)], "entry_id long, list_name string, word string, line_no int")
    with pytest.raises(LookupError):
        load_stopword_list(lines, "sw5")


def test_quoted_word_is_written_unescaped_and_reads_back(spark, scratch):
    df = spark.createDataFrame([('"hi"', 2), ("a\x0bb\xa0c", 3)], "word string, common_count long")
    path = f"{scratch}/counts"
    write_lines(df.select(count_line().alias("line")), path)
    text = "".join(
        open(part, encoding="utf-8").read() for part in sorted(glob.glob(f"{path}/part-*"))
    )
    assert '"hi"\t2\n' in text
    back = parse_word_counts(read_word_count_file(spark, path))
    assert sorted((r.word, r["count"]) for r in back.collect()) == [('"hi"', 2), ("a\x0bb\xa0c", 3)]
    with pytest.raises(Exception):
        write_lines(df.select(count_line().alias("line")), path)


def test_stopword_removal_is_a_broadcast_anti_join(spark):
    stop = fixed_word_list(spark, ["the"])
    plan = rank_common_words(corpus_frame(spark, LEFT, RIGHT), "l", "r", stop)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan
    assert "EvalPython" not in plan


def test_tagged_union_keeps_a_corpus_compared_with_itself(spark):
    df = spark.createDataFrame([(1, "a", "x y")], "line_id long, corpus string, text string")
    toks = tokenize(df).select("line_id", "position", "token")
    rows = sorted(tuple(r) for r in tagged_union(toks, toks).collect())
    assert rows == [("f1", 1, 1, "x"), ("f1", 1, 2, "y"), ("f2", 1, 1, "x"), ("f2", 1, 2, "y")]


words = st.lists(st.sampled_from(["a", "b", "B", "c,", "ü", "d\xa0e"]), max_size=6)
texts = st.lists(words.map(" ".join), max_size=4)


@settings(max_examples=15, deadline=None)
@given(left=texts, right=texts)
def test_common_words_equal_brute_force_and_are_symmetric(spark, left, right):
    stop = fixed_word_list(spark, ["a"])

    def count(ts):
        return Counter(w for t in ts for w in re.split("[ \t\n\r\f]+", t) if w and w != "a")

    c1, c2 = count(left), count(right)
    expected = sorted(((w, min(c1[w], c2[w])) for w in c1 if w in c2), key=lambda x: (-x[1], x[0]))
    assert ranked(spark, left, right, stop) == expected
    assert sorted(ranked(spark, right, left, stop)) == sorted(expected)


@settings(max_examples=10, deadline=None)
@given(left=texts, right=texts)
def test_common_words_equal_intersect_all(spark, left, right):
    df = corpus_frame(spark, left, right)
    toks = tokenize(df.withColumn("line_id", F.monotonically_increasing_id()))
    bag_l = toks.where(F.col("corpus") == "l").select("token")
    bag_r = toks.where(F.col("corpus") == "r").select("token")
    brute = sorted(tuple(r) for r in bag_l.intersectAll(bag_r).groupBy("token").count().collect())
    counts = word_frequencies(toks, "l", "r").where("count1 > 0 AND count2 > 0")
    got = sorted((r.word, min(r.count1, r.count2)) for r in counts.collect())
    assert got == brute


def test_remove_stopwords_without_list_keeps_all(spark):
    df = spark.createDataFrame([("x",)], "token string")
    assert remove_stopwords(df, None).count() == 1


def test_corpus_filter_and_columns_reach_the_scan(spark, small_dir):
    from corank.plans.common_words import common_words_job

    plan = common_words_job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(corpus, [forum_posts,web_crawl])]" in plan.replace("IsNotNull(corpus), ", "")
    assert "ReadSchema: struct<line_id:bigint,corpus:string,text:string>" in plan
    assert "EvalPython" not in plan
