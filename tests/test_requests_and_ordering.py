"""Comparison requests on hand-built tables, and global numbering over any partitioning."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from corank.operators.ordering import number_rows
from corank.plans.common_words import answer_requests, requests_with_reason

T = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)


def test_requests_are_independent_and_unknown_lists_rejected(spark):
    lines = spark.createDataFrame(
        [(1, "a", "x x y the"), (2, "b", "x y y the"), (2, "b", "x y y the"), (3, "c", "x")],
        "line_id long, corpus string, text string",
    )
    stop = spark.createDataFrame(
        [(1, "sw", "the", 1), (2, "sw", "y", 2), (3, "empty", None, 1)],
        "entry_id long, list_name string, word string, line_no int",
    )
    requests = spark.createDataFrame(
        [
            (10, "a", "b", "sw", T),
            (11, "b", "a", "sw", T),
            (12, "a", "b", None, T),
            (13, "a", "b", "nope", T),
            (14, "a", "A", None, T),
            (15, "a", "a", "empty", T),
        ],
        "request_id long, left_corpus string, right_corpus string, stopword_list string, requested_at timestamp",
    )
    got = sorted(tuple(r) for r in answer_requests(requests, lines, stop).collect())
    assert got == [
        (10, "x", 1),
        (11, "x", 1),
        (12, "the", 1), (12, "x", 1), (12, "y", 1),
        (15, "the", 1), (15, "x", 2), (15, "y", 1),
    ]
    reasons = {r.request_id: r.reason for r in requests_with_reason(requests, stop).collect()}
    assert reasons[13] == "unknown_stopword_list"
    assert all(v is None for k, v in reasons.items() if k != 13)


@settings(max_examples=8, deadline=None)
@given(
    scores=st.lists(st.integers(min_value=0, max_value=5), min_size=0, max_size=60),
    parts=st.integers(min_value=1, max_value=12),
)
def test_number_rows_matches_sorted_order(spark, scores, parts):
    df = spark.createDataFrame([(f"w{i}", s) for i, s in enumerate(scores)], "word string, common_count long")
    numbered = number_rows(df.repartition(parts), [F.col("common_count").desc(), F.col("word").asc()])
    got = [(r.position, r.common_count, r.word) for r in numbered.collect()]
    expected = sorted(((s, f"w{i}") for i, s in enumerate(scores)), key=lambda x: (-x[0], x[1]))
    assert got == [(i + 1, s, w) for i, (s, w) in enumerate(expected)]
