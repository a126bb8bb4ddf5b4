"""Benchmark text in documents against a brute-force search."""

from __future__ import annotations

import hashlib
import re

import pytest

from corank.llm import contamination
from tests.llm.rows import ODD_TEXTS, documents, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(texts, items, width):
    for text in texts:
        words, hit, names = words_of(text), set(), set()
        for name, item in items:
            own = words_of(item)
            size = min(width, len(own))
            runs = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
            for i in range(len(words) - size + 1 if own else 0):
                if tuple(words[i : i + size]) in runs:
                    hit.update(range(i, i + size))
                    names.add(name)
        yield len(words), sorted(hit), sorted(str(n) for n in names - {None})


def rows():
    items = [(i, prose(100 + i, 12 + i)) for i in range(30)]
    items += [(40, "ka lo"), (41, "x"), (42, "ÉTÉ, l'été!"), (43, items[3][1]), (3, items[4][1]), (None, prose(7, 20))]
    items += [(50, None), (51, ""), (52, " .,;"), (5, items[5][1]), (53, "7 " * 9), (54, "a" * 40)]
    texts = [prose(i, 90) for i in range(25)]
    for i in range(12):  # passages of different lengths, in other case and punctuation
        passage = re.sub("[ \n.]+", " - ", prose(100 + i, 12 + i)).upper().split(" - ")[i % 4 : 11 + i % 3]
        texts.append(prose(i, 30 * (i % 3)) + "\n(" + ", ".join(passage) + ") " + prose(-i, 9))
    texts += [items[8][1] * 3, prose(7, 20), "l été été l'Été", "7 7 7\x007 7 7 7 7_7", "a" * 40, "a" * 41, "X", *ODD_TEXTS]
    return texts, items


@pytest.mark.parametrize(("width", "table_bytes"), [(10, 1 << 24), (3, 1 << 24), (10, 900)])
def test_found_text_equals_brute_force(spark, monkeypatch, width, table_bytes):
    monkeypatch.setattr(contamination, "TABLE_BYTES", table_bytes)
    texts, items = rows()
    docs = documents(spark, texts).withColumnRenamed("row", "found").withColumnRenamed("start", "other")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: r for r in contamination.find_benchmark_text(docs, benchmark, width).collect()}
    assert len(found) == len(texts)
    for i, expected in enumerate(brute(texts, items, width)):
        assert (found[i].n_words, found[i].hit_words, found[i]["items"]) == expected, texts[i]
        assert (found[i].found, found[i].other, found[i].key, found[i].text) == ("x", 7, 7, texts[i])


def test_very_long_text_and_small_chunks(spark, monkeypatch):
    monkeypatch.setattr(contamination, "CHUNK_BYTES", 1000)
    item = prose(50, 30)
    texts = [prose(1, 400_000) + " " + item, *(prose(i, 40) for i in range(30)), item]
    benchmark = spark.createDataFrame([(1, item)], "item_id int, text string")
    found = contamination.find_benchmark_text(documents(spark, texts), benchmark).orderBy("doc_id").collect()
    assert found[0].hit_words == list(range(400_000, 400_030)) and found[-1].hit_words == list(range(30))
    assert not any(r.hit_words for r in found[1:-1])


def test_without_rows(spark):
    docs, benchmark = documents(spark, ["a b"]), spark.createDataFrame([(1, "a")], "item_id int, text string")
    assert contamination.find_benchmark_text(docs.limit(0), benchmark).count() == 0
    row = contamination.find_benchmark_text(docs, benchmark.limit(0)).first()
    assert (row.n_words, row.hit_words, row["items"]) == (2, [], [])


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_registered_query_on_given_tables(spark, request, tables):
    folder = request.getfixturevalue(tables)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()]
    expected = [
        (d.doc_id, n, len(hit), len(names), hashlib.sha256(",".join(names).encode()).hexdigest(), bool(hit))
        for d, (n, hit, names) in zip(docs, brute([d.text for d in docs], items, 10))
    ]
    found = [tuple(r) for r in contamination.contaminated_documents(spark, folder).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
