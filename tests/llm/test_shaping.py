"""Mixing, packing, line rules, token files, vector search and the pipeline."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from corank.llm import line_frequency as lf
from corank.llm import mixing, packing, vector_search
from corank.llm.token_scan import arrow_uri, scan_documents
from corank.sources.tables import read_table
from tests.llm.rows import ODD_TEXTS, documents, prose


def test_targets_share_what_full_sources_leave(spark):
    sizes = {"a": 10, "b": 1000, "c": 1000, "d": 100, None: 5, "z": 0}
    totals = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(totals).collect()}
    weights = dict(zip(["a", "b", "c", "d", "z", None], [5, 2, 1, 5, 2, 1]))
    expected, left, open_ = {}, float(sum(sizes.values())), set(sizes)
    while full := {s for s in open_ if weights[s] * left / sum(weights[o] for o in open_) > 3 * sizes[s]}:
        expected |= {s: 3.0 * sizes[s] for s in full}
        left -= sum(3 * sizes[s] for s in full)
        open_ -= full
    expected |= {s: weights[s] * left / sum(weights[o] for o in open_) for s in open_}
    assert found == pytest.approx(expected)


def test_mix_takes_the_target_in_schedule(spark):
    docs = documents(spark, [*(prose(i, 20 + i % 50) for i in range(300)), *ODD_TEXTS])
    mixed = mixing.mix(docs)
    rows = mixed.collect()
    assert len(rows) == docs.count()
    taken, target = defaultdict(int), {}
    for r in rows:
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken <= 3 * r["size"] and r.taken == sum(t.words for t in r.takes) and (r.row, r.start) == ("x", 7)
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    # The heaviest source fades: more than half of its words come in the first half.
    early = sum(t.words for r in rows if r.source == "a" for t in r.takes if t.position < 0.5)
    assert early / taken["a"] == pytest.approx(0.625, abs=0.05)
    used = mixing.training_order(mixed).collect()
    assert [r.position for r in used] == sorted(r.position for r in used)
    assert sum(len(r.text.encode().split()) for r in used) == sum(taken.values())
    assert [r.taken for r in mixing.mix(docs).orderBy("doc_id").collect()] == [r.taken for r in mixed.orderBy("doc_id").collect()]
    assert mixing.mix(docs.limit(0)).count() == 0


def test_mix_keeps_columns_of_any_name(spark):
    names = ("_order", "_slice", "_before", "_start", "_turn", "_source", "_in")
    docs = documents(spark, [prose(i, 30) for i in range(20)]).select("doc_id", "source", "text")
    named = docs.withColumns({c: F.concat(F.lit(c), "doc_id") for c in names})
    mixed = mixing.mix(named)
    assert mixed.columns[: len(named.columns)] == named.columns
    rows = mixed.collect()
    assert len(rows) == 20 and all(r[c] == f"{c}{r.doc_id}" for r in rows for c in names)
    plain = {r.doc_id: r.takes for r in mixing.mix(docs).collect()}
    assert {r.doc_id: r.takes for r in rows} == plain
    uses = mixing.training_order(mixed.withColumns({"_take": F.col("doc_id"), "take": F.col("doc_id")})).collect()
    assert len(uses) == sum(map(len, plain.values()))
    assert all(r["_take"] == r["take"] == r.doc_id and r._order == f"_order{r.doc_id}" for r in uses)


def test_line_rules_keep_columns_of_any_name(spark):
    names = ("_own", "_frequent", "_host", "_text", "_copy", "_lines", "_line", "_words", "_windows", "_placed")
    notice = "Menu | Home\n"
    docs = documents(spark, [notice + prose(i, 30) for i in range(30)], ("a",)).select("doc_id", "source", "text")
    named = docs.withColumns({c: F.concat(F.lit(c), "doc_id") for c in names})
    for operator in (lf.remove_frequent_lines, lf.text_statistics):
        found = operator(named)
        assert found.columns[: len(named.columns)] == named.columns
        rows = {r.doc_id: r for r in found.collect()}
        assert len(rows) == 30 and all(r[c] == f"{c}{i}" for i, r in rows.items() for c in names)
        assert {i: r[len(named.columns) :] for i, r in rows.items()} == {
            r.doc_id: r[len(docs.columns) :] for r in operator(docs).collect()
        }


def test_pack_keeps_columns_of_any_name(spark):
    rows = [(i, 0, 0, 3 + i % 8, f"g{i}", -1) for i in range(40)]
    table = spark.createDataFrame(rows, "doc_id long, piece int, start long, length long, _group string, offset int")
    found = packing.pack(table, 10).collect()
    assert len(found) == 40 and all(r["_group"] == f"g{r.doc_id}" and r.offset >= 0 for r in found)


def test_judged_documents_follow_both_rules(spark, scratch):
    # Made-up pages: a notice that 30 documents of one host share makes up most of some of them.
    notice = " ".join(f"notice{i}" for i in range(60))
    texts = [f"{notice}\n{prose(i, 100 if i % 2 else 20)}" for i in range(30)]
    texts += [prose(90, 49), prose(91, 50), "a b c " * 30, *ODD_TEXTS]
    documents(spark, texts, ("a",)).write.parquet(f"{scratch}/documents.parquet")
    rows = {r.doc_id: r for r in lf.judged_documents(spark, scratch).collect()}
    assert len(rows) == len(texts)
    assert all((r.base_failed, r.kept) == (False, i % 2 == 1) for i, r in rows.items() if i < 30)
    assert [(rows[i].base_failed, rows[i].kept) for i in (30, 31, 32)] == [(True, False), (False, True), (True, False)]
    assert all(rows[i].base_failed and not rows[i].kept for i in range(33, len(texts)))


def test_pieces_are_the_tokenizer_s_ids(spark):
    folder = os.environ["TOKENIZER_DIR"]
    texts = [*ODD_TEXTS, prose(1, 900), "a  b\n\n c\t\td \n e", "it's 12,5 a b", "x<|endoftext|>y z", "  wide", " lead trail "]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    found = defaultdict(list)
    for r in packing.pieces(documents(spark, texts), folder, 100).orderBy("doc_id", "piece").collect():
        found[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        first = len(ids) % 100 or 100
        cuts = [0, *range(first, len(ids) + 1, 100)]
        assert found[i] == [
            (k, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))
        ]


def test_packed_sequences_have_no_gaps(spark):
    table = packing.pieces(documents(spark, [*(prose(i, 3 + i * 7 % 400) for i in range(200)), *ODD_TEXTS]), os.environ["TOKENIZER_DIR"], 256)
    table = table.checkpoint()
    bins = defaultdict(list)
    for r in packing.pack(table, 256).collect():
        bins[r.sequence_id].append((r.offset, r.length))
    assert sum(map(len, bins.values())) == table.count()
    for parts in bins.values():
        parts.sort()
        ends = np.cumsum([length for _, length in parts])
        assert [offset for offset, _ in parts] == [0, *ends[:-1]] and ends[-1] <= 256
    total = table.agg(F.sum("length")).first()[0]
    assert len(bins) <= 1.01 * total / 256 + 1
    assert packing.pack(table.limit(0).checkpoint(), 256).count() == 0


def test_packing_keeps_tokens_in_arrow(spark, capsys):
    rows = [(i, 0, 0, 1 + i % 9, list(range(i % 9 + 1))) for i in range(50)]
    table = spark.createDataFrame(rows, "doc_id long, piece int, start long, length long, ids array<int>").checkpoint()
    packed = packing.pack(table, 10)
    packed.explain()
    assert "FlatMapGroupsInPandas" not in capsys.readouterr().out
    assert sorted((r.doc_id, r.ids) for r in packed.collect()) == [(r[0], r[4]) for r in rows]


def test_search_empties_bins_that_best_fit_leaves():
    # By best fit alone these take three bins of 100; two are enough.
    sizes = np.array([49, 40, 40, 26, 25, 19])
    assert len(set(packing.pack_lengths(sizes, 100).tolist())) == 2
    rng = np.random.default_rng(0)
    for _ in range(20):
        sizes = rng.integers(1, 100, 200)
        bins = packing.pack_lengths(sizes, 100)
        assert np.bincount(bins, sizes).max() <= 100


def test_line_rule_and_statistics(spark):
    notice = "Menu | Home | About us\nRead  MORE here\n"
    texts = [notice + prose(i, 80) for i in range(60)] + [notice] * 3 + [notice + "one more"] + ODD_TEXTS
    texts += [prose(99, 70)] * 40 + ["a b c a b c a b", "x y\nx y\n\n \nx y"]
    docs = documents(spark, texts, ("a",)).withColumn("n_words", F.lit(-1))
    rows = {r.doc_id: r for r in lf.remove_frequent_lines(docs).collect()}
    assert all(rows[i].n_removed == 9 and not rows[i].depleted and rows[i].clean_text == prose(i, 80) for i in range(60))
    assert all(rows[i].depleted for i in range(60, 64)) and rows[63].clean_text == "one more"
    copies = range(len(texts) - 42, len(texts) - 2)
    assert not any(rows[i].n_removed for i in copies), "copies count as one document"
    assert rows[64].clean_text is None and not rows[64].depleted
    found = {r.doc_id: r for r in lf.text_statistics(docs).collect()}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if x.encode().split()]
        r = found[i]
        assert (r.n_words, r.n_repeat_words, r.n_dup_lines) == (len(words), len(repeated), len(lines) - len(set(lines)))
        assert r.word_chars == sum(len(w.decode()) for w in words) and r.n_symbols == sum((text or "").count(c) for c in "#*$%&|<>")
    assert lf.remove_frequent_lines(docs.limit(0)).count() == 0


@pytest.mark.parametrize("listed_lines", [1000, 0])
def test_lines_are_frequent_by_count_on_large_hosts(spark, monkeypatch, listed_lines):
    monkeypatch.setattr(lf, "LISTED_LINES", listed_lines, raising=False)
    notice, rare = "All rights reserved\n", "See you soon\n"
    texts = [(notice if i < 25 else rare if i < 45 else "") + f"text {i} has words of its own" for i in range(3000)]
    for source in ("a", None):
        docs = documents(spark, texts, ("a",)).withColumn("source", F.lit(source).cast("string"))
        rows = {r.doc_id: r for r in lf.remove_frequent_lines(docs).collect()}
        assert len(rows) == len(texts)
        assert all(r.n_removed == (3 if i < 25 else 0) for i, r in rows.items())
        assert all(r.clean_text == texts[i].removeprefix(notice) for i, r in rows.items())


def test_file_addresses_for_arrow():
    assert arrow_uri("s3a://bucket/a/b.bin") == "s3://bucket/a/b.bin"
    assert arrow_uri("file:/a/b.bin") == arrow_uri("file:///a/b.bin") == "file:///a/b.bin"
    assert arrow_uri("hdfs://host:8020/a") == "hdfs://host:8020/a"


@pytest.mark.parametrize("block_bytes", [2, 6, 4096])
def test_token_files_are_stitched_across_blocks(spark, scratch, block_bytes):
    rng = np.random.default_rng(1)
    files = {"one.bin": [5, 2, 2, 7, 8, 9, 2], "open.bin": [3, 2, 4, 513, 4], "empty.bin": [], "end.bin": [2],
             "long.bin": rng.integers(0, 30, 700).tolist()}
    os.makedirs(f"{scratch}/tokens")
    expected = set()
    for name, ids in files.items():
        np.array(ids, "<u2").tofile(f"{scratch}/tokens/{name}")
        start = number = 0
        for place, i in enumerate([*ids, None]):
            if i == 2 or (i is None and place > start):
                expected.add((name, number, start, place - start, i == 2))
                start, number = place + 1, number + 1
    found = scan_documents(spark, f"{scratch}/tokens", 2, block_bytes=block_bytes).collect()
    assert {(r.file.rpartition("/")[2], r.document, r.start, r.n_tokens, r.ended) for r in found} == expected
    assert len(found) == len(expected)


def test_vector_search_recall_and_ties(spark, medium_dir):
    vectors = read_table(spark, medium_dir, "embeddings")
    rows = vectors.collect()
    ids, x = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)
    found = defaultdict(list)
    for r in vector_search.nearest_embeddings(spark, medium_dir).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    hits = 0
    for q in np.flatnonzero(ids % 100 == 0):
        distance = np.sqrt(((x - x[q]) ** 2).sum(1))
        best = [ids[i] for i in np.lexsort((ids, distance)) if i != q][:10]
        hits += len(set(best) & {v for v, _ in found[ids[q]]})
        assert [s for _, s in found[ids[q]]] == sorted(s for _, s in found[ids[q]])
    assert hits >= 0.9 * 10 * np.count_nonzero(ids % 100 == 0)
    odd = [(i, [1.0, 0.0]) for i in range(30)] + [(30, [0.0, 0.0]), (31, None), (32, [float("nan"), 1.0]), (33, [None, 1.0]), (34, [2.0, 0.0]), (35, [1.0])]
    table = spark.createDataFrame(odd, "vec_id long, embedding array<float>")
    near = vector_search.search(table, table.where("vec_id in (0, 29, 30, 34)")).orderBy("query_id", "rank").collect()
    by = {q: [(r["rank"], r.vec_id) for r in near if r.query_id == q] for q in (0, 29, 30, 34)}
    assert by[0] == [(k, k) for k in range(1, 11)] and by[29] == by[34] == [(k + 1, k) for k in range(10)] and not by[30]
    few = table.where("vec_id in (0, 1, 34)")
    assert vector_search.search(few.union(few), few).count() == 6
    assert vector_search.search(few, table.where("vec_id = 35")).count() == 0
    assert vector_search.search(table.limit(0), table.limit(0)).count() == 0


def test_pipeline_stages_keep_their_promises(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    columns, count = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir).checkpoint()
        assert docs.columns == columns, name
        assert 0 < docs.count() <= 3 * count
        assert docs.where(F.length("text") != F.col("n_chars")).count() == 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    assert packed.where("piece = 0").count() == docs.count()


def test_packed_pieces_hold_their_documents_token_ids(spark):
    texts = [*ODD_TEXTS, prose(1, 2500), *(prose(i, 40) for i in range(20))]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = defaultdict(list)
    for r in corpus_pipeline.pack_sequences(spark, documents(spark, texts), "").orderBy("doc_id", "piece").collect():
        assert len(r.ids) == r.length
        found[r.doc_id] += r.ids
    assert found == {i: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2] for i, text in enumerate(texts)}
