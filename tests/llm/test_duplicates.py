"""Repeated passages and near duplicates against brute-force versions."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from corank.llm import jaccard_join as jj
from corank.llm import substring_dedup as sd
from corank.llm.words import window_hashes, word_hashes
from tests.llm.rows import ODD_TEXTS, documents, prose


def passages():
    shared = prose(1, 60).split()
    texts = [prose(i, 80 + i) for i in range(10, 20)]
    texts += [" ".join(prose(i, i - 20).split() + shared[i % 7 :] + prose(-i, 9).split()) for i in range(21, 40)]
    looped = prose(3, 40)
    return [*texts, texts[0], looped + " " + looped, " ".join(shared[:35]), " ".join(shared[:34]), *ODD_TEXTS]


def covered(texts):
    words = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34))
    kept = []
    for w in words:
        gone = set()
        for i in range(len(w) - 34):
            if seen[tuple(w[i : i + 35])] > 1:
                gone.update(range(i, i + 35))
        kept.append((len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone)))
    return kept


def test_repeated_passages_equal_brute_force(spark):
    texts = passages()
    docs = documents(spark, texts)
    found = {r.doc_id: r for r in sd.remove_repeats(docs).collect()}
    assert len(found) == len(texts)
    for i, (n_words, n_removed, kept) in enumerate(covered(texts)):
        row = found[i]
        assert (row.n_words, row.n_removed, (row.text or "").encode().split()) == (n_words, n_removed, kept.split())
        assert (row.row, row.size, row.key) == ("x", 7, 7)
        if not n_removed:
            assert row.text == texts[i]


def test_repeated_rows_are_copies(spark):
    docs = documents(spark, [prose(1, 50)])
    assert [r.n_removed for r in sd.remove_repeats(docs.union(docs)).collect()] == [50, 50]
    assert sd.remove_repeats(docs.limit(0)).count() == 0


def test_cover_aligns_any_two_offsets():
    differences = {(a - b) % sd.PERIOD for a in sd.COVER for b in sd.COVER}
    assert differences == set(range(sd.PERIOD)) and sd.ANCHOR + sd.PERIOD - 1 == sd.WINDOW


@pytest.mark.parametrize("width", [1, 2, 5, 15, 35])
def test_window_hashes_tell_windows_apart(width):
    words = prose(5, 300).encode().split()
    hashes = window_hashes(word_hashes(words), width)
    windows = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
    assert len(hashes) == len(windows) and len(set(hashes.tolist())) == len(set(windows))
    assert len(dict(zip(windows, hashes.tolist()))) == len(set(zip(windows, hashes.tolist())))


def near_copies():
    texts = [prose(i, 120) for i in range(6)]
    for i in range(40):  # copies with ever more words changed, some just below the limit
        words = texts[i % 3].split()
        for k in range(i % 6):
            words[(k * 19 + i) % len(words)] = f"new{i}x{k}"
        texts.append(" ".join(words))
    return [*texts, texts[0].upper(), "a b c", "A b C", *ODD_TEXTS]


def brute_components(texts):
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return sets, group


@pytest.mark.parametrize("group_sets", [1000, 8])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, group_sets):
    monkeypatch.setattr(jj, "GROUP_SETS", group_sets)
    texts = near_copies()
    sets, group = brute_components(texts)
    assert len(set(group)) < len(texts) - 10
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jj.near_duplicates(documents(spark, texts)).collect()}
    assert found == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}
    kept = [r.doc_id for r in jj.one_per_group(documents(spark, texts).coalesce(1)).select("doc_id").collect()]
    assert sorted(group[i] for i in kept) == sorted(set(group))


def test_large_families_are_compared_in_small_tasks(spark, monkeypatch):
    monkeypatch.setattr(jj, "GROUP_SETS", 20)
    monkeypatch.setattr(jj, "GROUP_VISITORS", 40, raising=False)
    compare = jj.link_group

    def bounded(members, visitors):
        if members.num_rows > 80 or visitors.num_rows > 160:
            raise ValueError(f"{members.num_rows} sets and {visitors.num_rows} visitors in one task")
        return compare(members, visitors)

    monkeypatch.setattr(jj, "link_group", bounded)
    texts = []
    for i in range(600):  # copies of one text, the last ones only similar to some of the others
        words = prose(1, 150).split()
        for k in range(1 + i % 3 if i < 500 else 3 + i % 4):
            words[(k * 31 + i * 7) % len(words)] = f"new{i}x{k}"
        texts.append(" ".join(words))
    _, group = brute_components(texts)
    assert 1 < len(set(group)) < 200
    found = {r.doc_id: r.component_id for r in jj.near_duplicates(documents(spark, texts)).collect()}
    assert found == dict(enumerate(group))


def test_near_duplicates_of_nothing(spark):
    assert jj.near_duplicates(documents(spark, ["x"]).limit(0)).count() == 0
    same = documents(spark, ["same words here"])
    assert {r.component_id for r in jj.near_duplicates(same.union(same)).collect()} == {0}


def test_spare_shingles_bound_the_overlap():
    for size in range(1, 400):
        assert 100 * (size - jj.spare(size)) >= 80 * size > 100 * (size - jj.spare(size) - 1)
    assert np.array_equal(jj.shingles(b"B a"), jj.shingles(b"b\tA "))
