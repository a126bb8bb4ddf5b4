"""Token alignment against a brute-force version over byte ranges."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from corank.llm import token_alignment as ta
from tests.llm.rows import ODD_TEXTS, documents, prose

FIELDS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def spans(tokens):
    end = 0
    for token, data in tokens:
        yield token, end, end + len(data)
        end += len(data)


def brute(texts):
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    # The byte-level vocabulary writes each byte as one printable character.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
    rows = []
    for text in texts:
        a = [(i, bytes(letters[c] for c in first.id_to_token(i))) for i in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = []
        for i in second.encode(text or ""):
            piece = second.id_to_piece(i)
            b.append((i, bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()))
        spelled = (" " + (text or "")).encode()
        if not text or b"".join(d for _, d in a) != spelled or b"".join(d for _, d in b) != spelled:
            rows.append(None)
            continue
        a, b = list(spans(a)), list(spans(b))
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        groups, start = [], 0
        for cut in sorted({e for _, _, e in a} & {f for _, _, f in b}):
            sides = [",".join(str(i) for i, s, _ in side if start <= s < cut) for side in (a, b)]
            groups.append("|".join(sides))
            start = cut
        rows.append((len(a), len(b), groups, links))
    counts = Counter(pair for row in rows if row for pair in set(row[3]))
    best = {}
    for (i, _), n in counts.items():
        best[i] = max(best.get(i, 0), n)
    for row in rows:
        if row is None:
            yield (0, 0, 0, 0, 0, 0, ""), ""
            continue
        n_a, n_b, groups, links = row
        joined = ";".join(groups)
        yield (
            n_a, n_b, len(groups), len(links), sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links),
            hashlib.sha256(joined.encode()).hexdigest(),
        ), joined


TEXTS = [
    *(prose(i, 40) for i in range(12)), "The internationalisation of naïve façades, isn't it?", "  wide  gaps \n\n and\ttabs ",
    "12,345.678 = 日本語のテキスト 🙂🙂", "x <|endoftext|> </s> <unk> <0x41> y", "a▁b", "é ﬁ １ \x00  ", " ", "The the the", *ODD_TEXTS,
]


@pytest.mark.parametrize(("windows", "pairs"), [(300_000, 8_000_000), (3, 0)])
def test_alignment_equals_brute_force(spark, monkeypatch, windows, pairs):
    monkeypatch.setattr(ta, "REMEMBERED_WINDOWS", windows)
    monkeypatch.setattr(ta, "CHUNK_BYTES", 20 * windows)
    monkeypatch.setattr(ta, "MAX_PAIRS", pairs)
    docs = documents(spark, [*TEXTS, TEXTS[0]]).withColumnRenamed("key", "number")
    found = ta.align_corpus(docs, os.environ["TOKENIZER_DIR"]).orderBy("doc_id").collect()
    expected = [row for row, _ in brute([*TEXTS, TEXTS[0]])]
    assert [tuple(r[f] for f in FIELDS) for r in found] == expected
    assert {(r.row, r.number, r.start) for r in found} == {("x", 7, 7)}
    assert sum(r[0] > 0 for r in expected) > 15


def test_groups_are_the_ids_of_both_vocabularies(spark):
    found = ta.token_groups(documents(spark, TEXTS), os.environ["TOKENIZER_DIR"]).orderBy("doc_id").collect()
    assert [r.groups for r in found] == [joined for _, joined in brute(TEXTS)]


def test_very_long_texts_and_no_rows(spark):
    folder = os.environ["TOKENIZER_DIR"]
    docs = documents(spark, [" " * 300_000, "ab" * 500_000, "a b " * 200_000])
    assert all(r.n_links > 1000 for r in ta.align_corpus(docs, folder).collect())
    assert ta.align_corpus(docs.limit(0), folder).count() == 0


def test_registered_query_on_odd_tables(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()
    docs = [d for d in docs if len(d.text or "") < 3000]
    found = {r.doc_id: r for r in ta.aligned_documents(spark, odd_dir).collect()}
    for d, (row, _) in zip(docs[:150], brute([d.text for d in docs[:150]])):
        r = found[d.doc_id]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups_sha256) == (*row[:4], row[6])
        assert r.n_best <= r.n_links <= r.count_sum
