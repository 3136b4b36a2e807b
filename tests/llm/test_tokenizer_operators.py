"""Token counts and token alignment against the tokenizer libraries and a plain walk over tokens."""

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from strata.llm import queries, token_alignment, token_counts

PIECES = ["a", "b", " ", "  ", "\n", "\r", "=", "é", "語", "中文", "▁", "🙂", "</s>", "<0x0A>", "<|endoftext|>", "　", "\xa0", "the", "ing", "\t", "\x00", "ﬁ", "12", ";", "'s"]


@pytest.fixture(scope="module")
def files():
    return queries.tokenizer_file("byte_bpe_50k.json"), queries.tokenizer_file("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def texts():
    """Random texts of awkward pieces, then runs, one very long word and one very long text, all made up for the test."""
    rnd = random.Random(3)
    odd = ["".join(rnd.choices(PIECES, k=rnd.randint(1, 50))) for _ in range(400)]
    runs = [char * n + end for char in " =a\n" for n in (1, 2, 15, 16, 17, 40, 300) for end in ("", "x")]
    letters = "".join(rnd.choices("abcdefghij", k=20_000))
    return [None, "", "same", "same", *odd, *runs, letters, "\n" + letters, "some more words \n" * 200_000]


def test_token_counts_equal_the_library(spark, files, texts):
    model = sentencepiece.SentencePieceProcessor(model_file=files[1])
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("doc_id", "text", "doc_id as N_tokens", "'kept' as _text")
    got = token_counts.token_counts(rows, files[1])
    assert got.columns == ["doc_id", "text", "_text", "n_tokens"]
    assert {r.doc_id: r.n_tokens for r in got.collect()} == {i: len(model.encode(text or "")) for i, text in enumerate(texts)}


def test_sections_cut_nothing_but_words_apart():
    text = " " + "word  other\n next " * 50
    parts = list(token_counts.sections(text, 20))
    assert "".join(parts) == text and len(parts) > 10
    assert all(part[0] == " " and not before[-1].isspace() for before, part in zip(parts, parts[1:]))


def test_models_with_pieces_across_words_are_refused(files, monkeypatch):
    monkeypatch.setattr(sentencepiece.SentencePieceProcessor, "id_to_piece", lambda self, i: f"a▁{i}")
    with pytest.raises(ValueError, match="cross"):
        token_counts.PieceCounter(files[1])


def plain_alignment(files, texts):
    """Walk over both token lists of every text; count pairs of all texts afterwards."""
    a_model, b_model = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a_model.encode_special_tokens = True
    a_bytes = token_alignment.tokenizer_pair(*files).a_bytes
    b_bytes = lambda i: bytes([int(b_model.id_to_piece(i)[3:5], 16)]) if b_model.is_byte(i) else b_model.id_to_piece(i).replace("▁", " ").encode()
    found, pairs = [], Counter()
    for text in texts:
        a, b = a_model.encode(" " + (text or ""), add_special_tokens=False).ids, b_model.encode(text or "")
        if not text or b"".join(map(b_bytes, b)) != (" " + text).encode():
            found.append(None)
            continue
        links, groups, i, j = [], [([], [])], 0, 0
        a_end, b_end = len(a_bytes[a[0]]), len(b_bytes(b[0]))
        groups[0][0].append(a[0]), groups[0][1].append(b[0])
        while True:
            links.append((a[i], b[j]))
            next_a, next_b = a_end <= b_end, b_end <= a_end
            if next_a and next_b:
                if i + 1 == len(a):
                    break
                groups.append(([], []))
            if next_a:
                i += 1
                a_end += len(a_bytes[a[i]])
                groups[-1][0].append(a[i])
            if next_b:
                j += 1
                b_end += len(b_bytes(b[j]))
                groups[-1][1].append(b[j])
        pairs.update(links)
        found.append((len(a), len(b), groups, links))
    most = {}
    for (_, b), n in pairs.items():
        most[b] = max(most.get(b, 0), n)
    for i, one in enumerate(found):
        if one is None:
            yield i, 0, 0, 0, 0, 0, 0, ""
        else:
            written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in one[2])
            yield (i, one[0], one[1], len(one[2]), len(one[3]), sum(pairs[p] == most[p[1]] for p in one[3]), sum(pairs[p] for p in one[3]),
                   hashlib.sha256(written.encode()).hexdigest())


def test_alignment_equals_a_walk_over_the_tokens(spark, files, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("doc_id", "text", "1 as row", "2 as n_a")
    aligned = token_alignment.aligned_texts(rows, *files)
    pairs = token_alignment.pair_counts(aligned, *files)
    got = token_alignment.with_pair_counts(aligned, pairs, *files)
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted(map(tuple, got.collect())) == list(plain_alignment(files, texts))


def test_tables_without_rows_align_and_count_to_nothing(spark, files):
    none = spark.createDataFrame([], "doc_id long, text string")
    aligned = token_alignment.aligned_texts(none, *files)
    assert token_alignment.with_pair_counts(aligned, token_alignment.pair_counts(aligned, *files), *files).collect() == []
    assert token_counts.token_counts(none, files[1]).collect() == []


def test_documents_over_the_limit_are_marked(spark, tmp_path):
    spark.createDataFrame([(1, "a b c"), (2, None), (3, "é")], "doc_id long, text string").write.parquet(os.path.join(tmp_path, "documents.parquet"))
    assert sorted(map(tuple, queries.counted_documents(spark, str(tmp_path), limit=2).collect())) == [(1, 5, 3, True), (2, 0, 0, False), (3, 2, 1, False)]
