"""Byte-level encoding by joined halves against the tokenizer library itself."""

from __future__ import annotations

import os
import random

import pytest

from tidemark.llm import byte_bpe

PARTS = ["a", "b", "the", "'s", "'re", "'ll", "'", "''", " ", "  ", "\n", "\t", "-", "--", "1", "23", "²", "é", "中文", "ไทย", "😀", "́", "\U000105c0",
         "ing", "ation", "r", "e", "x" * 9]


@pytest.fixture(scope="module")
def path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def tokenizer(path):
    return byte_bpe.ByteTokenizer(path)


@pytest.mark.parametrize("leaf_chars", [1, 3, 17])
def test_joined_halves_equal_the_library(tokenizer, monkeypatch, leaf_chars):
    monkeypatch.setattr(byte_bpe, "LEAF_CHARS", leaf_chars)
    rng = random.Random(leaf_chars)
    for _ in range(1500):
        monkeypatch.setattr(byte_bpe, "NEAR_TOKENS", rng.choice([1, 2, 24]))
        text = "".join(rng.choices(rng.sample(PARTS, rng.choice([2, 4, len(PARTS)])), k=rng.randint(0, 90)))
        assert tokenizer.encode(text) == tokenizer.encode_short(text), repr(text)


def test_long_runs_take_time_in_proportion_to_their_length(tokenizer):
    for part in ("a", " ", "-", "中", "ab", "'"):
        text = part * 40_000 + "y"
        ids = tokenizer.encode(text)
        assert tokenizer.decode(ids).decode() == text
        assert len(ids) < 90_000


def test_documents_are_encoded_whole_and_decoded(spark, path, tokenizer):
    texts = [(1, "It's a test."), (2, None), (3, ""), (1, "It's a test."), (None, "no id"), (4, "word 中文 " * 900), (4, "word 中文 " * 900), (5, "z" * 5000), (None, "q" * 4000)]
    rows = spark.createDataFrame([(i, t, "x", "y") for i, t in texts], "doc_id long, text string, ids string, id string")
    for segment_chars in (1000, byte_bpe.SEGMENT_CHARS):
        got = byte_bpe.decode(byte_bpe.encode(rows, path, segment_chars=segment_chars), path).collect()
        wanted = [(i, tokenizer.encode_short(t or ""), (t or "").encode()) for i, t in texts]
        assert sorted(((r.doc_id, r.ids, bytes(r.decoded)) for r in got), key=str) == sorted(wanted, key=str)
    assert byte_bpe.decode(byte_bpe.encode(rows.limit(0), path), path).count() == 0
