"""Byte-pair encoding against the library that the ranks are made for, and exact round trips. All texts are made up."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken

from sublake.llm import byte_pairs, queries

ODD = ["'s", "'re", "don't", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "!", "12", "é", "中文", "<|endoftext|>", "🙂", "the", "ing", "x" * 50, "ab" * 30]


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def mine(ranks):
    with open(ranks, "rb") as f:
        return byte_pairs.BytePairs(f.read(), byte_pairs.ENGLISH_PATTERN)


@pytest.fixture(scope="module")
def library(mine):
    return tiktoken.Encoding("own", pat_str=byte_pairs.ENGLISH_PATTERN, mergeable_ranks=mine.ranks, special_tokens={})


def encoded(mine, texts):
    return [np.frombuffer(ids, "<u4").tolist() for ids in mine.encode(texts)]


@pytest.mark.parametrize("window", [3, 11, 1 << 20])
def test_ids_equal_the_library_whatever_the_window(mine, library, monkeypatch, window):
    monkeypatch.setattr(byte_pairs, "WINDOW", window)
    rng = random.Random(window)
    texts = ["", *("".join(rng.choice(ODD) for _ in range(rng.randrange(40))) for _ in range(1500))]
    mine.known.clear()
    assert encoded(mine, texts) == [library.encode_ordinary(t) for t in texts]


@pytest.mark.parametrize("limit", [1, byte_pairs.LONG_WORD])
def test_long_words_merge_alike_in_a_matrix_and_a_heap(mine, library, monkeypatch, limit):
    monkeypatch.setattr(byte_pairs, "LONG_WORD", limit)
    mine.known.clear()
    rng = random.Random(3)
    words = ["x" * 2500, "ab" * 700, "".join(rng.choice("theabcd") for _ in range(3000)), " " * 900 + "a", "!" * 777]
    words += ["".join(rng.choice("theingas") for _ in range(rng.randrange(2, 30))) for _ in range(500)]
    assert encoded(mine, words) == [library.encode_ordinary(w) for w in words]


def test_documents_round_trip(spark, ranks, library):
    rng = random.Random(5)
    texts = [None, "", "a", "a", "word " * 5000, *("".join(rng.choice(ODD) for _ in range(60)) for _ in range(40))]
    docs = spark.createDataFrame([(i // 2, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, tokens string").repartition(3)
    out = byte_pairs.decode_ids(byte_pairs.encode_texts(docs, ranks), ranks).collect()
    assert sorted((r.doc_id, r.text or "", r.tokens) for r in out) == sorted((i // 2, t or "", "kept") for i, t in enumerate(texts))
    for r in out:
        assert r.ids == library.encode_ordinary(r.text or "") and bytes(r.decoded) == (r.text or "").encode()
    assert byte_pairs.encode_texts(docs.limit(0), ranks).count() == 0


def test_digests_of_encoded_documents(spark, small, library):
    import hashlib

    sha = lambda data: hashlib.sha256(data).hexdigest()
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    out = queries.encoded_documents(spark, small).collect()
    assert len(out) == len(texts)
    for r in out:
        ids = library.encode_ordinary(texts[r.doc_id])
        assert (r.n_tokens, r.ids_sha256) == (len(ids), sha(" ".join(map(str, ids)).encode()))
        assert r.decoded_sha256 == sha(texts[r.doc_id].encode())
