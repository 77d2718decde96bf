"""Tokenizers get little text at once, whatever comes in."""

from __future__ import annotations

import os

from sublake.llm.tokens import Encoder


def new_encoder() -> Encoder:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as f:
        return Encoder(f.read(), "json")


def test_a_tokenizer_gets_little_text_at_once():
    encoder = new_encoder()
    given, encode = [], encoder.encode
    encoder.encode = lambda texts: given.append(sum(map(len, texts))) or encode(texts)
    # Made-up words, all different, so that none is remembered.
    texts = [" ".join(f"w{n}" for n in range(k, k + 50_000)) for k in (100_000, 150_000)]
    assert len(list(encoder.packed(texts))) == 2
    assert sum(given) > 600_000 and max(given) <= 300_000


def test_few_pieces_are_remembered_however_many_there_are():
    encoder = new_encoder()
    # Made-up words, all different.
    texts = [" ".join(f"w{n}" for n in range(k, k + 20_000)) for k in range(100_000, 600_000, 20_000)]
    most = 0
    for ids in encoder.packed(texts):
        assert ids
        most = max(most, len(encoder.known))
    assert most <= 300_000
