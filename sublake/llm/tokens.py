"""Token counts and token ids of whole texts, with public tokenizer files.

Texts are cut at safe boundaries, places where the tokenizer starts a new
piece whatever stands on either side. Words repeat, so each worker encodes
a distinct piece once and remembers its ids; a text of any length is then
the join of its pieces. Tokenizers without such boundaries encode whole texts.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sublake.llm.frames import map_batches

LETTERS = "0-9A-Za-zÀ-ÖØ-öø-ɏ"
SPACES = "\\t-\\r "
MARKS = "\\x00-\\x08\\x0e-\\x1f!-/:-@\\[-`{-\\x7f"

PIECES = re.compile(f"[{SPACES}]*[{MARKS}]*[{LETTERS}]+|[{SPACES}]*[{MARKS}]+|[{SPACES}]+")
"""Byte-level tokenizers never join a letter to a following mark or space, nor a mark to a space."""

OTHER = re.compile(f"[^{LETTERS}{SPACES}{MARKS}]")
WIDE_SPACES = SPACES + "\\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
WIDE_PIECES = re.compile(f"[{WIDE_SPACES}]*[^{WIDE_SPACES}]+|[{WIDE_SPACES}]+")
"""For texts with other characters: cuts only where white space follows something else."""

BATCH_PIECE_BYTES = 1 << 16
"""Text given to a tokenizer at once. What it returns takes far more memory than the ids."""
REMEMBERED = 1 << 18
"""Pieces a worker remembers, about 200 bytes each; beyond that it starts anew."""
REMEMBERED_LENGTH = 64


def safe_pieces(text: str) -> list[str]:
    """Cut a text where a byte-level tokenizer always starts a new piece."""
    return (WIDE_PIECES if OTHER.search(text) else PIECES).findall(text)


def balanced(texts: Iterable[str], limit: int = BATCH_PIECE_BYTES) -> Iterator[list[str]]:
    """Group texts into batches of about ``limit`` characters each."""
    batch, size = [], 0
    for t in texts:
        if batch and size + len(t) > limit:
            yield batch
            batch, size = [], 0
        batch.append(t)
        size += len(t)
    if batch:
        yield batch


class Encoder:
    """Ids of texts as packed little-endian unsigned 32-bit integers."""

    def __init__(self, content: bytes, kind: str):
        self.known: dict[str, bytes] = {}
        if kind == "model":
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_proto=content)
            self.encode = lambda texts: model.encode(texts, num_threads=1)
            self.cuts = False
            return
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(content.decode())
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.encode = lambda texts: [
            e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]
        rules = json.loads(content)
        first = rules.get("pre_tokenizer") or {}
        self.cuts = (
            first.get("type") == "ByteLevel"
            and first.get("use_regex", True)
            and not first.get("add_prefix_space")
            and not rules.get("normalizer")
            and all(
                re.fullmatch(r"<\|\w+\|>", a["content"]) and not (a["lstrip"] or a["rstrip"] or a["single_word"])
                for a in rules.get("added_tokens", [])
            )
        )
        # A special token's string must stay whole, so texts holding one are cut at white space only.
        self.special = [a["content"] for a in rules.get("added_tokens", [])]

    def packed(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text, in order."""
        if not self.cuts:
            for batch in balanced(texts):
                for ids in self.encode(batch):
                    yield np.asarray(ids, "<u4").tobytes()
            return
        for batch in balanced(texts, 4 * BATCH_PIECE_BYTES):
            cut = [
                WIDE_PIECES.findall(t) if any(s in t for s in self.special) else safe_pieces(t) for t in batch
            ]
            if len(self.known) > REMEMBERED:
                self.known.clear()
            fresh = set().union(*cut).difference(self.known)
            ids = {}
            for group in balanced(fresh):
                ids.update(zip(group, (np.asarray(i, "<u4").tobytes() for i in self.encode(group)), strict=True))
            long = [p for p in ids if len(p) > REMEMBERED_LENGTH]
            self.known.update(ids)
            for pieces in cut:
                yield b"".join(map(self.known.__getitem__, pieces))
            for p in long:
                del self.known[p]


_ENCODERS: dict[int, Encoder] = {}


def encoder(shared) -> Encoder:
    """This worker's encoder for a shared tokenizer; the last one used is kept."""
    content, kind, digest = shared.value
    if digest not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[digest] = Encoder(content, kind)
    return _ENCODERS[digest]


def share_tokenizer(spark, path: str):
    """Broadcast a tokenizer file (at most a few megabytes) to the workers."""
    with open(path, "rb") as f:
        content = f.read()
    return spark.sparkContext.broadcast((content, path.rpartition(".")[2], zlib.crc32(content)))


def count_tokens(docs: DataFrame, tokenizer_path: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: key, ``n_bytes`` and ``n_tokens`` of its whole text.

    Only lengths leave the workers. No special tokens are added, nothing
    is truncated. A null text counts as empty; repeated rows stay repeated.
    Other columns of ``docs`` are not read.
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer_path)

    def lengths(batches):
        for b in batches:
            texts = b.column(1).to_pylist()
            n = [len(ids) // 4 for ids in encoder(shared).packed(texts)]
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(2), pa.array(n, pa.int64())], ["key", "b", "n"])

    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = docs.select(F.col(key).alias("key"), whole.alias("t"), F.octet_length(whole).cast("long").alias("b"))
    kind = rows.schema["key"].dataType.simpleString()
    return map_batches(rows, lengths, f"key {kind}, b long, n long").toDF(key, "n_bytes", "n_tokens")


def token_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """Token ids of every document plus an end id, cut into pieces of at most ``capacity``.

    Columns: key, ``start`` (ids of the document before the piece),
    ``length``, ``ids`` (little-endian unsigned 32-bit integers) and
    ``doc_tokens``. A null or empty text is the end id alone.
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer_path)
    end, width = np.asarray([end_id], "<u4").tobytes(), 4 * capacity
    schema = pa.schema([("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("n", pa.int64())])

    def pieces(batches):
        for b in batches:
            rows, out = [], ([], [], [], [])
            for row, ids in enumerate(encoder(shared).packed(b.column(1).to_pylist())):
                ids += end
                for at in range(0, len(ids), width):
                    piece = ids[at : at + width]
                    rows.append(row)
                    for column, value in zip(out, (at // 4, len(piece) // 4, piece, len(ids) // 4), strict=True):
                        column.append(value)
            columns = [pa.array(c, f.type) for c, f in zip(out, schema, strict=True)]
            yield pa.RecordBatch.from_arrays([b.column(0).take(pa.array(rows, pa.int64())), *columns], ["key", *schema.names])

    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = docs.select(F.col(key).alias("key"), whole.alias("t"))
    kind = rows.schema["key"].dataType.simpleString()
    out = map_batches(rows, pieces, f"key {kind}, start long, length long, ids binary, n long")
    return out.toDF(key, "start", "length", "ids", "doc_tokens")
