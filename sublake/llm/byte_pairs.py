"""Encode texts with byte-level BPE ranks, and decode ids, many words at a time.

A text falls into the matches of a split pattern. Distinct matches of similar
length form the padded rows of a matrix of ids. In each round every row merges its
leftmost pair of minimum rank, and the row closes up over the gap. Ranks of
pairs come from a hash table of all pairs whose joined bytes have a rank. Words
repeat, so each worker encodes a word once and remembers its ids.
"""

from __future__ import annotations

import base64
import heapq
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sublake.llm.frames import map_batches, schema_with

ENGLISH_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""The split pattern that the published 50k vocabularies were made with. Its matches cover the whole text."""

ASCII_PATTERNS = {ENGLISH_PATTERN: r"'s|'t|'re|'ve|'m|'ll|'d| ?[a-zA-Z]+| ?[0-9]+| ?[^\sa-zA-Z0-9]+|\s+(?!\S)|\s+"}
"""For patterns with Unicode classes: one with the same matches in ASCII texts, which the standard library finds twice as fast."""

NO_RANK = np.int32(2**31 - 1)
PAD = -1
CELLS = 1 << 17
"""Ids in one matrix, few enough for a processor's cache; more words are merged in several."""

LONG_WORD = 4096
"""Bytes from which a word is merged with a heap: a matrix round passes over the whole row, so its work would grow with the square."""

WINDOW = 1 << 20
"""Characters split at once, so that a text's matches never all lie in memory."""

REMEMBERED = 1 << 18
REMEMBERED_LENGTH = 64


class PairRanks:
    """Open-addressing hash table from a pair of ids to the rank of their joined bytes, which is also its id."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.bits = max(4, (4 * len(pairs)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.ranks = np.full(1 << self.bits, NO_RANK, np.int32)
        keys, values = np.fromiter(pairs.keys(), np.int64, len(pairs)), np.fromiter(pairs.values(), np.int32, len(pairs))
        slots = self.slots(keys)
        while len(keys):
            free = self.keys[slots] == -1
            self.keys[slots[free]] = keys[free]
            placed = self.keys[slots] == keys
            self.ranks[slots[placed]] = values[placed]
            keys, values, slots = keys[~placed], values[~placed], (slots[~placed] + 1) & (len(self.keys) - 1)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of pairs; ``NO_RANK`` for pairs that never merge, padding included."""
        keys = ((left.astype(np.int64) << 32) | (right.astype(np.int64) & 0xFFFFFFFF)).ravel()
        slots = self.slots(keys)
        held = self.keys[slots]
        out = self.ranks[slots]
        open_ = np.flatnonzero((held != keys) & (held != -1))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & (len(self.keys) - 1)
            held, out[open_] = self.keys[slots[open_]], self.ranks[slots[open_]]
            open_ = open_[(held != keys[open_]) & (held != -1)]
        return out.reshape(left.shape)


class BytePairs:
    """Encoder and decoder for one file of ranks."""

    def __init__(self, content: bytes, pattern: str):
        self.ranks = {base64.b64decode(t): int(r) for t, r in (line.split() for line in content.splitlines() if line)}
        self.tokens = {r: t for t, r in self.ranks.items()}
        self.of_byte = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.split = regex.compile(pattern)
        self.split_ascii = re.compile(ASCII_PATTERNS[pattern], re.ASCII) if pattern in ASCII_PATTERNS else self.split
        self.known: dict[str, bytes] = {}

    @cached_property
    def pairs(self) -> PairRanks:
        """Built when first needed: decoding does without."""
        return PairRanks(self.ranks)

    def matches(self, text: str) -> Iterator[list[str]]:
        """The pattern's matches, in lists of bounded length.

        The end of a window can change its last two matches, so the next one starts with them.
        """
        split = self.split_ascii if text.isascii() else self.split
        at, width = 0, WINDOW
        while at + width < len(text):
            found = split.findall(text, at, at + width)[:-2]
            if found:
                yield found
                at += sum(map(len, found))
            else:
                width *= 2
        yield split.findall(text, at)

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        cut: list[tuple[int, list[str]]] = []
        out, size, sent = [b""] * len(texts), 0, 0
        for i, text in enumerate(texts):
            for words in self.matches(text):
                cut.append((i, words))
                size += len(text) if len(text) < WINDOW else WINDOW
                if size >= 2 * WINDOW:
                    self.join(cut, out)
                    cut, size = [], 0
                    yield from out[sent:i]
                    out[sent:i], sent = [b""] * (i - sent), i
        self.join(cut, out)
        yield from out[sent:]

    def join(self, cut: list[tuple[int, list[str]]], out: list[bytes]) -> None:
        """Encode words that are new together, so that their matrices are large, then append each text's ids."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        fresh = set().union(*(words for _, words in cut)).difference(self.known)
        self.known.update(self.encode_words(fresh))
        for i, words in cut:
            ids = b"".join(map(self.known.__getitem__, words))
            out[i] = out[i] + ids if out[i] else ids
        for word in fresh:
            if len(word) > REMEMBERED_LENGTH:
                del self.known[word]

    def encode_words(self, words: Iterable[str]) -> Iterator[tuple[str, bytes]]:
        """Each word with its packed ids."""
        by_width: dict[int, list[tuple[str, bytes]]] = {}
        for word in words:
            data = word.encode("utf-8", "replace")
            rank = self.ranks.get(data)
            if rank is not None:
                yield word, rank.to_bytes(4, "little")
            elif len(data) > LONG_WORD:
                yield word, self.merge_long(data)
            else:
                by_width.setdefault(1 << (len(data) - 1).bit_length(), []).append((word, data))
        for width, bucket in by_width.items():
            step = max(1, CELLS // width)
            for top in range(0, len(bucket), step):
                part = bucket[top : top + step]
                yield from zip((w for w, _ in part), self.merge([d for _, d in part], width), strict=True)

    def merge(self, rows: list[bytes], width: int) -> list[bytes]:
        """Merge all rows of a length bucket, one pair of each row a round."""
        lengths = np.fromiter(map(len, rows), np.int64, len(rows))
        ids = self.of_byte[np.frombuffer(b"".join(r.ljust(width, b"\0") for r in rows), np.uint8)].reshape(-1, width)
        ids[np.arange(width) >= lengths[:, None]] = PAD
        ranks = self.pairs.of(ids[:, :-1], ids[:, 1:])
        out: list[bytes] = [b""] * len(rows)
        row, merges = np.arange(len(rows)), 0
        while len(row):
            every = np.arange(len(row))
            at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(row), np.int64)
            best = ranks[every, at] if ranks.shape[1] else np.full(len(row), NO_RANK)
            done = best == NO_RANK
            if done.any():
                packed, whole = ids[done].astype("<i4").tobytes(), 4 * ids.shape[1]
                for k, (i, n) in enumerate(zip(row[done].tolist(), (lengths[row[done]] - merges).tolist(), strict=True)):
                    out[i] = packed[k * whole : k * whole + 4 * n]
                row, ids, ranks, at, best = row[~done], ids[~done], ranks[~done], at[~done], best[~done]
                every = np.arange(len(row))
            if not len(row):
                break
            merges += 1
            # The merged id takes the left place, and everything right of the pair moves up by one.
            ids[every, at] = best
            width = ids.shape[1] - 1
            stay = np.ones(ids.shape, bool)
            stay[every, at + 1] = False
            ids = ids[stay].reshape(-1, width)
            stay = np.ones(ranks.shape, bool)
            stay[every, np.minimum(at + 1, width - 1)] = False
            ranks = ranks[stay].reshape(-1, width - 1)
            if width > 1:
                for pair in (np.maximum(at - 1, 0), np.minimum(at, width - 2)):
                    ranks[every, pair] = self.pairs.of(ids[every, pair], ids[every, pair + 1])
        return out

    def merge_long(self, data: bytes) -> bytes:
        """The same merges for one very long word, taken from a heap of its pairs."""
        ids, end = self.of_byte[np.frombuffer(data, np.uint8)].tolist(), len(data)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        first = self.pairs.of(np.array(ids[:-1]), np.array(ids[1:])).tolist()
        heap = [(rank, i) for i, rank in enumerate(first) if rank != NO_RANK]
        heapq.heapify(heap)
        rank_at = [*first, int(NO_RANK)]
        join = lambda i, j: self.ranks.get(self.tokens[ids[i]] + self.tokens[ids[j]], int(NO_RANK))
        while heap:
            rank, i = heapq.heappop(heap)
            if rank_at[i] != rank:
                continue
            j = after[i]
            ids[i], rank_at[j], after[i] = rank, -1, after[j]
            if after[i] < end:
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0:
                    rank_at[k] = join(k, after[k]) if after[k] < end else int(NO_RANK)
                    if rank_at[k] != NO_RANK:
                        heapq.heappush(heap, (rank_at[k], k))
        return np.array([ids[i] for i in range(end) if rank_at[i] >= 0], "<u4").tobytes()

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


_CODERS: dict[int, BytePairs] = {}


def coder(shared) -> BytePairs:
    """This worker's coder for a shared file of ranks; the last one used is kept."""
    content, pattern, digest = shared.value
    if digest not in _CODERS:
        _CODERS.clear()
        _CODERS[digest] = BytePairs(content, pattern)
    return _CODERS[digest]


def share_ranks(spark, path: str, pattern: str):
    """Broadcast a file of ranks (about a megabyte) to the workers."""
    with open(path, "rb") as f:
        content = f.read()
    return spark.sparkContext.broadcast((content, pattern, zlib.crc32(content + pattern.encode())))


def encode_texts(docs: DataFrame, ranks_path: str, text: str = "text", ids: str = "ids", pattern: str = ENGLISH_PATTERN) -> DataFrame:
    """``docs`` with the token ids of their whole texts in a new column ``ids`` (array of int).

    Null and empty texts have no ids. Special tokens are not known: their strings
    are ordinary text. Every row is encoded, repeated ones too. ``ids`` must
    be a new column name. ``pattern`` must match every character of a text.
    """
    shared = share_ranks(docs.sparkSession, ranks_path, pattern)
    at = docs.columns.index(text)

    def step(batches):
        for b in batches:
            texts = [t or "" for t in b.column(at).to_pylist()]
            packed = list(coder(shared).encode(texts))
            ends = np.cumsum([0, *map(len, packed)]) // 4
            values = pa.array(np.frombuffer(b"".join(packed), "<i4"))
            yield pa.RecordBatch.from_arrays([*b.columns, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)], [*b.schema.names, ids])

    return map_batches(docs, step, schema_with(docs, f"`{ids}` array<int>"))


def decode_ids(encoded: DataFrame, ranks_path: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes that its ids stand for in a new column ``decoded``.

    Bytes, since ids can end inside a character. Null ids decode to null; an id
    that the file lacks is an error.
    """
    shared = share_ranks(encoded.sparkSession, ranks_path, ENGLISH_PATTERN)
    at = encoded.columns.index(ids)

    def step(batches):
        for b in batches:
            data = [None if row is None else coder(shared).decode(row) for row in b.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(data, pa.binary())], [*b.schema.names, decoded])

    return map_batches(encoded, step, schema_with(encoded, f"`{decoded}` binary"))
