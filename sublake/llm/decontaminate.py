"""Find benchmark passages in documents with one Aho-Corasick automaton.

Text is normalised to lower-case words joined by single spaces. Every run of
``window`` consecutive words of a benchmark item is a pattern (an item with
fewer words is one pattern), and a document is scanned once. Hits are mapped
back to character offsets of the original text.
"""

from __future__ import annotations

from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sublake.llm.frames import map_batches, materialise, text_bytes

WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
"""UTF-8 bytes of words, A-Z in lower case; all other bytes become spaces."""

BLOCK_BYTES = 4 << 20
"""Benchmark text in one automaton. A larger benchmark is scanned in several passes."""

HITS = "array<struct<item:string,first_word:int,words:int,start:int,end:int>>"


def words_of(text: str) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(WORDS).split()


class Passages:
    """The automaton over all windows of the given items."""

    def __init__(self, items: tuple[tuple[str | None, str], ...], window: int):
        import ahocorasick

        owners: dict[str, set[str]] = defaultdict(set)
        for item, text in items:
            words = words_of(text)
            for at in range(max(1, len(words) - window + 1) if words else 0):
                owners[self.joined(words[at : at + window])].add(item)
        self.automaton = ahocorasick.Automaton()
        for text, who in owners.items():
            self.automaton.add_word(text, (len(text), text.count(" ") - 1, tuple(who)))
        self.automaton.make_automaton()
        self.empty = not owners

    @staticmethod
    def joined(words: list[bytes]) -> str:
        """One character for each byte, with a space on both sides of every word."""
        return (b" " + b" ".join(words) + b" ").decode("latin-1")

    def hits(self, text: str) -> tuple[int, list[dict]]:
        """Number of words, and each item's maximal runs of hit words with character offsets."""
        words = words_of(text)
        if self.empty or not words:
            return len(words), []
        joined = self.joined(words)
        runs: dict[str | None, list[list[int]]] = defaultdict(list)
        found = list(self.automaton.iter(joined))
        if not found:
            return len(words), []
        spaces = np.flatnonzero(np.frombuffer(joined.encode("latin-1"), np.uint8) == 32)
        starts = np.searchsorted(spaces, [end - length + 1 for end, (length, _, _) in found])
        for first, (_, (_, n, who)) in sorted(zip(starts.tolist(), found, strict=True), key=lambda x: x[0]):
            for item in who:
                own = runs[item]
                if own and first <= own[-1][1]:
                    own[-1][1] = max(own[-1][1], first + n)
                else:
                    own.append([first, first + n])
        # Word bytes of the original: each run of them is one word; offsets count code points.
        original = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
        inside = np.concatenate(([False], np.frombuffer(WORDS, np.uint8)[original] != 32, [False]))
        edges = np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2)
        before = np.concatenate(([0], np.cumsum((original & 0xC0) != 0x80)))
        return len(words), [
            {"item": item, "first_word": a, "words": b - a, "start": int(before[edges[a, 0]]), "end": int(before[edges[b - 1, 1]])}
            for item, own in runs.items()
            for a, b in own
        ]


@lru_cache(maxsize=1)
def built(items: tuple[tuple[str | None, str], ...], window: int) -> Passages:
    """A worker keeps its last automaton for its next tasks."""
    return Passages(items, window)


def find_passages(
    docs: DataFrame, items: DataFrame, window: int = 13, text: str = "text", item_text: str = "text", item_key: str = "item_id"
) -> DataFrame:
    """``docs`` with ``n_words`` and ``hits``, the benchmark passages in each text.

    A hit gives the item (as a string), its first word and number of words,
    and character offsets into the original text. Null texts have no words;
    a null item key is kept as a null item. The benchmark is read in blocks
    of bounded size, nearly always one; each block is one scan.
    """
    spark = docs.sparkSession
    blocks = -(-text_bytes(items, item_text) // BLOCK_BYTES) or 1
    rows = items.select(F.col(item_key).cast("string").alias("k"), F.coalesce(item_text, F.lit("")).alias("t")).distinct()
    columns = docs.columns
    found = docs.select("*", F.lit(0).cast("long").alias("n_words_"), F.expr(f"cast(array() as {HITS})").alias("hits_"))
    where = columns.index(text)
    for block in range(blocks):
        part = rows.where(F.pmod(F.xxhash64("k", "t"), F.lit(blocks)) == block)
        shared = spark.sparkContext.broadcast(tuple(sorted(((r.k, r.t) for r in part.collect()), key=str)))

        def scan(batches, shared=shared):
            passages = built(shared.value, window)
            for b in batches:
                counts, hits = [], b.column(len(columns) + 1).to_pylist()
                for i, t in enumerate(b.column(where).to_pylist()):
                    n, new = passages.hits(t or "")
                    counts.append(n)
                    hits[i] = hits[i] + new
                added = [pa.array(counts, pa.int64()), pa.array(hits, b.schema.field(len(columns) + 1).type)]
                yield pa.RecordBatch.from_arrays([*b.columns[: len(columns)], *added], b.schema.names)

        found = map_batches(found, scan, found.schema)
        if blocks > 1:
            found = materialise(found, "passages")
    return found.toDF(*columns, "n_words", "hits")


def hit_words(hits: str = "hits"):
    """Number of distinct words that any hit covers.

    Runs are sorted by first word; each adds what lies past the runs before it.
    """
    return F.aggregate(
        F.array_sort(F.transform(hits, lambda h: F.struct(h.first_word.alias("a"), (h.first_word + h.words).alias("b")))),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("to")),
        lambda s, r: F.struct(
            (s.n + F.greatest(F.lit(0), r.b - F.greatest(r.a, s.to))).alias("n"), F.greatest(s.to, r.b).alias("to")
        ),
        lambda s: s.n.cast("long"),
    )


def is_contaminated(n_hit, n_words):
    """Benchmark passages make up at least a twentieth of the words."""
    return (n_hit > 0) & (20 * n_hit >= n_words)
