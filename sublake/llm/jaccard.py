"""Find documents whose five-word shingles overlap (Jaccard 0.8 or more).

Documents with the same shingles form one text. Texts that agree in a band of
MinHash values become candidates. Inside each group of candidates MinHash values
are compared a few at a time; a pair is dropped once the posterior probability
that it reaches the threshold falls below a tolerance, and the pairs that
remain are verified on all their shingles. Links are counted where they are
found, so the pairs of a large family of copies are never written out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sublake.llm.frames import join_small, map_batches, materialise
from sublake.operators.components import connected_components

SIMILARITY = 0.8
SHINGLE_WORDS = 5
BANDS, ROWS = 42, 6
"""A pair at the threshold misses every band with a probability of 3 in a million."""

STEP = 36
"""MinHash values compared before each decision."""

TOLERANCE = 1e-6
BLOCK = 4096
"""Texts of one candidate group compared in one task; larger groups are compared block by block."""

PART_BYTES = 1 << 20
"""Text bytes hashed at once; each of them takes tens of bytes of memory meanwhile."""

MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9))
_RANDOM = np.random.default_rng(7)
FACTORS = _RANDOM.integers(0, 1 << 31, BANDS * ROWS, np.uint32) * np.uint32(2) + np.uint32(1)
MASKS = _RANDOM.integers(0, 1 << 32, BANDS * ROWS, np.uint32)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * MIX[0]
    return (x ^ (x >> np.uint64(29))) * MIX[1]


@cache
def powers() -> np.ndarray:
    """A factor for each place of a byte in its word; they repeat in very long words."""
    return np.cumprod(np.full(4096, 0x100000001B3, np.uint64), dtype=np.uint64)


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of every run of five words, without regard to case.

    A text with fewer words has one hash for all of them; an empty one has a hash too.
    """
    data = [t.lower().encode("utf-8", "replace") for t in texts]
    # One byte after each text ends its last word.
    b = np.frombuffer(b"\n".join(data) + b"\n", np.uint8)
    inside = b > 32
    starts = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
    ends = np.flatnonzero(inside & ~np.concatenate((inside[1:], [False]))) + 1
    out: list[np.ndarray] = []
    words = np.zeros(0, np.uint64)
    if len(starts):
        place = np.arange(len(b)) - np.repeat(starts, np.diff(np.append(starts, len(b))))[: len(b)] if starts[0] == 0 else None
        if place is None:
            place = np.arange(len(b)) - np.concatenate((np.zeros(starts[0], np.int64), np.repeat(starts, np.diff(np.append(starts, len(b))))))
        value = np.where(inside, (b.astype(np.uint64) + np.uint64(1)) * powers()[place & 4095], 0)
        words = mixed(np.add.reduceat(value, starts) + (ends - starts).astype(np.uint64))
    bounds = np.searchsorted(starts, np.cumsum([0, *(len(d) + 1 for d in data)]))
    runs = words.copy()
    for k in range(1, SHINGLE_WORDS):
        runs[:-k] = mixed(runs[:-k] * MIX[0] + words[k:]) if len(words) > k else runs[:-k]
    for first, last in zip(bounds[:-1], bounds[1:], strict=True):
        if last - first >= SHINGLE_WORDS:
            out.append(np.unique(runs[first : last - SHINGLE_WORDS + 1]))
        else:
            out.append(np.array([xxhash.xxh3_64_intdigest(words[first:last].tobytes())], np.uint64))
    return out


def minhashes(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``BANDS * ROWS`` MinHash values for each set."""
    starts = np.cumsum([0, *map(len, sets)])[:-1]
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    return np.stack([np.minimum.reduceat((values ^ m) * f, starts) for f, m in zip(FACTORS, MASKS, strict=True)], axis=1)


@cache
def least_matches(compared: int) -> int:
    """Fewest matches among so many values that leave a pair a chance.

    With a uniform prior the similarity follows a beta distribution after the
    comparison; its mass above the threshold is summed on a grid.
    """
    s = (np.arange(4000) + 0.5) / 4000
    for matches in range(compared + 1):
        density = matches * np.log(s) + (compared - matches) * np.log1p(-s)
        density = np.exp(density - density.max())
        if density[s >= SIMILARITY].sum() >= TOLERANCE * density.sum():
            return matches
    return compared


def candidate_pairs(a: np.ndarray, b: np.ndarray, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the pairs that survive every incremental comparison."""
    found = []
    for top in range(0, len(a), 512):
        part = a[top : top + 512]
        alike = np.zeros((len(part), len(b)), np.uint8)
        for k in range(STEP):
            alike += part[:, k, None] == b[None, :, k]
        keep = alike >= least_matches(STEP)
        i, j = np.nonzero(np.triu(keep, top + 1) if same else keep)
        matches = alike[i, j].astype(np.int64)
        for done in range(STEP, a.shape[1], STEP):
            matches += np.concatenate(
                [(part[i[p : p + 65536], done : done + STEP] == b[j[p : p + 65536], done : done + STEP]).sum(axis=1) for p in range(0, len(i), 65536)]
                or [matches]
            )
            keep = matches >= least_matches(done + STEP)
            i, j, matches = i[keep], j[keep], matches[keep]
        found.append((i + top, j))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def verified(i: np.ndarray, j: np.ndarray, a: list[np.ndarray], b: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
    """For each row of ``a`` its true partners in ``b``: overlaps counted over all shingles."""
    sizes = np.array([len(s) for s in b])
    shingles, number = np.unique(np.concatenate(b), return_inverse=True)
    order = np.argsort(number, kind="stable")
    holders = np.repeat(np.arange(len(b)), sizes)[order]
    first = np.concatenate(([0], np.cumsum(np.bincount(number, minlength=len(shingles)))))
    by_row = np.argsort(i, kind="stable")
    rows, at = np.unique(i[by_row], return_index=True)
    for row, partners in zip(rows.tolist(), np.split(j[by_row], at[1:]), strict=True):
        own = a[row]
        place = np.minimum(np.searchsorted(shingles, own), len(shingles) - 1)
        place = place[shingles[place] == own]
        common = np.bincount(np.concatenate([holders[first[p] : first[p + 1]] for p in place] or [holders[:0]]), minlength=len(b))[partners]
        yield row, partners[common >= SIMILARITY * (len(own) + sizes[partners] - common) - 1e-9]


def count_links(left: pa.Table, right: pa.Table | None) -> pa.Table:
    """Links of every text in one or two blocks, and the smallest text it is connected to here."""

    def read(t):
        return (
            t.column("text").to_numpy(),
            np.stack([np.frombuffer(v, np.uint32) for v in t.column("hashes").to_pylist()]),
            [np.frombuffer(v, np.uint64) for v in t.column("shingles").to_pylist()],
        )

    names, hashes, sets = read(left)
    more, more_hashes, more_sets = (names, hashes, sets) if right is None else read(right)
    offset = 0 if right is None else len(names)
    everyone = names if right is None else np.concatenate((names, more))
    links, label = np.zeros(len(everyone), np.int64), everyone.copy()
    i, j = candidate_pairs(hashes, more_hashes, right is None)
    if len(i):
        for row, partners in verified(i, j, sets, more_sets):
            if len(partners):
                links[row] += len(partners)
                links[partners + offset] += 1
                joined = np.unique(np.append(label[partners + offset], label[row]))
                if len(joined) > 1:
                    label[np.isin(label, joined)] = joined[0]
    return pa.table({"text": everyone, "links": links, "label": label})


def small_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches cut between texts (column 1) after about ``PART_BYTES`` each."""
    for b in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(b.column(1)), 0).to_numpy())
        cuts = [0, *(np.flatnonzero(np.diff(ends // PART_BYTES)) + 1).tolist(), b.num_rows]
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            yield b.slice(start, end - start)


def texts_and_bands(docs: DataFrame) -> DataFrame:
    """``doc``, ``text`` (a number for its shingle set) and the hashes of its MinHash bands."""

    def read(batches):
        for b in small_parts(batches):
            sets = shingle_sets(b.column(1).to_pylist()) if b.num_rows else []
            if not sets:
                continue
            names = pa.array([xxhash.xxh3_64_intdigest(s.tobytes()) >> 1 for s in sets], pa.int64())
            rows = minhashes(sets).reshape(-1, BANDS, ROWS).astype(np.uint64)
            bands = np.full(rows.shape[:2], 1, np.uint64) * np.arange(1, BANDS + 1, dtype=np.uint64)
            for k in range(ROWS):
                bands = mixed(bands * MIX[0] + rows[:, :, k])
            lists = pa.FixedSizeListArray.from_arrays(pa.array(bands.view(np.int64).ravel()), BANDS).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([b.column(0), names, lists], ["doc", "text", "bands"])

    kind = docs.schema["doc"].dataType.simpleString()
    return map_batches(docs, read, f"doc {kind}, text long, bands array<long>")


def link_texts(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Compare the texts of each candidate group; a row for each text and block pair."""

    def read(batches):
        for b in small_parts(batches):
            if b.num_rows:
                sets = shingle_sets(b.column(1).to_pylist())
                columns = [pa.array([v.tobytes() for v in x], pa.binary()) for x in (minhashes(sets), sets)]
                yield pa.RecordBatch.from_arrays([b.column(2), b.column(3), b.column(4), *columns], ["text", "group", "blocks", "hashes", "shingles"])

    chosen = join_small(docs, groups, ["doc"]).dropDuplicates(["text"]).select("doc", "body", "text", "group", "blocks")
    sets = map_batches(chosen, read, "text long, group long, blocks int, hashes binary, shingles binary")
    own = F.pmod(F.xxhash64("text"), "blocks").cast("int")
    dealt = sets.withColumn("block", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")})

    def compare(table: pa.Table) -> pa.Table:
        i, j = table.column("i")[0].as_py(), table.column("j")[0].as_py()
        if i == j:
            return count_links(table, None)
        block = table.column("block").to_numpy()
        parts = [table.filter(pa.array(block == n)) for n in (i, j)]
        return count_links(*parts) if all(p.num_rows for p in parts) else count_links(table, None).slice(0, 0)

    return dealt.groupBy("group", "i", "j").applyInArrow(compare, "text long, links long, label long")


def similar_documents(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: key, ``class_id``, ``n_copies`` and ``n_links``.

    ``class_id`` is the smallest key among all documents that links connect.
    ``n_copies`` counts the documents with the same shingles, this one
    included; ``n_links`` counts the other texts that are similar to this one.
    Null and empty texts are copies of each other.
    """
    own = docs.select(F.col(key).alias("doc"), F.coalesce(text, F.lit("")).alias("body"))
    found = materialise(texts_and_bands(own), "minhash-bands")
    texts = found.groupBy("text").agg(F.min("doc").alias("doc"), F.count("*").alias("n_copies"), F.first("bands").alias("bands"))
    bands = materialise(texts.select("text", F.explode("bands").alias("band")), "bands")
    shared = bands.join(bands.groupBy("band").agg(F.min("text").alias("least"), F.count("*").alias("n")).where("n > 1"), "band")
    groups = materialise(connected_components(shared, "text", "least").toDF("text", "group"), "candidate-groups")
    sizes = groups.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    named = groups.join(sizes, "group").join(texts.select("text", "doc"), "text")
    compared = materialise(link_texts(own, materialise(named, "candidate-texts")), "links")
    links = compared.groupBy("text").agg(F.sum("links").alias("n_links"))
    classes = connected_components(compared.where("text <> label"), "text", "label").toDF("text", "class")
    joined = (
        found.groupBy("text").agg(F.min("doc").alias("least"), F.count("*").alias("n_copies"))
        .join(links, "text", "left").join(classes, "text", "left").withColumn("class", F.coalesce("class", "text"))
    )
    joined = materialise(joined, "texts")
    least = joined.groupBy("class").agg(F.min("least").alias("class_id"))
    per_text = joined.join(least, "class").select("text", "class_id", "n_copies", F.coalesce("n_links", F.lit(0)).alias("n_links"))
    return found.select("doc", "text").join(per_text, "text").select(F.col("doc").alias(key), "class_id", "n_copies", "n_links")
