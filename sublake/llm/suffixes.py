"""Remove byte strings that already occur in an earlier document.

Repeats are found by sorting suffixes, one bucket at a time. A bucket holds the
suffixes whose first ``LENGTH`` bytes have the same smallest hash of ``GRAM``
bytes, so equal beginnings always meet; a hash that only one document has
cannot repeat and is left out before any text moves. In a bucket, suffixes are
sorted by their first ``LENGTH`` bytes. Where very many begin alike, they are
sorted by their first ``PERIOD`` bytes, and longer ties are resolved by ranks that
were computed once for a difference cover of the positions: for any two
suffixes there is an offset at which both positions are in the cover.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sublake.llm.frames import join_small, materialise, text_bytes
from sublake.session import ship_library

LENGTH = 50
GRAM = 24
PERIOD = 16
COVER = (0, 1, 2, 5, 8)
"""Every difference modulo ``PERIOD`` occurs between two of these."""

SLICE = 1 << 20
SHARD_BYTES = 8 << 20
HASH_BYTES = 128 << 20
"""Text sliced, held and hashed at a time; the numbers of shards and buckets follow from the corpus."""

SORTED = 1 << 18
"""Suffixes whose beginnings are copied out at once, which bounds the memory of a sort."""

FACTORS = [np.uint64(f) for f in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xBF58476D1CE4E5B9)]
LOW = np.uint64((1 << 40) - 1)
ROOT = np.uint64(0x100000001B3)


def words_at(data: np.ndarray, big_endian: bool = False) -> np.ndarray:
    """The eight bytes from every position as one number (a view; the last seven have none)."""
    return np.ndarray((max(0, len(data) - 7),), ">u8" if big_endian else "<u8", data, strides=(1,))


def slices(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Joined text of about ``SLICE`` bytes: bytes, and text number, offset and start of each part.

    Long texts are cut into parts that overlap by ``LENGTH - 1`` bytes.
    """
    parts, size = [], 0
    for number, text in enumerate(texts):
        for at in range(0, max(1, len(text) - LENGTH + 1), SLICE):
            parts.append((number, at, text[at : at + SLICE + LENGTH - 1]))
            size += len(parts[-1][2])
            if size >= SLICE:
                yield joined(parts)
                parts, size = [], 0
    if parts:
        yield joined(parts)


def joined(parts):
    data = np.frombuffer(b"".join(p[2] for p in parts) + bytes(64), np.uint8)
    return data, np.array([p[0] for p in parts]), np.array([p[1] for p in parts]), np.cumsum([0, *(len(p[2]) for p in parts)])


def runs(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same smallest hash: the hash, first window, window after the last, part."""
    w = words_at(data)
    n = bounds[-1]
    h = w[:n] * FACTORS[0] + (w[8 : n + 8] ^ (w[:n] >> np.uint64(29))) * FACTORS[1] + w[16 : n + 16] * FACTORS[2]
    h = (h ^ (h >> np.uint64(32))) * FACTORS[3]
    h ^= h >> np.uint64(29)
    width, reach = LENGTH - GRAM + 1, 1
    while 2 * reach <= width:
        h = np.minimum(h[: len(h) - reach], h[reach:])
        reach *= 2
    h = np.minimum(h[: len(h) - (width - reach)], h[width - reach :]) if width > reach else h
    if not len(h):
        return (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3)
    new = np.ones(len(h) + 1, bool)
    new[1:-1] = h[1:] != h[:-1]
    ends = np.maximum(bounds[1:] - LENGTH + 1, bounds[:-1])
    for edge in (bounds, ends):
        new[edge[edge < len(new)]] = True
    edges = np.flatnonzero(new)
    first, last = edges[:-1], edges[1:]
    part = np.searchsorted(bounds, first, side="right") - 1
    real = first < ends[part]
    return h[first[real]], first[real], last[real], part[real]


def packed(values: np.ndarray) -> bytes:
    """The low 40 bits of each value."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5]).tobytes()


def unpacked(blob: bytes) -> np.ndarray:
    out = np.zeros((len(blob) // 5, 8), np.uint8)
    out[:, :5] = np.frombuffer(blob, np.uint8).reshape(-1, 5)
    return out.view("<u8").ravel()


def texts_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Order, row key and bytes of the documents that are not copies."""
    own = table.filter(pc.invert(table.column("copy")))
    return own.column("doc").to_numpy(), own.column("row").to_numpy(), own.column("bytes").to_pylist()


def hashes_of_shard(table: pa.Table, buckets: int) -> pa.Table:
    """The shard's hashes by bucket; those that several of its documents have stand twice."""
    _, _, texts = texts_of(table)
    found, owner = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for data, number, _, bounds in slices(texts):
        value, _, _, part = runs(data, bounds)
        found.append(value)
        owner.append(number[part])
    value, owner = np.concatenate(found), np.concatenate(owner)
    order = np.lexsort((owner, value))
    value, owner = value[order], owner[order]
    again = np.concatenate(([False], value[1:] == value[:-1]))
    value = value[~(again & np.concatenate(([False], owner[1:] == owner[:-1])))]
    bucket = (value >> np.uint64(40)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
    blobs = [packed(value[order[a:b]]) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    shard = table.column("shard")[0].as_py()
    return pa.table({"shard": pa.array([shard] * buckets, pa.int32()), "bucket": pa.array(range(buckets), pa.int32()), "hashes": blobs})


def repeated_hashes(table: pa.Table) -> pa.Table:
    """Of each shard's hashes in one bucket, those found in more than one document."""
    own = [unpacked(b) for b in table.column("hashes").to_pylist()]
    values = np.sort(np.concatenate(own))
    repeated = np.unique(values[1:][values[1:] == values[:-1]])

    def kept(mine: np.ndarray) -> np.ndarray:
        mine = np.unique(mine)
        at = np.minimum(np.searchsorted(repeated, mine), len(repeated) - 1)
        return mine[repeated[at] == mine]

    blobs = [packed(kept(v)) if len(repeated) else b"" for v in own]
    return pa.table({"shard": table.column("shard"), "bucket": table.column("bucket"), "hashes": pa.array(blobs, pa.binary())})


STRETCH = ("doc", "row", "start", "length", "first")


def stretches(docs: pa.Table, replies: pa.Table, buckets: int, sort_buckets: int) -> pa.Table:
    """Text around the shard's repeated hashes, by sort bucket.

    Of equal stretches in one slice only the earliest document's travel on, with
    their text sent once: at the one marked ``first``, which the others follow.
    In later documents all its windows are known to be repeats, with no text sent.
    """
    empty = {"bucket": pa.array([], pa.int32()), "known": pa.array([], pa.bool_())}
    if not docs.num_rows or not replies.num_rows:
        return pa.table(empty | {c: pa.array([], pa.binary()) for c in (*STRETCH, "data")})
    repeated = np.unique(np.concatenate([
        unpacked(h) | (np.uint64(b) << np.uint64(40)) for b, h in zip(replies.column("bucket").to_pylist(), replies.column("hashes").to_pylist(), strict=True)
    ]))
    doc, row, texts = texts_of(docs)
    rows: dict[str, list] = {c: [] for c in ("bucket", "known", *STRETCH, "data")}
    for data, number, offset, bounds in slices(texts) if len(repeated) else ():
        value, first, last, part = runs(data, bounds)
        key = (value & LOW) | (((value >> np.uint64(40)) % np.uint64(buckets)) << np.uint64(40))
        at = np.minimum(np.searchsorted(repeated, key), len(repeated) - 1)
        found = np.flatnonzero(repeated[at] == key)
        if not len(found):
            continue
        value, first, part = value[found], first[found], part[found]
        length = last[found] - first + LENGTH - 1
        powers = np.cumprod(np.full(len(data) + 1, ROOT), dtype=np.uint64)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:-1], dtype=np.uint64)))
        same = (sums[first + length] - sums[first]) * powers[len(data) - first] ^ length.astype(np.uint64)
        mine = doc[number[part]]
        order = np.lexsort((mine, same))
        head = np.concatenate(([True], same[order][1:] != same[order][:-1]))
        least = np.empty(len(order), mine.dtype)
        least[order] = mine[order][head][np.cumsum(head) - 1]
        leads = np.zeros(len(order), bool)
        leads[order[head]] = True
        known = mine[order] > least[order]
        bucket = ((value >> np.uint64(7)) % np.uint64(sort_buckets)).astype(np.int64)
        columns = {"doc": mine, "row": row[number[part]], "start": offset[part] + first - bounds[part], "length": length, "first": leads}
        for kind, chosen in ((True, order[known]), (False, order[~known])):
            chosen = chosen[np.argsort(bucket[chosen], kind="stable")]
            edges = np.flatnonzero(np.diff(bucket[chosen], prepend=-1, append=-1))
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                some = chosen[a:b]
                rows["bucket"].append(int(bucket[some[0]]))
                rows["known"].append(kind)
                for c in STRETCH:
                    rows[c].append(columns[c][some].astype(np.int64).tobytes())
                some = some[leads[some]]
                rows["data"].append(b"" if kind else data[spread(first[some], length[some])].tobytes())
    types = {"bucket": pa.int32(), "known": pa.bool_()}
    return pa.table({c: pa.array(v, types.get(c, pa.binary())) for c, v in rows.items()})


def spread(first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """All positions of the given ranges, one range after the other."""
    before = np.concatenate(([0], np.cumsum(length)[:-1]))
    return np.repeat(first - before, length) + np.arange(length.sum())


def offsets_to_cover() -> np.ndarray:
    """For two places modulo ``PERIOD``: how far ahead both are in the cover."""
    table = np.full((PERIOD, PERIOD), -1)
    for ahead in range(PERIOD - 1, -1, -1):
        places = np.array([(c - ahead) % PERIOD for c in COVER])
        table[np.ix_(places, places)] = ahead
    return table


AHEAD = offsets_to_cover()


def sorted_by_cover(data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """As ``sorted_suffixes``, without copying any text, which suits very many equal beginnings."""
    words = words_at(data, big_endian=True)
    # Ranks of the cover sample by their first 56 bytes, at every position for simple lookup.
    sample = np.flatnonzero(np.isin(np.arange(PERIOD), COVER)[np.arange(len(words) - 48) % PERIOD])
    keys = [words[sample + 8 * k].astype(np.uint64) for k in range(7)]
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), np.int32)
    for k in keys:
        new[1:] |= k[order[1:]] != k[order[:-1]]
    rank = np.zeros(len(data), np.int32)
    rank[sample[order]] = np.cumsum(new)
    del keys, new
    keys = [words[suffixes + 8 * k].astype(np.uint64) for k in range(PERIOD // 8)]
    order = np.lexsort(keys[::-1])
    suffixes = suffixes[order]
    new = np.ones(len(order), bool)
    new[1:] = np.any([k[order[1:]] != k[order[:-1]] for k in keys], axis=0)
    first = np.flatnonzero(new)
    size = np.diff(np.append(first, len(new)))
    place = np.arange(len(new)) - np.repeat(first, size)
    size = np.repeat(size, size)
    # Batcher's merge exchange, on all groups of ties at once; each comparison looks up two cover ranks.
    tied = np.flatnonzero(size > 1)
    p = 1
    while len(tied := tied[size[tied] > p]):
        k = p
        while k:
            x = place[tied]
            low = tied[(x >= k % p) & ((x - k % p) % (2 * k) < k) & (x + k < size[tied]) & (x // (2 * p) == (x + k) // (2 * p))]
            a, b = suffixes[low], suffixes[low + k]
            ahead = AHEAD[a % PERIOD, b % PERIOD]
            swap = rank[a + ahead] > rank[b + ahead]
            suffixes[low[swap]], suffixes[low[swap] + k] = b[swap], a[swap]
            k //= 2
        p *= 2
    return suffixes


def sorted_suffixes(data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Suffixes in an order in which equal first ``LENGTH`` bytes are neighbours.

    ``data`` ends with 64 bytes more than any suffix needs. Beginnings are copied out and
    sorted as strings, at most twice ``SORTED`` at once; more are first parted by eight bytes.
    """
    if len(suffixes) <= 2 * SORTED:
        strings = np.ndarray((len(data) - LENGTH + 1,), f"S{LENGTH}", data, strides=(1,))
        return suffixes[np.argsort(strings[suffixes])]
    words = words_at(data)[suffixes]
    order = np.argsort(words)
    suffixes, words = suffixes[order], words[order]
    first = np.flatnonzero(np.concatenate(([True], words[1:] != words[:-1])))
    size = np.diff(first, append=len(suffixes))
    many = np.repeat(size > SORTED, size)
    tied, others = suffixes[many], suffixes[~many]
    first = (np.cumsum(size) - size - np.cumsum(np.where(size > SORTED, size, 0)))[size <= SORTED]
    cuts = first[np.diff(first // SORTED, prepend=0) > 0]
    parts = [sorted_suffixes(data, part) for part in np.split(others, cuts)]
    return np.concatenate([*parts, sorted_by_cover(data, tied)] if len(tied) else parts)


def repeats_in_bucket(table: pa.Table, shards: int) -> pa.Table:
    """Sort one bucket of suffixes; ranges whose bytes an earlier document also has, by shard."""
    known = table.column("known").to_numpy(zero_copy_only=False)
    read = lambda c, rows: np.concatenate([np.zeros(0, np.int64), *(np.frombuffer(v, np.int64) for v in rows.column(c).to_pylist())])
    settled, moved = table.filter(pa.array(known)), table.filter(pa.array(~known))
    row, start = read("row", settled), read("start", settled)
    end = start + read("length", settled)
    leads = read("first", moved) == 1
    length = read("length", moved)[leads]
    if len(length):
        data = np.frombuffer(b"".join(moved.column("data").to_pylist()) + bytes(128), np.uint8)
        first = np.concatenate(([0], np.cumsum(length)[:-1]))
        windows = length - LENGTH + 1
        owner = np.repeat(np.arange(len(length)), windows)
        number = np.zeros(len(data), np.int32)
        positions = spread(first, windows)
        number[positions] = owner
        order = sorted_suffixes(data, positions)
        words = words_at(data)
        new = np.zeros(len(order), bool)
        new[0] = True
        for at in (*range(0, LENGTH - 8, 8), LENGTH - 8):
            w = words[order + at]
            new[1:] |= w[1:] != w[:-1]
        heads = np.flatnonzero(new)
        doc = read("doc", moved)[leads][number[order]]
        least = np.repeat(np.minimum.reduceat(doc, heads), np.diff(np.append(heads, len(order))))
        repeat = np.sort(order[doc > least])
        if len(repeat):
            who = number[repeat]
            breaks = np.flatnonzero((np.diff(repeat) != 1) | (np.diff(who) != 0))
            a, b = np.concatenate(([0], breaks + 1)), np.append(breaks, len(repeat) - 1)
            # Every place of a text has the ranges found in it.
            text = np.cumsum(leads) - 1
            before, after = (np.searchsorted(who[a], text, side=s) for s in ("left", "right"))
            found, place = spread(before, after - before), np.repeat(np.arange(len(text)), after - before)
            shift = read("start", moved)[place] - first[text[place]]
            row = np.concatenate((row, read("row", moved)[place]))
            start, end = np.concatenate((start, repeat[a[found]] + shift)), np.concatenate((end, repeat[b[found]] + shift + LENGTH))
    shard = row % shards
    order = np.lexsort((start, row, shard))
    edges = np.flatnonzero(np.diff(shard[order], prepend=-1, append=-1))
    groups = [order[a:b] for a, b in zip(edges[:-1], edges[1:], strict=True)]
    columns = {c: pa.array([v[g].tobytes() for g in groups], pa.binary()) for c, v in (("rows", row), ("starts", start), ("ends", end))}
    return pa.table({"shard": pa.array([int(shard[g[0]]) for g in groups], pa.int32()), **columns})


def without_repeats(docs: pa.Table, ranges: pa.Table) -> pa.Table:
    """Each document's remaining bytes, and the ranges that went."""
    read = lambda c: np.concatenate([np.zeros(0, np.int64), *(np.frombuffer(v, np.int64) for v in ranges.column(c).to_pylist())])
    row, start, end = read("rows"), read("starts"), read("ends")
    order = np.lexsort((start, row))
    row, start, end = row[order], start[order], end[order]
    kept, spans = [], []
    for data, mine, copy in zip(docs.column("bytes").to_pylist(), docs.column("row").to_pylist(), docs.column("copy").to_pylist(), strict=True):
        a, b = np.searchsorted(row, mine), np.searchsorted(row, mine, side="right")
        own = [(0, len(data))] if copy else merged(start[a:b], end[a:b])
        spans.append([{"start": s, "end": e} for s, e in own])
        cuts = [0, *(x for s in own for x in s), len(data)]
        kept.append(b"".join(data[s:e] for s, e in zip(cuts[::2], cuts[1::2], strict=True)))
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    return pa.table({"key": docs.column("key"), "kept": pa.array(kept, pa.binary()), "removed": pa.array(spans, kind)})


def merged(start: np.ndarray, end: np.ndarray) -> list[tuple[int, int]]:
    """Maximal ranges of sorted ones that overlap or touch."""
    if not len(start):
        return []
    reach = np.maximum.accumulate(end)
    gap = np.flatnonzero(start[1:] > reach[:-1])
    return list(zip(start[np.concatenate(([0], gap + 1))].tolist(), reach[np.append(gap, len(start) - 1)].tolist(), strict=True))


def remove_repeated_strings(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Key, ``kept`` bytes and ``removed`` byte ranges of every document.

    A byte goes when a string of ``LENGTH`` bytes around it also starts in a
    document with a smaller key. Keys are integers; a null key is smaller than
    all others. Null texts are empty. Documents with the same key never match.
    """
    ship_library(docs.sparkSession)
    size = text_bytes(docs, text)
    shards, buckets = (max(1, -(-size // per)) for per in (SHARD_BYTES, HASH_BYTES))
    order = F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63)))
    whole = F.coalesce(text, F.lit(""))
    row = F.shiftrightunsigned(F.xxhash64(order, whole), 1)
    own = docs.select(F.col(key).cast("long").alias("key"), order.alias("doc"), row.alias("row"), whole.alias("text"))
    # A copy of an earlier document goes as a whole.
    digests = materialise(own.where(F.octet_length("text") >= LENGTH).select("doc", "row", F.md5("text").alias("digest")), "digests")
    earliest = digests.groupBy("digest").agg(F.min("doc").alias("least"), F.count("*").alias("n")).where("n > 1")
    copies = materialise(digests.join(earliest, "digest").where("doc > least").select("row").distinct(), "copies")
    flagged = join_small(own, copies.withColumn("copy", F.lit(True)), ["row"], "left")
    # All three uses below share one shuffle of the text.
    held = flagged.select(
        F.pmod("row", F.lit(shards)).cast("int").alias("shard"), "key", "doc", "row",
        F.coalesce("copy", F.lit(False)).alias("copy"), F.col("text").cast("binary").alias("bytes"),
    )
    shard = held.groupBy("shard")
    hashes = shard.applyInArrow(lambda t: hashes_of_shard(t, buckets), "shard int, bucket int, hashes binary")
    replies = hashes.groupBy("bucket").applyInArrow(repeated_hashes, "shard int, bucket int, hashes binary")
    found = shard.cogroup(replies.groupBy("shard")).applyInArrow(
        lambda d, r: stretches(d, r, buckets, shards),
        "bucket int, known boolean, doc binary, row binary, start binary, length binary, first binary, data binary",
    )
    ranges = found.groupBy("bucket").applyInArrow(
        lambda t: repeats_in_bucket(t, shards), "shard int, rows binary, starts binary, ends binary"
    )
    out = shard.cogroup(ranges.groupBy("shard")).applyInArrow(
        without_repeats, "key long, kept binary, removed array<struct<start:long,end:long>>"
    )
    return out.withColumnRenamed("key", key)
