"""Mine hard negatives: rows of other labels that score nearly as high as an anchor's positives.

Maximum inner products by coordinate pruning. Rows of similar length share a
bucket, and each bucket keeps its unit vectors' coordinates in sorted lists. The
score that an anchor still needs bounds its angle to useful rows, and so the
range in which their coordinates must lie. The ranges of the anchor's largest
coordinates are looked up and intersected; what is left is scored exactly.
The needed score rises as rows are found. Where the ranges rule out too little,
the bucket is scored whole, so the result is exact for any vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sublake.llm.frames import materialise
from sublake.session import ship_library

SCALE = 256
"""Components are rounded down to this fraction of one, so scores are whole numbers in whatever order they are added up."""

SHARD_ROWS = 1 << 15
BUCKET_ROWS = 2048
ANCHORS_TOGETHER = 8192
ANCHORS_AT_ONCE = 512
FOCUS = 4
"""Largest coordinates of an anchor whose ranges are looked up."""

WORTH_LISTING = 0.25
"""Share of a bucket up to which the rows in range are scored singly; above it, one product of matrices is faster."""

LOWEST, HIGHEST = -(2**62), 2**62
FOUND = pa.schema([("anchor_id", pa.int64()), ("band", pa.int64()), ("other_id", pa.int64()), ("score", pa.int64())])


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A list column as a matrix; shorter vectors count as zero in the places they lack."""
    lists = column.combine_chunks()
    lengths = np.asarray(lists.value_lengths())
    out = np.zeros((len(lists), lengths.max(initial=0)))
    out[np.arange(out.shape[1]) < lengths[:, None]] = np.asarray(lists.flatten())
    return out


@dataclass
class Bucket:
    """Rows of similar length with the sorted lists of their unit vectors' coordinates."""

    vectors: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    lengths: np.ndarray

    def __post_init__(self):
        self.unit = self.vectors / np.maximum(self.lengths, 1e-300)[:, None]
        self.order = np.argsort(self.unit, axis=0)
        self.lists = np.take_along_axis(self.unit, self.order, axis=0)

    def feasible(self, anchors: np.ndarray, lengths: np.ndarray, needed: np.ndarray):
        """Anchors that need the whole bucket, and for the others the rows that their ranges leave."""
        longest, shortest = self.lengths.max(), self.lengths.min()
        reach = np.where(needed > 0, longest, shortest) * lengths
        cosine = np.divide(needed, reach, out=np.where(needed > 0, 2.0, -2.0), where=reach > 0)
        # Where lengths are zero every score is zero.
        cosine[(reach == 0) & (needed == 0)] = -2
        open_ = np.flatnonzero(cosine <= 1 + 1e-9)
        unit = anchors[open_] / np.maximum(lengths[open_], 1e-300)[:, None]
        focus = np.argsort(-np.abs(unit), axis=1)[:, :FOCUS]
        angle = np.arccos(np.clip(np.take_along_axis(unit, focus, axis=1), -1, 1))
        spread = np.arccos(np.clip(cosine[open_], -1, 1))[:, None]
        low = np.cos(np.minimum(angle + spread, np.pi)) - 1e-9
        high = np.cos(np.maximum(angle - spread, 0)) + 1e-9
        first, last = np.zeros(focus.shape, np.int64), np.zeros(focus.shape, np.int64)
        for f in np.unique(focus):
            at = focus == f
            first[at] = np.searchsorted(self.lists[:, f], low[at], "left")
            last[at] = np.searchsorted(self.lists[:, f], high[at], "right")
        rarest = np.argmin(last - first, axis=1) if focus.shape[1] else np.zeros(len(open_), np.int64)
        every = np.arange(len(open_))
        listed = (last - first)[every, rarest] <= WORTH_LISTING * len(self.ids) if focus.shape[1] else np.zeros(0, bool)
        left = []
        for a in np.flatnonzero(listed):
            rows = self.order[first[a, rarest[a]] : last[a, rarest[a]], focus[a, rarest[a]]]
            inside = self.unit[np.ix_(rows, focus[a])]
            left.append((open_[a], rows[((inside >= low[a]) & (inside <= high[a])).all(axis=1)]))
        return open_[~listed], left


class Best:
    """The k highest scores so far of every band of every anchor; ties go to the smaller id."""

    def __init__(self, bands: list[list[tuple[int, int, int]]], k: int):
        self.k = k
        flat = [(a, *band) for a, own in enumerate(bands) for band in own]
        self.anchor, self.no, self.needed, self.cap = np.array(flat, np.int64).reshape(-1, 4).T.copy()
        self.last_id = np.full(len(flat), np.iinfo(np.int64).max)
        self.of_anchor = np.full((len(bands), max(map(len, bands), default=0)), -1)
        for i, a in enumerate(self.anchor):
            self.of_anchor[a, np.argmin(self.of_anchor[a] >= 0)] = i
        self.band, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))

    def needed_by_anchor(self) -> np.ndarray:
        out = np.full(len(self.of_anchor), np.inf)
        np.minimum.at(out, self.anchor, self.needed)
        return out

    def offer(self, anchor: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        found = [(self.band, self.score, self.id)]
        for band in self.of_anchor[anchor].T:
            better = (score > self.needed[band]) | ((score == self.needed[band]) & (ids < self.last_id[band]))
            keep = (band >= 0) & better & (score <= self.cap[band])
            found.append((band[keep], score[keep], ids[keep]))
        band, score, ids = (np.concatenate(c) for c in zip(*found, strict=True))
        order = np.lexsort((ids, -score, band))
        band, score, ids = band[order], score[order], ids[order]
        rank = np.arange(len(band)) - np.searchsorted(band, band)
        keep = rank < self.k
        full = rank == self.k - 1
        self.needed[band[full]], self.last_id[band[full]] = score[full], ids[full]
        self.band, self.score, self.id = band[keep], score[keep], ids[keep]


def search(rows: pa.Table, anchors: pa.Table, k: int, same_label: bool) -> pa.Table:
    """The k best rows of one shard in every band of every anchor."""
    if not len(rows) or not len(anchors):
        return FOUND.empty_table()
    x, ids, labels = matrix(rows["vector"]), np.asarray(rows["id"]), np.asarray(rows["label"])
    q, own_ids, own_labels = matrix(anchors["vector"]), np.asarray(anchors["id"]), np.asarray(anchors["label"])
    width = max(x.shape[1], q.shape[1])
    x, q = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (x, q))
    lengths, own_lengths = np.sqrt((x * x).sum(axis=1)), np.sqrt((q * q).sum(axis=1))
    longest_first = np.argsort(-lengths, kind="stable")
    buckets = [Bucket(x[b], ids[b], labels[b], lengths[b]) for b in np.split(longest_first, range(BUCKET_ROWS, len(x), BUCKET_ROWS))]
    bands, out = anchors["bands"].to_pylist(), []
    for top in range(0, len(q), ANCHORS_AT_ONCE):
        part = slice(top, top + ANCHORS_AT_ONCE)
        best = Best([[(b["no"], b["low"], b["high"]) for b in own] for own in bands[part]], k)
        fits = lambda b, row, a: np.where(same_label, (b.labels[row] == own_labels[part][a]) & (b.ids[row] != own_ids[part][a]), b.labels[row] != own_labels[part][a])
        for b in buckets:
            needed = best.needed_by_anchor()
            whole, left = b.feasible(q[part], own_lengths[part], needed)
            scores = b.vectors @ q[part][whole].T
            row, a = np.nonzero(scores >= needed[whole])
            offered = [(row, whole[a], scores[row, a])]
            offered += [(r, np.full(len(r), a), b.vectors[r] @ q[part][a]) for a, r in left]
            row, a, score = (np.concatenate(c) for c in zip(*offered, strict=True))
            keep = fits(b, row, a)
            best.offer(a[keep], np.clip(score[keep], LOWEST, HIGHEST).astype(np.int64), b.ids[row[keep]])
        out.append(pa.table([own_ids[part][best.anchor[best.band]], best.no[best.band], best.id, best.score], schema=FOUND))
    return pa.concat_tables(out)


def best_in_bands(rows: DataFrame, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The k best rows (``other_id``, ``score``, ``rank``) in every band of every anchor, over all shards.

    Anchors go to every shard. Above ``ANCHORS_TOGETHER`` they form blocks, and each shard is read once for each.
    """
    ship_library(rows.sparkSession)
    shards = (rows.agg(F.max("shard")).first()[0] or 0) + 1
    blocks = -(-anchors.count() // ANCHORS_TOGETHER) or 1
    own = anchors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    spread = rows.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    pairs = spread.groupBy("shard", "block").cogroup(own.groupBy("shard", "block"))
    found = pairs.applyInArrow(lambda r, a: search(r, a, k, same_label), "anchor_id long, band long, other_id long, score long")
    order = Window.partitionBy("anchor_id", "band").orderBy(F.desc("score"), "other_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def sharded(vectors: DataFrame, key: str, label: str, vector: str) -> DataFrame:
    """Usable rows as whole numbers, dealt to shards of similar length."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.forall(vector, number))
    whole = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    rows = materialise(usable.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), whole.alias("vector")), "vectors")
    n = rows.count()
    shards = max(-(-n // SHARD_ROWS), min(rows.sparkSession.sparkContext.defaultParallelism, -(-n // BUCKET_ROWS)), 1)
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    # The id splits rows of equal length, however many there are.
    dealt = rows.withColumn("length", length).repartitionByRange(shards, F.desc("length"), "id").drop("length")
    return materialise(dealt.withColumn("shard", F.spark_partition_id()), "vector-shards")


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
    key: str = "vec_id", label: str = "label", vector: str = "embedding",
) -> DataFrame:
    """Hard negatives for every anchor and positive.

    ``is_anchor`` is a condition on the column ``id``. An anchor's positives are
    the ``positives`` best other rows of its label; its negatives for one are
    the ``negatives`` best rows of other labels that score from ``low`` to ``high``
    per cent of the positive. Equal scores go by id. Rows with a null id, label,
    vector or component, or a component that is not finite, take no part. Ids
    should be unique: a repeated id counts as often as it stands. Scores are
    exact below 2^53. An empty table has no result.

    Columns: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.
    """
    rows = sharded(vectors, key, label, vector)
    anchors = rows.where(is_anchor).drop("shard")
    band = lambda no, low, high: F.struct(F.lit(no).cast("long").alias("no") if isinstance(no, int) else no.alias("no"), low.alias("low"), high.alias("high"))
    any_score = F.array(band(0, F.lit(LOWEST), F.lit(HIGHEST)))
    found = materialise(best_in_bands(rows, anchors.withColumn("bands", any_score), positives, True), "positives")
    # Below zero the limits cross, so such a positive has no negatives.
    allowed = band(F.col("other_id"), F.expr(f"({low} * score + 99) div 100"), F.expr(f"{high} * score div 100"))
    bands = found.where("score >= 0").groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(allowed).alias("bands"))
    mined = best_in_bands(rows, materialise(anchors.join(bands, "id"), "anchors"), negatives, False)
    scores = found.select("anchor_id", F.col("other_id").alias("band"), F.col("score").alias("positive_score"))
    return mined.join(scores, ["anchor_id", "band"]).select(
        "anchor_id", F.col("band").alias("positive_id"), "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
