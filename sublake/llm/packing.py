"""Packing token pieces into training sequences by cutting-stock column generation.

A pattern says how many pieces of each length share one sequence. A linear
program over the histogram of piece lengths chooses how often each pattern
is used; a knapsack dynamic program prices new patterns with the program's
dual values. Rounded pattern counts are then dealt to the pieces by their
rank within each length. Only the histogram (at most ``capacity`` rows) and
the patterns reach Spark's driver; pieces are ranked and placed in parallel.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sublake.llm.frames import map_batches, materialise, schema_with

GAP = 0.002
"""The program stops when it uses at most this share of sequences above its lower bound."""


class Knapsack:
    """Most valuable filling of every room up to the capacity, items repeatable."""

    def __init__(self, lengths: np.ndarray, values: np.ndarray, capacity: int):
        self.lengths, self.values = lengths, values
        self.best = np.zeros(capacity + 1)
        self.last = np.full(capacity + 1, -1)
        fits = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
        for room in range(int(lengths[0]), capacity + 1):
            worth = values[: fits[room]] + self.best[room - lengths[: fits[room]]]
            item = int(worth.argmax())
            if worth[item] > self.best[room - 1]:
                self.best[room], self.last[room] = worth[item], item
            else:
                self.best[room], self.last[room] = self.best[room - 1], -1

    def filling(self, room: int) -> Counter:
        """Item numbers of the best filling of a room."""
        found: Counter = Counter()
        while room > 0:
            item = int(self.last[room])
            if item < 0:
                room -= 1
            else:
                found[item] += 1
                room -= int(self.lengths[item])
        return found


def first_patterns(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> tuple[list[Counter], np.ndarray]:
    """A feasible start: each pattern is used until it has exhausted one length.

    Longest pieces go first, each with the filling that wastes least among
    the lengths still open. One pattern per length, so they form a basis.
    """
    left, is_open = counts.astype(float), np.ones(len(lengths), bool)
    patterns, uses = [], []
    while is_open.any():
        numbers = np.flatnonzero(is_open)
        sizes = lengths[numbers]
        sack = Knapsack(sizes, sizes * (1 + sizes / (64 * capacity)), capacity)
        for first in numbers[::-1]:
            if not is_open[first]:
                continue
            pattern = Counter({int(numbers[i]): n for i, n in sack.filling(capacity - int(lengths[first])).items()})
            pattern[int(first)] += 1
            if not all(is_open[i] for i in pattern):
                continue
            use, spent = min((left[i] / n, i) for i, n in pattern.items())
            for i, n in pattern.items():
                left[i] = max(0.0, left[i] - use * n)
            left[spent], is_open[spent] = 0.0, False
            patterns.append(pattern)
            uses.append(use)
    return patterns, np.array(uses)


def solve(lengths: np.ndarray, counts: np.ndarray, capacity: int, gap: float = GAP) -> tuple[list[Counter], np.ndarray]:
    """Patterns and how often to use each (fractions), by column generation."""
    patterns, uses = first_patterns(lengths, counts, capacity)
    least = float(lengths @ counts) / capacity
    if uses.sum() <= (1 + gap) * least:
        return patterns, uses
    matrix = np.zeros((len(lengths), len(patterns)))
    for j, pattern in enumerate(patterns):
        matrix[list(pattern), j] = list(pattern.values())
    inverse = np.linalg.inv(matrix)
    while True:
        duals = inverse.sum(axis=0)
        sack = Knapsack(lengths, duals, capacity)
        least = max(least, float(duals @ counts) / max(1.0, sack.best[capacity]))
        if uses.sum() <= (1 + gap) * least or sack.best[capacity] <= 1 + 1e-9:
            return patterns, uses
        worth = duals + sack.best[capacity - lengths]
        for first in np.argsort(-worth)[:16]:
            pattern = sack.filling(capacity - int(lengths[first]))
            pattern[int(first)] += 1
            column = np.zeros(len(lengths))
            column[list(pattern)] = list(pattern.values())
            if inverse.sum(axis=0) @ column <= 1 + 1e-9:
                continue
            change = inverse @ column
            rising = change > 1e-9
            ratio = np.where(rising, uses / np.where(rising, change, 1), np.inf)
            out = int(ratio.argmin())
            step = ratio[out]
            uses = np.maximum(uses - step * change, 0)
            uses[out], patterns[out] = step, pattern
            row = inverse[out] / change[out]
            inverse -= np.outer(change, row)
            inverse[out] = row


def whole_patterns(histogram: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """(copies, {length: pieces}) that place every piece of the histogram exactly once.

    Pattern counts are rounded down; the few pieces that this leaves (fewer
    than one sequence for each pattern) go, longest first, where they fit best.
    """
    full = histogram.get(capacity, 0)
    placed = [(full, {capacity: 1})] if full else []
    lengths = np.array(sorted(n for n in histogram if n < capacity))
    if not len(lengths):
        return placed
    counts = np.array([histogram[int(n)] for n in lengths])
    left = counts.copy()
    for pattern, use in zip(*solve(lengths, counts, capacity), strict=True):
        copies = min([int(use + 1e-6), *(int(left[i] // n) for i, n in pattern.items())])
        if copies:
            placed.append((copies, {int(lengths[i]): n for i, n in pattern.items()}))
            for i, n in pattern.items():
                left[i] -= copies * n
    rooms: dict[int, list[Counter]] = {}
    free = np.zeros(capacity + 1, bool)
    for i in range(len(lengths) - 1, -1, -1):
        size = int(lengths[i])
        for _ in range(int(left[i])):
            room = size + int(free[size:].argmax())
            if free[room]:
                sequence = rooms[room].pop()
                free[room] = bool(rooms[room])
            else:
                room, sequence = capacity, Counter()
            sequence[size] += 1
            rooms.setdefault(room - size, []).append(sequence)
            free[room - size] = True
    return placed + [(1, dict(s)) for group in rooms.values() for s in group]


def places(patterns: list[tuple[int, dict[int, int]]]) -> dict[str, np.ndarray]:
    """For each length and range of ranks: its sequences and offsets, sorted for lookup."""
    rows, ranked, sequence = [], Counter(), 0
    for copies, pattern in patterns:
        offset = 0
        for length, n in sorted(pattern.items(), reverse=True):
            rows.append((length, ranked[length], n, sequence, offset))
            ranked[length] += copies * n
            offset += length * n
        sequence += copies
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    return dict(zip(("length", "rank", "each", "sequence", "offset"), table.T, strict=True))


def rank_by_length(pieces: DataFrame, order: list[str]) -> DataFrame:
    """Number the pieces of each length from 0 in column ``rank_``.

    A common length is spread over as many groups as there are shuffle
    partitions; each group counts on from the groups before it.
    """
    spread = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = pieces.withColumn("group_", F.pmod(F.xxhash64(*order), F.lit(spread)))
    before = Window.partitionBy("length").orderBy("group_").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        keyed.groupBy("length", "group_").agg(F.count("*").alias("n_"))
        .select("length", "group_", F.coalesce(F.sum("n_").over(before), F.lit(0)).alias("before_"))
    )
    within = F.row_number().over(Window.partitionBy("length", "group_").orderBy(*order))
    return (
        keyed.withColumn("within_", within).join(starts, ["length", "group_"])
        .withColumn("rank_", F.col("before_") + F.col("within_") - 1)
        .drop("group_", "within_", "before_")
    )


def pack(pieces: DataFrame, capacity: int, order: list[str]) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` in that sequence.

    ``pieces`` has a column ``length`` of 1 to ``capacity`` and the columns
    ``order``, which make the ranking repeatable; repeated rows are placed
    as separate pieces. Other columns are kept. An empty table gives none.
    """
    spark = pieces.sparkSession
    pieces = materialise(pieces, "pieces")
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    table = spark.sparkContext.broadcast(places(whole_patterns(histogram, capacity)))

    def place(batches):
        t = table.value
        # Ranks stay far below 2**48 and lengths below 2**15, so one number orders both.
        firsts = (t["length"] << 48) + t["rank"]
        for b in batches:
            length, rank = (b.column(c).to_numpy(zero_copy_only=False) for c in ("length", "rank_"))
            row = np.searchsorted(firsts, (length << 48) + rank, side="right") - 1
            copy, nth = np.divmod(rank - t["rank"][row], t["each"][row])
            added = [pa.array(t["sequence"][row] + copy), pa.array(t["offset"][row] + nth * length)]
            kept = [n for n in b.schema.names if n != "rank_"]
            yield pa.RecordBatch.from_arrays([*(b.column(n) for n in kept), *added], [*kept, "sequence_id", "offset"])

    ranked = rank_by_length(pieces, order)
    return map_batches(ranked, place, schema_with(ranked.drop("rank_"), "sequence_id long, offset long"))
