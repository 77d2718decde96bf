"""Remove lines that repeat earlier lines, exactly or nearly, with DataFrame functions only.

An exact set-similarity join over the words of each line. Words are ordered
from rare to common. Two similar lines differ in so few words that two
neighbours in this order are the same among the first words of both (prefix
filter); lengths and the neighbours' places rule out most other pairs; the rest
are compared word by word. A line goes if it resembles any earlier line of the
input, whether that one stays or not. Lines without words stay.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sublake.llm.frames import join_small, materialise

SIMILARITY = 0.8
RARITY_GROUPS = 1 << 16
"""Words are counted in this many hash groups: enough to tell rare from common, and always small."""

LONG = 64
"""From so many words on, 64 bits no longer tell lines apart, and a line has 256."""

LINE = ["doc", "part", "no"]
SKETCH = ["size", "bits", "bits_1", "bits_2", "bits_3"]


def words_of(line: Column) -> Column:
    """Hashes of a line's distinct words."""
    return F.array_distinct(F.transform(F.split(line, " "), lambda word: F.xxhash64(word)))


def rarity(docs: DataFrame) -> tuple[Column, list[int]]:
    """Literal array: the rank of each hash group of words, from rare to common.

    Also the ranks at which the second, third and last quarter of all words begin.
    """
    words = docs.select(F.explode(F.split("text", " ")).alias("w"))
    counts = words.groupBy((F.xxhash64("w").bitwiseAND(RARITY_GROUPS - 1)).cast("int").alias("g")).count().collect()
    n = np.zeros(RARITY_GROUPS, np.int64)
    n[[r.g for r in counts]] = [r["count"] for r in counts]
    rank = np.empty(RARITY_GROUPS, np.int32)
    order = np.argsort(n, kind="stable")
    rank[order] = np.arange(RARITY_GROUPS)
    quarters = np.searchsorted(np.cumsum(n[order]), n.sum() * np.array([0.25, 0.5, 0.75])) + np.arange(3)
    # One string, which Spark turns into a constant array: handing over single numbers takes many seconds.
    return F.split(F.lit(" ".join(map(str, rank.tolist()))), " ").cast("array<int>"), quarters.tolist()


def numbered(line: Column, ranks: Column) -> Column:
    """A line's words as numbers that sort from rare to common."""

    def number(word: Column) -> Column:
        group = word.bitwiseAND(RARITY_GROUPS - 1).cast("int")
        # Every group has a rank; where no null can be, Spark sorts numbers much faster.
        rank = F.coalesce(F.get(ranks, group), F.lit(0)).cast("long")
        return F.shiftleft(rank, 32) + F.shiftrightunsigned(word, 32)

    return F.sort_array(F.transform(words_of(line), number))


def all_lines(docs: DataFrame) -> DataFrame:
    """Every line with words: its place, a hash of its word set, and neighbours among its rare words."""
    ranks, quarters = rarity(docs)
    lines = docs.select("doc", "part", F.posexplode(F.split("text", "\n")).alias("no", "line")).where(F.trim("line") != "")
    sets = lines.select(*LINE, numbered(F.col("line"), ranks).alias("words"))
    size = F.size("words")
    bounds = F.array(*(F.lit(rank << 32) for rank in quarters))
    sets = sets.withColumn("mixed", F.when(size >= LONG, F.sort_array(F.concat("words", bounds))))
    # Each of the d words that two lines don't share parts at most one pair of shared neighbours, so one of
    # the first d + 1 pairs is whole. For any partner, it starts within the first two fifths of the words and one more.
    pairs = F.least(size - 1, F.floor(size * 2 * (1 - SIMILARITY) + 1e-9).cast("int") + 1)
    keys = F.transform(F.sequence(F.lit(0), pairs - 1), lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1)))
    # Different sets are this similar only from five words on, with four in common.
    return sets.select(
        *LINE, F.xxhash64("words").alias("set"), size.alias("size"), parity(F.col("words")).alias("bits"),
        *(F.when(size >= LONG, parity(part)).alias(f"bits_{k}") for k, part in enumerate(later_quarters(quarters), 1)),
        F.when(size >= 4, keys).alias("prefix"),
    )


def later_quarters(quarters: list[int]) -> list[Column]:
    """The ``words`` of a line from each of the ranks on at which a quarter of all words begins.

    ``mixed`` holds the words and these ranks, in order.
    """
    starts = [F.array_position("mixed", F.lit(rank << 32)).cast("int") - k for k, rank in enumerate(quarters)]
    ends = [*starts[1:], F.size("words") + 1]
    return [F.slice("words", start, end - start) for start, end in zip(starts, ends, strict=True)]


def parity(words: Column) -> Column:
    """64 bits, each telling whether an odd number of the words falls on it.

    Words that two lines share cancel out, so the lines differ in at least as
    many words as bits.
    """
    return F.aggregate(words, F.lit(0).cast("long"), lambda bits, w: bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), w.bitwiseAND(63).cast("int"))))


def differing_bits(a: str, b: str) -> Column:
    """In how many bits two lines differ: 64 for each quarter of all words if both are long, else 64 in all."""
    all_, *quarters = (F.col(f"{a}{c}").bitwiseXOR(F.col(f"{b}{c}")) for c in SKETCH[1:])
    first = all_
    for q in quarters:
        first = first.bitwiseXOR(q)
    return F.coalesce(sum((F.bit_count(q) for q in quarters), F.bit_count(first)), F.bit_count(all_))


def can_match(a: str, b: str) -> Column:
    """Length, positional and parity filters for two lines that share neighbours in their prefixes.

    ``a`` and ``b`` are what stands before the names of each line's columns.
    """
    size_a, size_b, at_a, at_b = (F.col(f"{x}{c}") for c in ("size", "at") for x in (a, b))
    least = F.ceil((size_a + size_b) * (SIMILARITY / (1 + SIMILARITY)) - 1e-9)
    return (
        (size_a >= size_b * SIMILARITY - 1e-9) & (size_b >= size_a * SIMILARITY - 1e-9)
        & (F.least(at_a, at_b) + F.least(size_a - at_a, size_b - at_b) >= least)
        & (differing_bits(a, b) <= size_a + size_b - 2 * least)
    )


def sharing(lines: DataFrame) -> DataFrame:
    """Neighbours that lines of similar length have in common.

    Columns: ``pair``, ``set``, its place ``at`` in the line, and whether ``many``
    (three or more) lines have the pair. A record is two hashes and a number of
    length and place; most pairs stand in one line only and end here.
    """
    keyed = lines.where("prefix is not null").select("set", "size", F.posexplode("prefix").alias("at", "pair"))
    keyed = keyed.select("pair", "set", (F.shiftleft(F.col("size").cast("long"), 32) + F.col("at")).alias("size_at"))
    by_pair = Window.partitionBy("pair").orderBy("size_at")
    names = {"shorter": F.lag("size_at"), "longer": F.lead("size_at"), "shorter_2": F.lag("size_at", 2), "longer_2": F.lead("size_at", 2)}
    met = keyed.withColumns({name: value.over(by_pair) for name, value in names.items()})
    size, shorter, longer = (F.shiftright(c, 32) for c in ("size_at", "shorter", "longer"))
    # If any line of the pair is near enough in length, so is one of the two next to this one.
    near = (shorter >= size * SIMILARITY - 1e-9) | (size >= longer * SIMILARITY - 1e-9)
    many = F.expr("shorter_2 is not null or longer_2 is not null or (shorter is not null and longer is not null)")
    at = F.col("size_at").bitwiseAND((1 << 32) - 1).cast("int")
    return materialise(met.where(near).select("pair", "set", at.alias("at"), many.alias("many")), "shared-pairs")


def words_in(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """``line`` and the hashes of its distinct words, for numbered lines with their places."""
    places = lines.groupBy("doc", "part").agg(F.collect_list(F.struct("no", "line")).alias("wanted"))
    found = join_small(docs, materialise(places, "line-places"), ["doc", "part"])
    found = found.select("doc", "part", F.explode("wanted").alias("wanted"), F.split("text", "\n").alias("lines"))
    words = words_of(F.get("lines", F.col("wanted.no")))
    return materialise(found.select("wanted.line", words.alias("words")).dropDuplicates(["line"]), "line-words")


def similar(docs: DataFrame, known: DataFrame, pairs: DataFrame) -> DataFrame:
    """The later ``line`` of each pair (``one`` before ``other``) whose words overlap enough."""
    met = pairs.select(F.col("one").alias("line")).union(pairs.select("other")).distinct()
    words = words_in(docs, known.join(met, "line"))
    both = pairs.join(words.toDF("one", "a"), "one").join(words.toDF("other", "b"), "other")
    common = F.size(F.array_intersect("a", "b"))
    alike = both.where(common >= SIMILARITY * (F.size("a") + F.size("b") - common) - 1e-9)
    return materialise(alike.select(F.col("other").alias("line")).distinct(), "similar-lines")


def near_lines(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """``set`` of all lines that resemble an earlier one with other words; ``lines`` are all different.

    Each line meets the earliest one that shares neighbours with it first. Those
    that resemble it are decided, so the members of a large family don't all
    meet. The others are compared with every earlier line that shares neighbours,
    unless that is the earliest again since only two lines have them.
    """
    shared = sharing(lines)
    wanted = materialise(shared.select("set").distinct(), "shared-sets")
    known = join_small(lines.drop("prefix"), wanted, ["set"]).repartitionByRange(*LINE).sortWithinPartitions(*LINE)
    # Numbers in reading order are shorter than places. They are written down, so they stay the same.
    known = materialise(known.withColumn("line", F.monotonically_increasing_id()), "known-lines")
    members = join_small(shared, known.select("set", "line", *SKETCH), ["set"])
    members = materialise(members.select("pair", "line", *SKETCH, "at", "many"), "lines-by-pair")
    by_pair = Window.partitionBy("pair").orderBy("line").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    led = members.withColumn("leader", F.first(F.struct("line", *SKETCH, "at")).over(by_pair))
    led = led.where((F.col("line") != F.col("leader.line")) & can_match("leader.", ""))
    led = materialise(led.select(F.col("leader.line").alias("one"), F.col("line").alias("other")).distinct(), "line-pairs")
    decided = similar(docs, known, led)
    members = members.where("many").drop("many")
    earlier = members.select("pair", *(F.col(c).alias(f"one_{c}") for c in ("line", *SKETCH, "at")))
    rest = join_small(members, decided, ["line"], "left_anti").join(earlier, "pair").where((F.col("one_line") < F.col("line")) & can_match("one_", ""))
    rest = rest.select(F.col("one_line").alias("one"), F.col("line").alias("other")).distinct().join(led, ["one", "other"], "left_anti")
    gone = decided.union(similar(docs, known, materialise(rest, "line-pairs")))
    return known.join(gone, "line").select("set")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Places (``doc``, ``part``, ``no``) of all lines to remove."""
    lines = materialise(all_lines(docs), "lines")
    place = F.struct(*LINE)
    copies = materialise(lines.groupBy("set").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "copied-lines")
    # Of lines with the same words, the earliest stands for all.
    heads = join_small(lines, copies, ["set"], "left").where(F.col("first").isNull() | (place == F.col("first"))).drop("first")
    near = materialise(near_lines(docs, heads).withColumn("near", F.lit(True)), "near-lines")
    # Every copy of a line that resembles an earlier one goes, and every copy but the first of the others.
    going = materialise(copies.join(near, "set", "full"), "going-lines")
    return join_small(lines, going, ["set"]).where(F.col("near") | (place != F.col("first"))).select(*LINE)


def remove_repeated_lines(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` without repeated lines; adds ``removed_lines``, their numbers from 0.

    Reading order is by key, then by line. Rows with the same key and text
    count as one document. Null texts stay null. All columns are kept.
    """
    digest = F.pmod(F.xxhash64(text), F.lit(1 << 20)).cast("int")
    own = docs.select(F.col(key).alias("doc"), digest.alias("part"), F.col(text).alias("text")).where("text is not null and doc is not null")
    gone = repeated_lines(own).groupBy("doc", "part").agg(F.sort_array(F.collect_set("no")).alias("gone_"))
    gone = materialise(gone, "removed-lines")
    named = gone.withColumnsRenamed({"doc": "doc_", "part": "part_"})
    keyed = docs.withColumns({"doc_": F.col(key), "part_": digest})
    removed = F.coalesce("gone_", F.expr("cast(array() as array<int>)"))
    kept = F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains(removed, i))
    out = join_small(keyed, named, ["doc_", "part_"], "left")
    return out.withColumns({text: F.when(F.col("gone_").isNull(), F.col(text)).otherwise(F.array_join(kept, "\n")), "removed_lines": removed}).select(
        *docs.columns, "removed_lines"
    )
