"""Document fingerprints: all shingle hashes below a fixed fraction of their range.

A sketch grows with its text, so the share of a short text that a long one
contains can be estimated as well as the likeness of two equals. Texts with few
hashes below the fraction keep their ``LEAST`` smallest ones. Sketches merge: the
union of two, cut by the same rule, is the sketch of both texts together.
Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
RANGE = 1 << 32
KEPT_BELOW = RANGE // 16
LEAST = 64


def shingle_hashes(text: Column) -> Column:
    """A 32-bit hash of every run of five words; of all words where there are fewer."""

    def hashed(words: Column) -> Column:
        last = F.greatest(F.size(words) - SHINGLE_WORDS, F.lit(0))
        return F.transform(
            F.sequence(F.lit(0), last),
            lambda i: F.shiftrightunsigned(F.xxhash64(*(F.get(words, i + k) for k in range(SHINGLE_WORDS))), 32),
        )

    # Binding the words as a variable splits the text once, not once for each shingle.
    return F.get(F.transform(F.array(F.split(F.coalesce(text, F.lit("")), " ")), hashed), F.lit(0))


def with_sketch(df: DataFrame, text: Column, name: str) -> DataFrame:
    """``df`` with the sorted sketch of a text; null counts as empty."""
    all_hashes = df.withColumn(name, shingle_hashes(text))
    both = all_hashes.withColumn(
        name, F.struct(F.col(name).alias("all"), F.array_distinct(F.filter(name, lambda h: h < KEPT_BELOW)).alias("low"))
    )
    return both.withColumn(
        name,
        F.when(F.size(F.col(name)["low"]) >= LEAST, F.sort_array(F.col(name)["low"]))
        .otherwise(F.slice(F.sort_array(F.array_distinct(F.col(name)["all"])), 1, LEAST)),
    )


def merged(a: Column, b: Column) -> Column:
    """The sketch of two texts taken together."""
    union = F.sort_array(F.array_union(a, b))
    low = F.filter(union, lambda h: h < KEPT_BELOW)
    return F.when(F.size(low) >= LEAST, low).otherwise(F.slice(union, 1, LEAST))


def limit(sketch: Column) -> Column:
    """Every hash of the text below this limit is in its sketch."""
    return F.when(F.size(sketch) < LEAST, F.lit(RANGE)).otherwise(
        F.greatest(F.lit(KEPT_BELOW), F.element_at(sketch, -1) + 1)
    )


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the smaller text's shingles that the other holds, 0 to 1."""
    shared_limit = F.least(limit(a), limit(b))

    def share(top: Column) -> Column:
        x, y = F.filter(a, lambda h: h < top), F.filter(b, lambda h: h < top)
        return F.size(F.array_intersect(x, y)) / F.greatest(F.least(F.size(x), F.size(y)), F.lit(1))

    return F.get(F.transform(F.array(shared_limit), share), F.lit(0))


def as_text(sketch: Column) -> Column:
    """Eight hexadecimal digits for each hash."""
    return F.array_join(F.transform(sketch, lambda h: F.substr(F.hex(h + RANGE), F.lit(2))), "")


def with_next(docs: DataFrame, columns: list[str], key: str = "doc_id") -> DataFrame:
    """Each row with ``next_<column>`` of the next row by key; the first follows the last.

    Rows are sorted in key ranges, a few for each shuffle partition. The first
    row of a range is also sent to the range before it, so no range needs
    another one's rows, and wide columns are shuffled once. Null keys come first.
    """
    ranges = 3 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.select(F.percentile_approx(key, [i / ranges for i in range(1, ranges)], 20 * ranges).alias("c")).first().c

    def range_of(starts: list) -> Column:
        return F.size(F.filter(F.lit(starts), lambda s: s <= F.col(key))) if starts else F.lit(0)

    # Approximate cuts fall between keys; the ranges' own first keys are exact.
    in_range = docs.where(F.col(key).isNotNull()).groupBy(range_of(sorted(set(cuts or []))).alias("r"))
    firsts = sorted(r.k for r in in_range.agg(F.min(key).alias("k")).collect())
    n = max(1, len(firsts))
    own = F.greatest(range_of(firsts[1:]), F.lit(0)) if firsts else F.lit(0)
    leads = F.col(key).isNull() | (F.col(key).isin(firsts) if firsts else F.lit(False))
    here = F.struct(own.alias("range"), F.lit(False).alias("ahead"))
    before = F.struct(F.pmod(own - 1, F.lit(n)).alias("range"), F.lit(True).alias("ahead"))
    dealt = docs.select("*", F.explode(F.when(leads, F.array(here, before)).otherwise(F.array(here))).alias("at_"))
    order = Window.partitionBy("at_.range").orderBy("at_.ahead", key, *columns)
    following = {f"next_{c}": F.lead(c).over(order) for c in columns}
    return dealt.withColumns(following).where(~F.col("at_.ahead")).drop("at_")
