"""Distinct active subscriptions in any range of weeks, from small stored hourly sketches.

A sketch takes at most 16 KB however many subscriptions it counts, and sketches of
several hours combine into one. Ranges are answered without the records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sublake.functions.text import subscription_key
from sublake.functions.times import updated_at_value

PRECISION = 14
"""Base-2 logarithm of a sketch's registers: a standard error of 0.8 %, so 5 % is never met in practice."""


def hourly_sketches(raw: DataFrame) -> DataFrame:
    """One row per UTC ``hour`` with events: a HyperLogLog ``sketch`` of its subscriptions.

    Rows without a uid or an event time are left out; repeated rows change nothing.
    """
    rows = raw.select(subscription_key("uid").alias("key"), F.date_trunc("hour", updated_at_value("updatedAt")).alias("hour"))
    return rows.where("key is not null and hour is not null").groupBy("hour").agg(F.hll_sketch_agg("key", F.lit(PRECISION)).alias("sketch"))


def weekly_sketches(hours: DataFrame) -> DataFrame:
    """Hourly sketches combined into one per ``week``, named by its Monday."""
    return hours.groupBy(F.to_date(F.date_trunc("week", "hour")).alias("week")).agg(F.hll_union_agg("sketch").alias("sketch"))


def active_in_every_range(weeks: DataFrame) -> DataFrame:
    """The estimate for every pair of weeks (``from_week``, ``to_week``), weeks between them included.

    ``weeks`` should be stored. Each start's sketches are combined week after
    week, so a range costs one more combination than the range before it.
    """
    starts = [r.week for r in weeks.select("week").orderBy("week").collect()]
    if not starts:
        return weeks.select(F.col("week").alias("from_week"), F.col("week").alias("to_week"), F.lit(0.0).alias("estimate"))
    reached = F.filter(F.lit(starts), lambda start: start <= F.col("week"))
    ranges = weeks.select(F.explode(reached).alias("from_week"), F.col("week").alias("to_week"), "sketch")
    so_far = F.hll_union_agg("sketch").over(Window.partitionBy("from_week").orderBy("to_week"))
    return ranges.select("from_week", "to_week", F.hll_sketch_estimate(so_far).cast("double").alias("estimate"))
