"""Approximate counts with stated error: distinct subscriptions, heavy
hitters and tenure quantiles."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sublake.functions.text import subscription_key
from sublake.functions.times import updated_at_value
from sublake.operators.current import tenures
from sublake.session import ensure_checkpoint_dir, ship_library

# Relative standard deviation of the distinct-count sketch. At 1% the
# stated 10% bound sits at ten standard deviations.
DISTINCT_RSD = 0.01


def approx_distinct_subscribers(raw: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """HyperLogLog++ estimates of distinct subscriptions per plan and per day.

    One scan feeds both groupings through grouping sets; the sketches
    merge map-side, so memory per group is fixed however hot the group.
    """
    r = raw.where(F.col("uid").isNotNull()).select(
        "plan", F.to_date(updated_at_value("updatedAt")).alias("day"), subscription_key("uid").alias("_k")
    )
    g = r.groupingSets([["plan"], ["day"]], "plan", "day").agg(
        F.approx_count_distinct("_k", rsd).alias("estimate"), F.grouping_id().alias("_g")
    )
    out = g.select(
        F.when(F.col("_g") == 1, F.lit("plan")).otherwise(F.lit("day")).alias("grain"),
        F.when(F.col("_g") == 1, F.col("plan")).alias("plan"),
        F.when(F.col("_g") == 2, F.col("day")).alias("day"),
        F.col("estimate").cast("double").alias("estimate"),
    )
    return out.where((F.col("grain") == "plan") | F.col("day").isNotNull())


# Counters per Misra-Gries summary. The summary undercounts any item by
# at most N / (k + 1), here under 0.05% of the rows.
HEAVY_HITTER_COUNTERS = 2000


def _misra_gries(k: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        total = 0
        for b in batches:
            keys = b["_k"].dropna()
            total += len(keys)
            counters = counters.add(keys.value_counts(), fill_value=0)
            if len(counters) > k:
                cut = counters.nlargest(k + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        out = pd.DataFrame({"_k": counters.index.astype(object), "_c": counters.values.astype("int64")})
        yield pd.concat(
            [out, pd.DataFrame({"_k": [None], "_c": [total]})], ignore_index=True
        )

    return summarise


def approx_heavy_hitter_uids(raw: DataFrame, k: int = HEAVY_HITTER_COUNTERS) -> DataFrame:
    """Subscriptions with at least 1% of records, from mergeable Misra-Gries summaries.

    Each task folds its Arrow batches into at most k counters and also
    reports its row count; the summaries are merged with one small
    shuffle and reduced to k counters again. Estimates undercount by at
    most N / (k + 1); reporting estimates of at least 0.95% of N keeps
    every subscription with 1% and none below 0.5%.
    """
    keys = raw.select(subscription_key("uid").alias("_k"))
    # The per-task summaries (at most k + 1 rows per task) feed the row total,
    # the merge and the cut; they are checkpointed so all three read one pass.
    ensure_checkpoint_dir(raw.sparkSession)
    ship_library(raw.sparkSession)
    partial = keys.mapInPandas(_misra_gries(k), "_k string, _c long").checkpoint()
    n = partial.where(F.col("_k").isNull()).agg(F.sum("_c")).scalar()
    merged = partial.where(F.col("_k").isNotNull()).groupBy("_k").agg(F.sum("_c").alias("_c"))
    cut = merged.orderBy(F.col("_c").desc()).limit(k + 1).agg(
        F.when(F.count(F.lit(1)) > k, F.min("_c")).otherwise(F.lit(0))
    ).scalar()
    reduced = merged.select("_k", (F.col("_c") - cut).alias("estimate")).where(F.col("estimate") > 0)
    return reduced.where(F.col("estimate") >= n * F.lit(0.0095)).select(
        F.col("_k").alias("uid"), F.col("estimate").cast("long").alias("estimate")
    )


# Accuracy of the quantile sketch: rank error at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_tenure_quantiles(raw: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile tenure per current plan.

    percentile_approx keeps a Greenwald-Khanna summary per group, merged
    map-side; its answers are values drawn from the data.
    """
    t = tenures(raw)
    g = t.groupBy("plan").agg(
        F.count(F.lit(1)).alias("subscriptions"),
        F.percentile_approx("tenure_days", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return g.select(
        "plan",
        "subscriptions",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
    )
