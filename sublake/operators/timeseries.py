"""Hourly volume series: anomaly flags and a next-day forecast.

Counts per hour are a hash aggregation over the records. The series has
one row per hour of the covered span, independent of the record volume;
trailing-week statistics come from prefix sums over it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sublake.functions.times import updated_at_value
from sublake.operators.sequence import scan_by_key

WEEK_HOURS = 168


def hourly_series(raw: DataFrame) -> DataFrame:
    """Records per UTC hour, every hour from the first to the last, zeros filled."""
    t = updated_at_value("updatedAt")
    counts = (
        raw.select(F.date_trunc("hour", t).alias("hour_start"))
        .where(F.col("hour_start").isNotNull())
        .groupBy("hour_start")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    span = counts.agg(F.min("hour_start").alias("_lo"), F.max("hour_start").alias("_hi"))
    hours = span.select(
        F.explode(F.sequence("_lo", "_hi", F.make_dt_interval(F.lit(0), F.lit(1)))).alias("hour_start")
    )
    return hours.join(counts, "hour_start", "left").select(
        "hour_start", F.coalesce("records", F.lit(0)).cast("long").alias("records")
    )


def wide(count: str) -> Column:
    """A count whose square can't overflow."""
    return F.col(count).cast("decimal(19,0)")


def volume_anomalies(raw: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Hours whose volume departs from the previous week's hourly volume.

    Trailing-week sums come from prefix sums of the counts and of their
    squares (a range-chunked ordered scan, so no single task holds the
    series), joined back at one hour and 169 hours earlier. The sums are
    exact integers, so a zero spread is detected exactly.
    """
    s = hourly_series(raw).select(
        "hour_start", "records", (wide("records") * wide("records")).cast("decimal(38,0)").alias("_sq"),
        F.lit(1).alias("_one"), F.lit(0).alias("_series"),
    )
    p = scan_by_key(s, "_series", ["hour_start"], running_sums=("records", "_sq", "_one"))
    pre = p.select(F.col("hour_start").alias("_h"), F.col("_run_records").alias("_s1"), F.col("_run__sq").alias("_s2"))
    cur = p.select("hour_start", "records", F.col("_run__one").alias("_i")).where(F.col("_i") > WEEK_HOURS)
    hour = F.make_dt_interval(F.lit(0), F.lit(1))
    upto = pre.select((F.col("_h") + hour).alias("hour_start"), F.col("_s1").alias("_a1"), F.col("_s2").alias("_a2"))
    before = pre.select(
        (F.col("_h") + F.make_dt_interval(F.lit(0), F.lit(WEEK_HOURS + 1))).alias("hour_start"),
        F.col("_s1").alias("_b1"), F.col("_s2").alias("_b2"),
    )
    w = cur.join(upto, "hour_start").join(before, "hour_start", "left").select(
        "hour_start", "records",
        (F.col("_a1") - F.coalesce("_b1", F.lit(0))).alias("_w1"),
        (F.col("_a2") - F.coalesce("_b2", F.lit(0))).alias("_w2"),
    )
    n = WEEK_HOURS
    spread = F.col("_w2") * n - wide("_w1") * wide("_w1")
    mean = F.col("_w1") / F.lit(float(n))
    sd = F.sqrt(spread.cast("double")) / F.lit(float(n))
    dev = F.col("records") - mean
    flagged = F.when(spread == 0, F.col("records") * n != F.col("_w1")).otherwise(F.abs(dev) > threshold * sd)
    z = F.when(spread != 0, dev / sd)
    return w.where(flagged).select(
        "hour_start", "records", mean.alias("baseline_mean"),
        F.when(spread == 0, F.lit(0.0)).otherwise(sd).alias("baseline_sd"), z.alias("z"),
    )


def volume_forecast(raw: DataFrame, weeks: int = 4) -> DataFrame:
    """Next-day hourly volume: seasonal mean by hour of week, with a band.

    Each hour of the day after the last observed hour is forecast as the
    mean of the same hour of the week over the last ``weeks`` weeks,
    scaled by the recent level (last 7 days against those weeks); the
    band is one standard deviation of those same-hour counts.
    """
    s = hourly_series(raw)
    last = s.agg(F.max("hour_start")).scalar()
    hist = s.where(F.col("hour_start") > last - F.make_dt_interval(F.lit(weeks * 7)))
    how = (F.dayofweek("hour_start") * 24 + F.hour("hour_start")).alias("_how")
    season = hist.groupBy(how).agg(
        F.avg("records").alias("_mean"), F.stddev_pop("records").alias("_sd"), F.count(F.lit(1)).alias("_n")
    )
    recent = s.where(F.col("hour_start") > last - F.make_dt_interval(F.lit(7))).agg(F.avg("records")).scalar()
    base = hist.agg(F.avg("records")).scalar()
    level = F.when(base > 0, recent / base).otherwise(F.lit(1.0))
    nxt = s.sparkSession.range(1, 25).select(
        (last + F.make_dt_interval(F.lit(0), F.col("id").cast("int"))).alias("hour_start")
    )
    nxt = nxt.withColumn("_how", F.dayofweek("hour_start") * 24 + F.hour("hour_start"))
    out = nxt.join(season, "_how", "left").select(
        "hour_start",
        (F.coalesce("_mean", F.lit(0.0)) * level).alias("forecast"),
        F.greatest(F.lit(0.0), (F.coalesce("_mean", F.lit(0.0)) - F.coalesce("_sd", F.lit(0.0))) * level).alias(
            "lower"
        ),
        ((F.coalesce("_mean", F.lit(0.0)) + F.coalesce("_sd", F.lit(0.0))) * level).alias("upper"),
        F.coalesce("_n", F.lit(0)).cast("long").alias("history_points"),
    )
    return out.orderBy("hour_start")
