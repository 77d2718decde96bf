"""Recurring list-price revenue from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sublake.functions.catalog import plan_price, sql_price_case
from sublake.functions.text import subscription_key
from sublake.functions.times import as_utc_instant, updated_at_value

MONEY = "decimal(18,2)"


def monthly_revenue_bridge(raw: DataFrame) -> DataFrame:
    """Per month, revenue at both ends and what was gained, raised, lowered and lost.

    A subscription is worth its list price while its latest record is active.
    Its records are first reduced to one per month, so no later step depends
    on how many it has.
    """
    worth = F.when(F.col("status") == "Active", plan_price("plan")).otherwise(0).cast(MONEY)
    rows = raw.where("uid is not null").select(
        subscription_key("uid").alias("key"), updated_at_value("updatedAt").alias("event"),
        as_utc_instant("landed_at").alias("landed"), worth.alias("worth"),
    ).where("event is not null")
    ends = rows.groupBy("key", F.trunc("event", "month").alias("month")).agg(
        F.max_by("worth", F.struct("event", "landed", "worth")).alias("now")
    )
    before = F.lag("now").over(Window.partitionBy("key").orderBy("month"))
    moves = ends.withColumn("was", F.coalesce(before, F.lit(0).cast(MONEY)))
    was, now = F.col("was"), F.col("now")
    kinds = {
        "gained": F.when((was == 0) & (now > 0), now),
        "raised": F.when((was > 0) & (now > was), now - was),
        "lowered": F.when((now > 0) & (now < was), was - now),
        "lost": F.when((was > 0) & (now == 0), was),
    }
    sums = moves.groupBy("month").agg(*(F.coalesce(F.sum(v), F.lit(0)).cast(MONEY).alias(k) for k, v in kinds.items()))
    # From here on there is one row a month.
    by_month = Window.orderBy("month")
    last = F.coalesce(F.add_months(F.lead("month").over(by_month), -1), F.col("month"))
    every = sums.withColumn("last", last).select(
        F.posexplode(F.expr("sequence(month, last, interval 1 month)")).alias("later", "month"),
        *(F.when(F.col("later") == 0, F.col(k)).otherwise(0).cast(MONEY).alias(k) for k in kinds),
    )
    change = F.col("gained") + F.col("raised") - F.col("lowered") - F.col("lost")
    closing = F.sum(change).over(by_month)
    return every.select(
        "month", (closing - change).cast(MONEY).alias("opening"), *kinds, closing.cast(MONEY).alias("closing")
    )


MONTHLY_REVENUE_BRIDGE_SQL = f"""
WITH r AS (SELECT lower(uid) AS k, landed_at,
    CASE WHEN regexp_full_match(updatedAt, '[0-9]{{13}}') THEN make_timestamp(CAST(updatedAt AS BIGINT) * 1000)
         WHEN regexp_full_match(updatedAt, '[0-9]{{10}}') THEN make_timestamp(CAST(updatedAt AS BIGINT) * 1000000) END AS t,
    CASE WHEN status = 'Active' THEN {sql_price_case("plan")} ELSE 0 END AS worth
  FROM raw_subscriptions WHERE uid IS NOT NULL),
months AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(t)), date_trunc('month', max(t)), INTERVAL 1 MONTH)) AS DATE) AS m FROM r),
ends AS (SELECT m, k, worth FROM months JOIN r ON t < m + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY m, k ORDER BY t DESC, landed_at DESC, worth DESC) = 1),
moves AS (SELECT a.m, a.worth AS now, coalesce(b.worth, 0) AS was
  FROM ends a LEFT JOIN ends b ON a.k = b.k AND b.m = a.m - INTERVAL 1 MONTH)
SELECT m AS month, CAST(sum(was) AS DECIMAL(18,2)) AS opening,
  CAST(sum(CASE WHEN was = 0 THEN now ELSE 0 END) AS DECIMAL(18,2)) AS gained,
  CAST(sum(CASE WHEN was > 0 AND now > was THEN now - was ELSE 0 END) AS DECIMAL(18,2)) AS raised,
  CAST(sum(CASE WHEN now > 0 AND now < was THEN was - now ELSE 0 END) AS DECIMAL(18,2)) AS lowered,
  CAST(sum(CASE WHEN now = 0 THEN was ELSE 0 END) AS DECIMAL(18,2)) AS lost,
  CAST(sum(now) AS DECIMAL(18,2)) AS closing
FROM moves GROUP BY m
"""
