"""Aggregations over subscription records: plan and state summaries, mixes
and breakdowns, and time series by event time.

Price and tier are computed after grouping, on the group key, so the
catalog rule runs once per group instead of once per record. Every
aggregate is a single hash aggregation with a map-side partial step, so
a hot plan or state costs one partial row per task before the shuffle.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sublake.functions.catalog import is_catalog_plan, plan_price, sla_tier, sql_price_case, sql_tier_case
from sublake.functions.text import subscription_key
from sublake.functions.times import sao_paulo_hour, updated_at_value
from sublake.operators.enrich import order_by_plan

_PRICE = sql_price_case("plan")
_TIER = sql_tier_case("plan")

# updatedAt as an instant (13-digit milliseconds or 10-digit seconds), in DuckDB.
SQL_EVENT_TIME = (
    "CASE WHEN regexp_full_match(updatedAt, '[0-9]{13}') THEN make_timestamp(CAST(updatedAt AS BIGINT) * 1000) "
    "WHEN regexp_full_match(updatedAt, '[0-9]{10}') THEN make_timestamp(CAST(updatedAt AS BIGINT) * 1000000) END"
)


def sql_sao_paulo_hour(ts: str) -> str:
    """The São Paulo hour folder of a UTC timestamp expression, in DuckDB."""
    return f"strftime(timezone('America/Sao_Paulo', timezone('UTC', {ts})), '%Y/%m/%d/%H')"


def plan_summary(raw: DataFrame, tb: datetime, ts: datetime, tg: datetime) -> DataFrame:
    """Records per raw plan value with price and tier, stamped with stage times.

    USER_AMOUNT is COUNT(plan), so the NULL-plan group shows 0.
    """
    g = raw.groupBy(F.col("plan").alias("PLAN")).agg(F.count("plan").alias("USER_AMOUNT"))
    out = g.select(
        "PLAN",
        plan_price("PLAN").alias("PRICE"),
        sla_tier("PLAN").alias("SLA"),
        "USER_AMOUNT",
        F.lit(tb).cast("timestamp").alias("BRONZE_EVENT_TIME"),
        F.lit(ts).cast("timestamp").alias("SILVER_EVENT_TIME"),
        F.lit(tg).cast("timestamp").alias("GOLD_EVENT_TIME"),
    )
    return order_by_plan(out)


PLAN_SUMMARY_SQL = f"""
SELECT plan AS PLAN, {_PRICE} AS PRICE, {_TIER} AS SLA, COUNT(plan) AS USER_AMOUNT
FROM raw_subscriptions GROUP BY plan
"""


def plan_state_summary(raw: DataFrame) -> DataFrame:
    """Records per (plan, state) with price and tier, ordered by plan then state."""
    g = raw.groupBy(F.col("plan").alias("PLAN"), F.col("state_UF").alias("STATE_UF")).agg(
        F.count("plan").alias("USER_AMOUNT")
    )
    out = g.select(
        "PLAN", plan_price("PLAN").alias("PRICE"), sla_tier("PLAN").alias("SLA"), "STATE_UF", "USER_AMOUNT"
    )
    return order_by_plan(out, "STATE_UF")


PLAN_STATE_SUMMARY_SQL = f"""
SELECT plan AS PLAN, {_PRICE} AS PRICE, {_TIER} AS SLA, state_UF AS STATE_UF, COUNT(plan) AS USER_AMOUNT
FROM raw_subscriptions GROUP BY plan, state_UF
"""


def plan_prices(raw: DataFrame) -> DataFrame:
    """Every distinct plan value with its catalog price."""
    return raw.select("plan").distinct().select("plan", plan_price("plan").alias("price"))


PLAN_PRICE_SQL = f"SELECT plan, {_PRICE} AS price FROM (SELECT DISTINCT plan FROM raw_subscriptions)"


def plan_tiers(raw: DataFrame) -> DataFrame:
    """Every distinct plan value with its service tier."""
    return raw.select("plan").distinct().select("plan", sla_tier("plan").alias("sla"))


SLA_TIER_SQL = f"SELECT plan, {_TIER} AS sla FROM (SELECT DISTINCT plan FROM raw_subscriptions)"

SLA_SQL_FUNCTION_QUERY = """
SELECT plan, fn_subscription_sla(plan) AS sla, COUNT(*) AS rows
FROM raw_subscriptions GROUP BY plan
"""

SLA_SQL_FUNCTION_SQL = f"SELECT plan, {_TIER} AS sla, COUNT(*) AS rows FROM raw_subscriptions GROUP BY plan"


def row_counts(**stages: DataFrame) -> DataFrame:
    """All rows at each named stage: one (stage, rows) row per stage."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("stage"), "rows")
             for name, df in stages.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stage_row_counts(raw: DataFrame) -> DataFrame:
    """Per landing hour, the rows each snapshot stage would hold for that hour.

    Bronze and silver keep every raw row, so their counts equal the raw
    count; gold has one row per distinct plan value, NULL counting once.
    """
    g = raw.groupBy("landing_hour").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count("plan").alias("planned_rows"),
        (F.countDistinct("plan") + F.max(F.col("plan").isNull().cast("int"))).alias("gold_rows"),
    )
    return g.select(
        "landing_hour",
        "raw_rows",
        F.col("raw_rows").alias("bronze_rows"),
        F.col("raw_rows").alias("silver_rows"),
        "planned_rows",
        F.col("gold_rows").cast("long").alias("gold_rows"),
    )


STAGE_ROW_COUNTS_SQL = """
SELECT landing_hour, COUNT(*) AS raw_rows, COUNT(*) AS bronze_rows, COUNT(*) AS silver_rows,
       COUNT(plan) AS planned_rows,
       COUNT(DISTINCT plan) + MAX(CASE WHEN plan IS NULL THEN 1 ELSE 0 END) AS gold_rows
FROM raw_subscriptions GROUP BY landing_hour
"""


def state_tier_mix(raw: DataFrame) -> DataFrame:
    """Per state, records and share of each service tier."""
    g = raw.groupBy("state_UF", sla_tier("plan").alias("sla")).agg(F.count(F.lit(1)).alias("records"))
    w = Window.partitionBy("state_UF")
    return g.withColumn("share", F.col("records") / F.sum("records").over(w))


STATE_TIER_MIX_SQL = f"""
SELECT state_UF, sla, records, records / SUM(records) OVER (PARTITION BY state_UF) AS share
FROM (SELECT state_UF, {_TIER} AS sla, COUNT(*) AS records FROM raw_subscriptions GROUP BY 1, 2)
"""


def status_payment_breakdown(raw: DataFrame) -> DataFrame:
    """Records and distinct subscriptions per status, payment method and term."""
    return raw.groupBy("status", "payment_method", "payment_term").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct(subscription_key("uid")).alias("subscriptions"),
    )


STATUS_PAYMENT_BREAKDOWN_SQL = """
SELECT status, payment_method, payment_term, COUNT(*) AS records,
       COUNT(DISTINCT translate(uid, 'ABCDEF', 'abcdef')) AS subscriptions
FROM raw_subscriptions GROUP BY 1, 2, 3
"""


def distinct_subscribers_by_plan(raw: DataFrame) -> DataFrame:
    """Distinct subscriptions and records per raw plan value (rows with a uid)."""
    return (
        raw.where(F.col("uid").isNotNull())
        .groupBy("plan")
        .agg(
            F.countDistinct(subscription_key("uid")).alias("subscriptions"),
            F.count(F.lit(1)).alias("records"),
        )
    )


DISTINCT_SUBSCRIBERS_BY_PLAN_SQL = """
SELECT plan, COUNT(DISTINCT translate(uid, 'ABCDEF', 'abcdef')) AS subscriptions, COUNT(*) AS records
FROM raw_subscriptions WHERE uid IS NOT NULL GROUP BY plan
"""


def top_states_per_plan(raw: DataFrame, k: int = 3) -> DataFrame:
    """For each catalog plan, the states with rank at most k by records, ties kept."""
    g = (
        raw.where(is_catalog_plan("plan") & F.col("state_UF").isNotNull())
        .groupBy("plan", "state_UF")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    w = Window.partitionBy("plan").orderBy(F.col("records").desc())
    return g.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= k)


TOP_STATES_PER_PLAN_SQL = """
SELECT * FROM (
  SELECT plan, state_UF, records, CAST(RANK() OVER (PARTITION BY plan ORDER BY records DESC) AS INTEGER) AS rank
  FROM (SELECT plan, state_UF, COUNT(*) AS records FROM raw_subscriptions
        WHERE plan IN ('Basic','Bronze','Business','Diamond','Essential','Free Trial','Gold','Platinum',
                       'Premium','Professional','Silver','Standard','Starter','Student')
          AND state_UF IS NOT NULL GROUP BY 1, 2)
) WHERE rank <= 3
"""


def hourly_plan_counts(raw: DataFrame) -> DataFrame:
    """Records per São Paulo event hour and raw plan value."""
    t = updated_at_value("updatedAt")
    return (
        raw.select(t.alias("_t"), "plan")
        .where(F.col("_t").isNotNull())
        .groupBy(sao_paulo_hour("_t").alias("event_hour"), "plan")
        .agg(F.count(F.lit(1)).alias("records"))
    )


HOURLY_PLAN_COUNTS_SQL = f"""
SELECT {sql_sao_paulo_hour("t")} AS event_hour, plan, COUNT(*) AS records
FROM (SELECT {SQL_EVENT_TIME} AS t, plan FROM raw_subscriptions) WHERE t IS NOT NULL GROUP BY 1, 2
"""


def plan_mix_drift(raw: DataFrame) -> DataFrame:
    """Weekly plan shares and their change from the previous calendar week.

    The weekly table is small (weeks x plans); the previous week's share
    is found with an equi-join on (plan, week_start - 7 days).
    """
    t = updated_at_value("updatedAt")
    weekly = (
        raw.select(t.alias("_t"), "plan")
        .where(F.col("_t").isNotNull())
        .groupBy(F.to_date(F.date_trunc("week", "_t")).alias("week_start"), "plan")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    totals = weekly.groupBy("week_start").agg(F.sum("records").alias("_total"))
    shares = weekly.join(totals, "week_start").withColumn("share", F.col("records") / F.col("_total"))
    prev = shares.select(
        F.date_add("week_start", 7).alias("_pw"), F.col("plan").alias("_pp"), F.col("share").alias("_prev_share")
    )
    first_week = totals.agg(F.min("week_start")).scalar()
    joined = shares.join(
        prev, (F.col("week_start") == F.col("_pw")) & F.col("plan").eqNullSafe(F.col("_pp")), "left"
    ).select("week_start", "plan", "records", "share", "_prev_share")
    change = F.when(F.col("week_start") == first_week, F.lit(None).cast("double")).otherwise(
        F.col("share") - F.coalesce(F.col("_prev_share"), F.lit(0.0))
    )
    return joined.select("week_start", "plan", "records", "share", change.alias("share_change"))


PLAN_MIX_DRIFT_SQL = f"""
WITH w AS (
  SELECT CAST(date_trunc('week', t) AS DATE) AS week_start, plan, COUNT(*) AS records
  FROM (SELECT {SQL_EVENT_TIME} AS t, plan FROM raw_subscriptions) WHERE t IS NOT NULL GROUP BY 1, 2),
s AS (SELECT *, records / SUM(records) OVER (PARTITION BY week_start) AS share FROM w),
f AS (SELECT MIN(week_start) AS first_week FROM w)
SELECT s.week_start, s.plan, s.records, s.share,
       CASE WHEN s.week_start = f.first_week THEN NULL ELSE s.share - COALESCE(p.share, 0) END AS share_change
FROM s CROSS JOIN f
LEFT JOIN s p ON p.week_start = s.week_start - INTERVAL 7 DAY AND p.plan IS NOT DISTINCT FROM s.plan
"""


def daily_active_subscriptions(raw: DataFrame) -> DataFrame:
    """Distinct active subscriptions per UTC day, per tier and overall ('All').

    One pass with a rollup over (day, sla): the (day) level gives 'All'.
    """
    t = updated_at_value("updatedAt")
    rows = raw.select(
        F.to_date(t).alias("day"), sla_tier("plan").alias("sla"), subscription_key("uid").alias("_k")
    ).where(F.col("day").isNotNull() & F.col("_k").isNotNull())
    g = rows.rollup("day", "sla").agg(
        F.countDistinct("_k").alias("subscriptions"), F.grouping_id().alias("_g")
    )
    return g.where(F.col("_g") < 3).select(
        "day",
        F.when(F.col("_g") == 1, F.lit("All")).otherwise(F.col("sla")).alias("sla"),
        "subscriptions",
    )


DAILY_ACTIVE_SUBSCRIPTIONS_SQL = f"""
WITH r AS (
  SELECT CAST(t AS DATE) AS day, {_TIER} AS sla, translate(uid, 'ABCDEF', 'abcdef') AS k
  FROM (SELECT {SQL_EVENT_TIME} AS t, plan, uid FROM raw_subscriptions)
  WHERE t IS NOT NULL AND uid IS NOT NULL)
SELECT day, sla, COUNT(DISTINCT k) AS subscriptions FROM r GROUP BY 1, 2
UNION ALL
SELECT day, 'All' AS sla, COUNT(DISTINCT k) AS subscriptions FROM r GROUP BY 1
"""


def summary_reconciliation(raw: DataFrame, silver: DataFrame, plans: DataFrame, states: DataFrame) -> DataFrame:
    """Four invariant checks over a full load: expected, actual, passed.

    Each figure is a scalar subquery, so the result is one small lazy
    plan; nothing is collected to build it.
    """
    spark = raw.sparkSession
    raw_rows = raw.agg(F.count(F.lit(1))).scalar()
    planned = raw.agg(F.count("plan")).scalar()
    rolled = states.groupBy("PLAN").agg(F.sum("USER_AMOUNT").alias("_s"))
    matched = plans.join(rolled, plans["PLAN"].eqNullSafe(rolled["PLAN"]), "left")
    checks = [
        ("silver_rows", raw_rows, silver.agg(F.count(F.lit(1))).scalar()),
        ("plan_amount", planned, plans.agg(F.sum("USER_AMOUNT")).scalar()),
        ("state_amount", planned, states.agg(F.sum("USER_AMOUNT")).scalar()),
        (
            "state_rollup",
            plans.agg(F.count(F.lit(1))).scalar(),
            matched.agg(F.sum(F.when(F.col("USER_AMOUNT") == F.col("_s"), 1).otherwise(0))).scalar(),
        ),
    ]
    parts = [
        spark.range(1).select(
            F.lit(name).alias("check_name"),
            expected.cast("long").alias("expected"),
            F.coalesce(actual, F.lit(0)).cast("long").alias("actual"),
        )
        for name, expected, actual in checks
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.coalesce(F.col("expected") == F.col("actual"), F.lit(False)))
