"""Per-subscription state: current records, histories, transitions, cohorts.

A subscription is a non-NULL uid compared ignoring the case of its
hexadecimal letters. Reductions to one row per subscription are hash
aggregations of ``max(struct(order..., payload...))``-style values, which
combine map-side, so the hot monitoring subscription costs one partial
row per task instead of a tenth of the data in one task.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sublake.functions.catalog import plan_price
from sublake.functions.text import subscription_key
from sublake.functions.times import as_utc_instant, birth_date_value, created_at_value, updated_at_value
from sublake.operators.sequence import scan_by_key

CURRENT_FIELDS = ("id", "plan", "status", "payment_method", "payment_term", "state_UF")


def _ranked(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("uid").isNotNull()).select(
        "*",
        subscription_key("uid").alias("_key"),
        updated_at_value("updatedAt").alias("_event"),
        as_utc_instant("landed_at").alias("_landed"),
    )


def current_records(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per subscription: its current record's fields and its record count.

    The current record has the latest event time (rows without one rank
    lowest), then the latest landed_at, then the greatest source_file.
    """
    fields = CURRENT_FIELDS + tuple(e for e in extra if e not in CURRENT_FIELDS)
    r = _ranked(raw)
    order = F.struct(F.col("_event"), F.col("_landed"), F.col("source_file"))
    payload = F.struct(*[F.col(f) for f in fields], F.col("_event").alias("updated_at"))
    g = r.groupBy("_key").agg(F.max_by(payload, order).alias("_cur"), F.count(F.lit(1)).alias("records"))
    return g.select(
        F.col("_key").alias("uid"),
        *[F.col("_cur").getField(f).alias(f) for f in fields],
        F.col("_cur").getField("updated_at").alias("updated_at"),
        "records",
    )


def latest_subscription_state(raw: DataFrame) -> DataFrame:
    """The current record of every subscription: uid, its current fields, update time and record count."""
    return current_records(raw)


AGE_BANDS = ((18, "under_18"), (25, "18_24"), (35, "25_34"), (45, "35_44"), (55, "45_54"), (65, "55_64"))


def age_years(birth, day):
    """Whole years completed from a birth date to a day."""
    before = (F.month(day) < F.month(birth)) | (
        (F.month(day) == F.month(birth)) & (F.dayofmonth(day) < F.dayofmonth(birth))
    )
    return F.year(day) - F.year(birth) - F.when(before, 1).otherwise(0)


def age_band(birth, day):
    """The subscriber's age band on a day; 'unknown' when it cannot be told."""
    age = age_years(birth, day)
    expr = F.when(birth.isNull() | day.isNull() | (age < 0) | (age > 120), F.lit("unknown"))
    for upper, label in AGE_BANDS:
        expr = expr.when(age < upper, F.lit(label))
    return expr.otherwise(F.lit("65_plus"))


def age_band_by_plan(raw: DataFrame) -> DataFrame:
    """Current subscriptions per plan and age band."""
    cur = current_records(raw, extra=("birth_date",))
    band = age_band(birth_date_value("birth_date"), F.to_date("updated_at"))
    return cur.groupBy("plan", band.alias("age_band")).agg(F.count(F.lit(1)).alias("subscriptions"))


def gender_plan_mix(raw: DataFrame) -> DataFrame:
    """Gender mix (M, F, unknown) of current subscriptions within each plan."""
    cur = current_records(raw, extra=("gender",))
    g = F.when(F.col("gender").isin("M", "F"), F.col("gender")).otherwise(F.lit("unknown"))
    counts = cur.groupBy("plan", g.alias("gender")).agg(F.count(F.lit(1)).alias("subscriptions"))
    return counts.withColumn(
        "share", F.col("subscriptions") / F.sum("subscriptions").over(Window.partitionBy("plan"))
    )


def tenures(raw: DataFrame) -> DataFrame:
    """Whole days from createdAt to the update time of each current record."""
    cur = current_records(raw, extra=("createdAt",))
    created = as_utc_instant(created_at_value("createdAt"))
    micros = F.unix_micros(F.col("updated_at")) - F.unix_micros(created)
    days = F.floor(micros / F.lit(86_400_000_000)).cast("long")
    return cur.select("uid", "plan", days.alias("tenure_days")).where(F.col("tenure_days").isNotNull())


def tenure_by_plan(raw: DataFrame) -> DataFrame:
    """Tenure statistics per current plan."""
    return tenures(raw).groupBy("plan").agg(
        F.count(F.lit(1)).alias("subscriptions"),
        F.min("tenure_days").alias("min_days"),
        F.max("tenure_days").alias("max_days"),
        F.avg("tenure_days").alias("avg_days"),
    )


def revenue_by_plan_state(raw: DataFrame) -> DataFrame:
    """List price of currently active subscriptions per plan and state."""
    cur = current_records(raw).where(F.col("status") == "Active")
    return cur.groupBy("plan", "state_UF").agg(
        F.count(F.lit(1)).alias("active_subscriptions"),
        F.sum(plan_price("plan")).cast("decimal(18,2)").alias("price_total"),
    )


def signup_cohorts(raw: DataFrame) -> DataFrame:
    """Active subscriptions per creation-month cohort and months since sign-up."""
    r = raw.where(F.col("uid").isNotNull()).select(
        subscription_key("uid").alias("_key"),
        created_at_value("createdAt").alias("_created"),
        updated_at_value("updatedAt").alias("_event"),
    )
    cohorts = (
        r.groupBy("_key")
        .agg(F.min("_created").alias("_created"))
        .where(F.col("_created").isNotNull())
        .select("_key", F.trunc(F.to_date("_created"), "month").alias("cohort_month"))
    )
    active = (
        r.where(F.col("_event").isNotNull())
        .select("_key", F.trunc(F.to_date("_event"), "month").alias("_month"))
        .distinct()
    )
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    months = (
        F.year("_month") * 12 + F.month("_month") - F.year("cohort_month") * 12 - F.month("cohort_month")
    ).cast("int")
    act = (
        cohorts.join(active, "_key")
        .select("cohort_month", months.alias("months_since"))
        .where(F.col("months_since") >= 0)
        .groupBy("cohort_month", "months_since")
        .agg(F.count(F.lit(1)).alias("active"))
    )
    return act.join(sizes, "cohort_month").select("cohort_month", "months_since", "cohort_size", "active")


SIGNUP_COHORTS_SQL = r"""
WITH r AS (
  SELECT translate(uid, 'ABCDEF', 'abcdef') AS k,
         CASE WHEN regexp_full_match(createdAt, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?')
                   AND CAST(substr(createdAt, 12, 2) AS INTEGER) < 24
              THEN TRY_CAST(replace(createdAt, 'T', ' ') AS TIMESTAMP) END AS c,
         CASE WHEN regexp_full_match(updatedAt, '[0-9]{13}') THEN make_timestamp(CAST(updatedAt AS BIGINT) * 1000)
              WHEN regexp_full_match(updatedAt, '[0-9]{10}') THEN make_timestamp(CAST(updatedAt AS BIGINT) * 1000000)
         END AS t
  FROM raw_subscriptions WHERE uid IS NOT NULL),
cohort AS (SELECT k, CAST(date_trunc('month', MIN(c)) AS DATE) AS cohort_month FROM r GROUP BY k HAVING MIN(c) IS NOT NULL),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM cohort GROUP BY 1),
act AS (SELECT DISTINCT k, CAST(date_trunc('month', t) AS DATE) AS m FROM r WHERE t IS NOT NULL)
SELECT c.cohort_month,
       CAST((year(a.m) * 12 + month(a.m)) - (year(c.cohort_month) * 12 + month(c.cohort_month)) AS INTEGER) AS months_since,
       s.cohort_size, COUNT(*) AS active
FROM cohort c JOIN act a USING (k) JOIN sizes s USING (cohort_month)
WHERE a.m >= c.cohort_month
GROUP BY 1, 2, 3
"""


def _history_rows(raw: DataFrame) -> DataFrame:
    """Distinct raw rows with a subscription and an event time, keyed and ordered.

    Whole rows are compared by their digest, so long fields aren't shuffled.
    """
    return raw.where(F.col("uid").isNotNull()).select(
        F.sha2(F.to_json(F.struct(*raw.columns)), 256).alias("_row"),
        subscription_key("uid").alias("_key"),
        updated_at_value("updatedAt").alias("_event"),
        as_utc_instant("landed_at").alias("_landed"),
        "status",
    ).where(F.col("_event").isNotNull()).distinct().drop("_row")


def status_history_intervals(raw: DataFrame, chunks: int | None = None) -> DataFrame:
    """Validity intervals of each subscription's status, one per unchanged run.

    One ordered scan gives each row its previous status, the next row's
    event time and its position in the subscription. Run starts, plus one
    end marker per subscription, are then scanned again (usually far fewer
    rows): each start's interval ends at the next start, or at the marker.
    """
    rows = _history_rows(raw).withColumn("_one", F.lit(1))
    order = ["_event", "_landed", "status"]
    scanned = scan_by_key(rows, "_key", order, prev_cols=("status",), next_cols=("_event",),
                          running_sums=("_one",), chunks=chunks)
    is_start = F.col("_prev").isNull() | ~F.col("_prev").getField("status").eqNullSafe(F.col("status"))
    starts = scanned.where(is_start).select(
        "_key", F.col("_run__one").alias("_idx"), "status", "_event", F.lit(False).alias("_end")
    )
    ends = scanned.where(F.col("_next").isNull()).select(
        "_key", (F.col("_run__one") + 1).alias("_idx"), F.lit(None).cast("string").alias("status"),
        F.lit(None).cast("timestamp").alias("_event"), F.lit(True).alias("_end"),
    )
    bounds = scan_by_key(starts.unionByName(ends), "_key", ["_idx"], next_cols=("_idx", "_event", "_end"),
                         chunks=chunks)
    nxt = F.col("_next")
    return bounds.where(~F.col("_end")).select(
        F.col("_key").alias("uid"),
        "status",
        F.col("_event").alias("valid_from"),
        F.when(~nxt.getField("_end"), nxt.getField("_event")).alias("valid_to"),
        (nxt.getField("_idx") - F.col("_idx")).cast("long").alias("records"),
    )


def status_transition_matrix(raw: DataFrame, chunks: int | None = None) -> DataFrame:
    """Counts and probabilities of status changes between consecutive updates."""
    rows = _history_rows(raw).where(F.col("status").isNotNull())
    scanned = scan_by_key(rows, "_key", ["_event", "_landed", "status"], prev_cols=("status",), chunks=chunks)
    pairs = scanned.where(F.col("_prev").isNotNull()).select(
        F.col("_prev").getField("status").alias("from_status"), F.col("status").alias("to_status")
    )
    g = pairs.groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("transitions"))
    return g.withColumn(
        "probability", F.col("transitions") / F.sum("transitions").over(Window.partitionBy("from_status"))
    )


# Bound on the number of statuses whose transition matrix may be brought
# to the driver to solve for the stationary distribution.
MAX_STATUSES = 1000


def stationary_distribution(matrix: DataFrame) -> DataFrame:
    """Long-run share of each status from a transition matrix.

    The matrix has one row per (from, to) status pair, so it is tiny; it
    is solved on the driver with numpy after a checked size bound. The
    chain must be irreducible or the job fails.
    """
    spark = matrix.sparkSession
    rows = matrix.select("from_status", "to_status", "transitions").limit(MAX_STATUSES * MAX_STATUSES + 1).collect()
    states = sorted({r["from_status"] for r in rows})
    if len(rows) > MAX_STATUSES * MAX_STATUSES or len(states) > MAX_STATUSES:
        raise ValueError(f"more than {MAX_STATUSES} statuses; the chain is too large to solve here")
    index = {s: i for i, s in enumerate(states)}
    n = len(states)
    if n == 0:
        raise ValueError("no transitions observed")
    p = np.zeros((n, n))
    for f, t, c in rows:
        if t in index:
            p[index[f], index[t]] += c
    sums = p.sum(axis=1, keepdims=True)
    if (sums == 0).any():
        raise ValueError("a status has no transitions into observed statuses; chain not irreducible")
    p = p / sums
    reach = (p > 0).astype(int) + np.eye(n, dtype=int)
    for _ in range(max(1, int(np.ceil(np.log2(max(n, 2)))) + 1)):
        reach = ((reach @ reach) > 0).astype(int)
    if not reach.all():
        raise ValueError("the status chain is not irreducible; the stationary distribution is not unique")
    a = np.vstack([p.T - np.eye(n), np.ones((1, n))])
    b = np.zeros(n + 1)
    b[-1] = 1.0
    pi, *_ = np.linalg.lstsq(a, b, rcond=None)
    pi = np.clip(pi, 0.0, None)
    pi = pi / pi.sum()
    return spark.createDataFrame([(s, float(pi[index[s]])) for s in states], "status string, probability double")
