"""Data-quality reports over the raw zone.

Plan spellings, field profiles, duplicates, id collisions, hot keys,
address/state agreement, late arrivals and rule-based quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sublake.functions.catalog import PLAN_NAMES, is_catalog_plan
from sublake.functions.text import (
    BRAZIL_UFS,
    UUID_PATTERN,
    address_state,
    flatten_address,
    is_blank,
    near_plan_key,
    subscription_key,
)
from sublake.functions.times import as_utc_instant, sao_paulo_hour, updated_at_value
from sublake.schemas import LANDING_FIELDS, RAW_FIELDS


def near_plan(value) -> F.Column:
    """The catalog plan a value nearly matches: padding and case ignored."""
    key = near_plan_key(value)
    expr = None
    for name in PLAN_NAMES:
        cond = key == F.lit(name.lower())
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def unknown_plan_report(raw: DataFrame) -> DataFrame:
    """Plan values outside the catalog, with counts and their near catalog plan."""
    g = (
        raw.where(F.col("plan").isNotNull() & ~is_catalog_plan("plan"))
        .groupBy("plan")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("uid").alias("subscriptions"))
    )
    return g.select("plan", "rows", "subscriptions", near_plan("plan").alias("near_plan"))


UNKNOWN_PLAN_REPORT_SQL = r"""
SELECT plan, COUNT(*) AS rows, COUNT(DISTINCT uid) AS subscriptions,
       CASE lower(trim(regexp_replace(plan, '[ \t\r\n\x{00A0}]+', ' ', 'g'), ' '))
""" + "".join(f"         WHEN '{p.lower()}' THEN '{p}'\n" for p in PLAN_NAMES) + """       END AS near_plan
FROM raw_subscriptions
WHERE plan IS NOT NULL AND plan NOT IN (""" + ", ".join(f"'{p}'" for p in PLAN_NAMES) + """)
GROUP BY plan
"""


def field_quality_profile(raw: DataFrame) -> DataFrame:
    """Nulls, blanks, distinct values and lengths of each of the 14 raw fields.

    The fields are unpivoted to (field, value) and reduced in two hash
    aggregations: first per distinct (field, value), which combines
    map-side, then per field over those distinct values.
    """
    spark = raw.sparkSession
    long = raw.select(
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("value")) for f in RAW_FIELDS])
        ).alias("_fv")
    ).select("_fv.field", "_fv.value")
    per_value = long.groupBy("field", "value").agg(F.count(F.lit(1)).alias("_n"))
    per_field = per_value.groupBy("field").agg(
        F.sum("_n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("_n"))), F.lit(0)).alias("nulls"),
        F.coalesce(F.sum(F.when(is_blank("value"), F.col("_n"))), F.lit(0)).alias("blanks"),
        F.count("value").alias("distinct_values"),
        F.min(F.length("value")).alias("min_length"),
        F.max(F.length("value")).alias("max_length"),
    )
    fields = spark.createDataFrame([(f,) for f in RAW_FIELDS], "field string")
    return F.broadcast(fields).join(per_field, "field", "left").select(
        "field",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("nulls", F.lit(0)).cast("long").alias("nulls"),
        F.coalesce("blanks", F.lit(0)).cast("long").alias("blanks"),
        F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"),
        F.col("min_length").cast("int"),
        F.col("max_length").cast("int"),
    )


FIELD_QUALITY_PROFILE_SQL = r"""
WITH long AS (
  SELECT field, value FROM (
    SELECT address, birth_date, createdAt, gender, CAST(id AS VARCHAR) AS id, payment_method, payment_term,
           plan, state_UF, status, subscription_term, uid, updatedAt, user_name FROM raw_subscriptions)
  UNPIVOT INCLUDE NULLS (value FOR field IN (address, birth_date, createdAt, gender, id, payment_method,
        payment_term, plan, state_UF, status, subscription_term, uid, updatedAt, user_name)))
SELECT field, COUNT(*) AS rows, COUNT(*) - COUNT(value) AS nulls,
       COUNT(CASE WHEN regexp_full_match(value, '[ \t\r\n\x{00A0}]*') THEN 1 END) AS blanks,
       COUNT(DISTINCT value) AS distinct_values,
       CAST(MIN(length(value)) AS INTEGER) AS min_length, CAST(MAX(length(value)) AS INTEGER) AS max_length
FROM long GROUP BY field
"""


def exact_duplicate_rows(raw: DataFrame) -> DataFrame:
    """Groups of two or more raw rows equal in all 17 columns (NULLs equal)."""
    cols = list(LANDING_FIELDS) + list(RAW_FIELDS)
    g = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
    return g.select(
        "landing_hour", "source_file", as_utc_instant("landed_at").alias("landed_at"), *RAW_FIELDS, "copies"
    )


EXACT_DUPLICATE_ROWS_SQL = """
SELECT landing_hour, source_file, landed_at, address, birth_date, createdAt, gender, id, payment_method,
       payment_term, plan, state_UF, status, subscription_term, uid, updatedAt, user_name, COUNT(*) AS copies
FROM raw_subscriptions
GROUP BY ALL HAVING COUNT(*) >= 2
"""


def id_collision_report(raw: DataFrame) -> DataFrame:
    """Numeric ids shared by two or more distinct subscriptions."""
    return (
        raw.where(F.col("id").isNotNull() & F.col("uid").isNotNull())
        .groupBy("id")
        .agg(
            F.countDistinct(subscription_key("uid")).alias("subscriptions"),
            F.count(F.lit(1)).alias("records"),
        )
        .where(F.col("subscriptions") >= 2)
    )


ID_COLLISION_REPORT_SQL = """
SELECT id, COUNT(DISTINCT translate(uid, 'ABCDEF', 'abcdef')) AS subscriptions, COUNT(*) AS records
FROM raw_subscriptions WHERE id IS NOT NULL AND uid IS NOT NULL
GROUP BY id HAVING COUNT(DISTINCT translate(uid, 'ABCDEF', 'abcdef')) >= 2
"""


def top_counts_with_rank(counts: DataFrame, value: str, k: int) -> DataFrame:
    """Rows whose rank by ``value`` (1 + number strictly greater) is at most k.

    The k-th largest value is found with a distributed top-k (each task
    keeps k rows); every row at or above it has rank at most k. Ranks
    come from a histogram of the at most k distinct values at or above
    the cut, so no global sort of the counts is needed.
    """
    cut = counts.orderBy(F.col(value).desc()).limit(k).agg(F.min(value)).scalar()
    top = counts.where(F.col(value) >= cut)
    hist = top.groupBy(value).agg(F.count(F.lit(1)).alias("_same"))
    # At most k distinct values reach the cut, so this side has at most k rows.
    above = Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(
        value, (F.lit(1) + F.coalesce(F.sum("_same").over(above), F.lit(0))).cast("int").alias("rank")
    )
    return top.join(F.broadcast(ranks), value)


def hot_subscription_report(raw: DataFrame, k: int = 10) -> DataFrame:
    """Subscriptions with the most raw records: rank at most k, ties kept."""
    rows = raw.where(F.col("uid").isNotNull())
    total = rows.agg(F.count(F.lit(1))).scalar()
    counts = rows.groupBy(subscription_key("uid").alias("uid")).agg(F.count(F.lit(1)).alias("records"))
    top = top_counts_with_rank(counts, "records", k)
    return top.select("uid", "records", (F.col("records") / total).alias("share"), "rank")


HOT_SUBSCRIPTION_REPORT_SQL = """
SELECT uid, records, share, rank FROM (
  SELECT uid, records, records / SUM(records) OVER () AS share,
         CAST(RANK() OVER (ORDER BY records DESC) AS INTEGER) AS rank
  FROM (SELECT translate(uid, 'ABCDEF', 'abcdef') AS uid, COUNT(*) AS records
        FROM raw_subscriptions WHERE uid IS NOT NULL GROUP BY 1)
) WHERE rank <= 10
"""


def address_state_mismatch(raw: DataFrame) -> DataFrame:
    """Per state code: rows, rows whose address ends in a state, and matches."""
    a = address_state("address")
    r = raw.select("state_UF", a.alias("_a"))
    return r.groupBy("state_UF").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("_a").alias("with_address_uf"),
        F.count(F.when(F.col("_a") == F.col("state_UF"), 1)).alias("matching"),
    )


ADDRESS_STATE_MISMATCH_SQL = """
SELECT state_UF, COUNT(*) AS rows, COUNT(a) AS with_address_uf, COUNT(CASE WHEN a = state_UF THEN 1 END) AS matching
FROM (SELECT state_UF,
             NULLIF(regexp_extract(rtrim(translate(address, chr(13) || chr(10), '  '), ' '), '/ *([A-Z]{2})$', 1), '') AS a
      FROM raw_subscriptions)
GROUP BY state_UF
"""


def late_arrivals(raw: DataFrame) -> DataFrame:
    """Per landing folder: rows landing after (or before) their event hour."""
    t = updated_at_value("updatedAt")
    r = raw.select("landing_hour", as_utc_instant("landed_at").alias("_landed"), t.alias("_t")).where(
        F.col("_t").isNotNull()
    )
    hour = sao_paulo_hour("_t")
    delay = F.floor((F.unix_micros("_landed") - F.unix_micros("_t")) / F.lit(1_000_000)).cast("long")
    return r.groupBy("landing_hour").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(hour < F.col("landing_hour"), 1)).alias("late_rows"),
        F.count(F.when(hour > F.col("landing_hour"), 1)).alias("early_rows"),
        F.max(delay).alias("max_delay_s"),
    )


LATE_ARRIVALS_SQL = """
SELECT landing_hour, COUNT(*) AS rows,
       COUNT(CASE WHEN h < landing_hour THEN 1 END) AS late_rows,
       COUNT(CASE WHEN h > landing_hour THEN 1 END) AS early_rows,
       MAX(CAST(floor((epoch_us(landed_at) - epoch_us(t)) / 1000000.0) AS BIGINT)) AS max_delay_s
FROM (SELECT landing_hour, landed_at, t,
             strftime(timezone('America/Sao_Paulo', timezone('UTC', t)), '%Y/%m/%d/%H') AS h
      FROM (SELECT landing_hour, landed_at,
                   CASE WHEN regexp_full_match(updatedAt, '[0-9]{13}') THEN make_timestamp(CAST(updatedAt AS BIGINT) * 1000)
                        WHEN regexp_full_match(updatedAt, '[0-9]{10}') THEN make_timestamp(CAST(updatedAt AS BIGINT) * 1000000)
                   END AS t
            FROM raw_subscriptions))
WHERE t IS NOT NULL GROUP BY landing_hour
"""

QUARANTINE_REASONS = ("unreadable", "missing_id", "bad_uid", "unknown_plan", "bad_state", "bad_updated_at")


def quarantine_reasons(df: DataFrame) -> F.Column:
    """The rule violations of a raw row, in a fixed order; empty when clean."""
    unreadable = F.coalesce(*[F.col(f).cast("string") for f in RAW_FIELDS]).isNull()
    rules = [
        (F.col("id").isNull(), "missing_id"),
        (F.col("uid").isNull() | ~F.col("uid").rlike(UUID_PATTERN), "bad_uid"),
        (~is_catalog_plan("plan"), "unknown_plan"),
        (~F.coalesce(F.col("state_UF").isin(*BRAZIL_UFS), F.lit(False)), "bad_state"),
        (~F.coalesce(F.col("updatedAt").rlike("^[0-9]{13}\\z"), F.lit(False)), "bad_updated_at"),
    ]
    found = F.filter(F.array(*[F.when(c, F.lit(name)) for c, name in rules]), lambda x: x.isNotNull())
    return F.when(unreadable, F.array(F.lit("unreadable"))).otherwise(found)


def flatten_addresses(raw: DataFrame) -> DataFrame:
    """uid and the one-line address of every raw row."""
    return raw.select("uid", flatten_address("address").alias("address"))


FLATTEN_ADDRESS_SQL = "SELECT uid, translate(address, chr(13) || chr(10), '  ') AS address FROM raw_subscriptions"
