"""Stage projections: stage stamps, conformed silver columns, plan facts.

Each function is a pure DataFrame -> DataFrame step; callers pass in the
stage times so that a run is repeatable and every row of a stage carries
the same literal instant.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sublake.functions.catalog import plan_price, sla_tier

STAGE_COLUMN = {
    "bronze": "BRONZE_EVENT_TIME",
    "silver": "SILVER_EVENT_TIME",
    "gold": "GOLD_EVENT_TIME",
}

# Raw field -> silver column. The subscription fields get a prefix; the
# person and time fields are only upper-cased.
CONFORMED: tuple[tuple[str, str], ...] = (
    ("id", "SUBSCRIPTION_ID"),
    ("uid", "SUBSCRIPTION_UID"),
    ("plan", "SUBSCRIPTION_PLAN"),
    ("status", "SUBSCRIPTION_STATUS"),
    ("payment_term", "SUBSCRIPTION_PAYMENT_TERM"),
    ("payment_method", "SUBSCRIPTION_PAYMENT_METHOD"),
    ("subscription_term", "SUBSCRIPTION_TERM"),
    ("user_name", "USER_NAME"),
    ("birth_date", "BIRTH_DATE"),
    ("gender", "GENDER"),
    ("address", "ADDRESS"),
    ("state_UF", "STATE_UF"),
    ("createdAt", "CREATEDAT"),
    ("updatedAt", "UPDATEDAT"),
)

SILVER_ORDER: tuple[str, ...] = (
    "SUBSCRIPTION_ID",
    "SUBSCRIPTION_UID",
    "SUBSCRIPTION_PLAN",
    "SUBSCRIPTION_SLA",
    "SUBSCRIPTION_PRICE",
    "SUBSCRIPTION_STATUS",
    "SUBSCRIPTION_PAYMENT_TERM",
    "SUBSCRIPTION_PAYMENT_METHOD",
    "SUBSCRIPTION_TERM",
    "USER_NAME",
    "BIRTH_DATE",
    "GENDER",
    "ADDRESS",
    "STATE_UF",
    "CREATEDAT",
    "UPDATEDAT",
)


def stamp_stage(df: DataFrame, stage: str, at: datetime) -> DataFrame:
    """Add the stage's processing time as one literal instant."""
    return df.withColumn(STAGE_COLUMN[stage], F.lit(at).cast("timestamp"))


def conform_columns(df: DataFrame) -> DataFrame:
    """Rename raw fields to their silver names; other columns pass through."""
    renames = dict(CONFORMED)
    return df.select(*[F.col(c).alias(renames.get(c, c)) for c in df.columns])


def enrich_subscriptions(df: DataFrame) -> DataFrame:
    """Silver rows: conformed columns plus tier and price, one per input row.

    Stage-time columns already on the input (for example
    BRONZE_EVENT_TIME on stored bronze) are kept after the silver fields.
    """
    c = conform_columns(df)
    extra = [x for x in c.columns if x not in SILVER_ORDER]
    cols = []
    for name in SILVER_ORDER:
        if name == "SUBSCRIPTION_SLA":
            cols.append(sla_tier("SUBSCRIPTION_PLAN").alias(name))
        elif name == "SUBSCRIPTION_PRICE":
            cols.append(plan_price("SUBSCRIPTION_PLAN").alias(name))
        else:
            cols.append(F.col(name))
    return c.select(*cols, *[F.col(x) for x in extra])


def plan_facts(silver: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Narrow silver to PLAN, PRICE and SLA plus the requested columns."""
    return silver.select(
        F.col("SUBSCRIPTION_PLAN").alias("PLAN"),
        F.col("SUBSCRIPTION_PRICE").alias("PRICE"),
        F.col("SUBSCRIPTION_SLA").alias("SLA"),
        *[F.col(k) for k in keep],
    )


def query_views(spark: SparkSession, sql: str, **frames: DataFrame) -> DataFrame:
    """Name DataFrames as replaceable session views and run SQL over them."""
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(sql)


def order_by_plan(df: DataFrame, *tie_breakers: str) -> DataFrame:
    """Sort a summary by PLAN ascending, NULL first, then tie-breakers."""
    keys = [F.col("PLAN").asc_nulls_first()] + [F.col(t).asc_nulls_first() for t in tie_breakers]
    return df.orderBy(*keys)


def preview(df: DataFrame, n: int = 20, order_by: tuple[str, ...] | None = None) -> DataFrame:
    """The first ``n`` rows, in a fixed order when one is given.

    An ordered preview is a top-k: each task keeps only its n best rows,
    so no full sort or shuffle of the stage happens.
    """
    if order_by:
        return df.orderBy(*[F.col(c).asc_nulls_last() for c in order_by]).limit(n)
    return df.limit(n)


def with_date_partition(df: DataFrame, ts_col: str = "GOLD_EVENT_TIME") -> DataFrame:
    """Add DATE, the UTC date of the stage time, for partitioned writes."""
    return df.withColumn("DATE", F.to_date(F.col(ts_col)))
