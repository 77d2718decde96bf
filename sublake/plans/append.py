"""The append pipeline: one raw hour and its per-state summary are appended
to two catalog tables that grow with every run.

The summary table holds no batch key: rerunning an hour appends it again,
so readers total USER_AMOUNT across batches (``cumulative_totals``).
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sublake.functions.catalog import plan_price, sla_tier
from sublake.functions.times import hour_folder
from sublake.operators.summaries import row_counts
from sublake.schemas import RAW_DDL, RAW_FIELDS
from sublake.sources.catalog import append_table, create_namespace, create_table, read_table
from sublake.sources.raw import RawZone

RAW_TABLE = "raw_subscriptions"
SUMMARY_TABLE = "plan_state_summary"
SUMMARY_DDL = "PLAN STRING, PRICE DECIMAL(4,2), SLA STRING, USER_AMOUNT BIGINT, STATE_UF STRING"


def ensure_append_tables(
    spark: SparkSession, namespace: str, location: str | None = None, using: str = "parquet"
) -> tuple[str, str]:
    """Create the namespace and both tables if absent; return their names.

    ``using="iceberg"`` creates Iceberg tables in a session with an Iceberg
    catalog.
    """
    create_namespace(spark, namespace, location)
    raw_name, summary_name = f"{namespace}.{RAW_TABLE}", f"{namespace}.{SUMMARY_TABLE}"
    create_table(spark, raw_name, RAW_DDL, using=using)
    create_table(spark, summary_name, SUMMARY_DDL, using=using)
    return raw_name, summary_name


def summary_batch(rows: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per (plan, state) counts of planned rows, with price and tier."""
    g = rows.groupBy(*by, F.col("plan").alias("PLAN"), F.col("state_UF").alias("STATE_UF")).agg(
        F.count("plan").alias("USER_AMOUNT")
    )
    return g.select(
        *by, "PLAN", plan_price("PLAN").alias("PRICE"), sla_tier("PLAN").alias("SLA"), "STATE_UF", "USER_AMOUNT"
    )


@dataclass
class AppendResult:
    folder: str
    summary: DataFrame
    hour_rows: int
    raw_table_rows: int


def run_append_pipeline(
    spark: SparkSession,
    zone: RawZone,
    namespace: str,
    as_of: datetime,
    hours_back: int = 0,
    location: str | None = None,
    using: str = "parquet",
) -> AppendResult:
    """Append one São Paulo hour's raw rows and its summary batch.

    The hour is read (failing on a missing folder) before any table is
    created or written. Its rows are persisted once and feed both
    appends, so the raw data is scanned a single time.
    """
    folder = hour_folder(as_of, hours_back)
    hour = zone.read_hour(folder).select(*RAW_FIELDS)
    raw_name, summary_name = ensure_append_tables(spark, namespace, location, using)
    hour = hour.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        append_table(hour, raw_name)
        counts = {r.stage: r.rows for r in row_counts(hour=hour, table=read_table(spark, raw_name)).collect()}
        batch = summary_batch(hour)
        append_table(batch, summary_name)
    finally:
        hour.unpersist()
    return AppendResult(folder=folder, summary=summary_batch(zone.read_hour(folder)), hour_rows=counts["hour"], raw_table_rows=counts["table"])


def append_hour_batches(rows: DataFrame, summary_name: str) -> None:
    """Append one summary batch per landing hour, all in a single commit.

    Batches carry no key, so writing every hour's batch in one append
    gives the same table as one append per hour, at one job's cost.
    """
    batches = summary_batch(rows, by=("landing_hour",)).drop("landing_hour")
    append_table(batches, summary_name)


def cumulative_totals(spark: SparkSession, summary_name: str) -> DataFrame:
    """The summary read as readers must: totals per (plan, state) over batches."""
    t = spark.table(summary_name)
    g = t.groupBy("PLAN", "STATE_UF").agg(
        F.sum("USER_AMOUNT").alias("USER_AMOUNT"), F.count(F.lit(1)).alias("batches")
    )
    return g.select(
        "PLAN", plan_price("PLAN").alias("PRICE"), sla_tier("PLAN").alias("SLA"), "STATE_UF",
        F.col("USER_AMOUNT").cast("long").alias("USER_AMOUNT"), "batches",
    )
