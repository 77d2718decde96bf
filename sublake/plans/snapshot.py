"""The snapshot pipeline: one raw hour -> bronze, silver and gold snapshots.

Bronze is the hour's raw rows with a bronze stamp. Silver is built from
the stored bronze table (not from the raw files again), so each stage
reads the previous stage's committed data and carries its stamp. Gold is
the per-plan summary, partitioned by the UTC date of the gold stamp.
Every write is logged; gold runs superseded longer ago than the retention
window are expired after the run.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sublake.functions.catalog import plan_price, sla_tier
from sublake.functions.times import hour_folder
from sublake.operators.enrich import enrich_subscriptions, plan_facts, stamp_stage, with_date_partition
from sublake.schemas import GOLD_SCHEMA
from sublake.sources.catalog import create_table
from sublake.sources.raw import RawZone
from sublake.sources.snapshot import DeltaSnapshotTable, Run, SnapshotTable

BRONZE_TABLE = "bronze/subscriptions"
SILVER_TABLE = "silver/subscriptions"
GOLD_TABLE = "gold/plans"


@dataclass
class SnapshotTables:
    bronze: SnapshotTable
    silver: SnapshotTable
    gold: SnapshotTable

    def next_run_id(self) -> int:
        """One more than the highest run logged by any of the tables."""
        return 1 + max((0, *self.bronze.logged_runs(), *self.silver.logged_runs(), *self.gold.logged_runs()))

    def history(self) -> DataFrame:
        """Every logged run of silver and gold."""
        stages = {"silver": self.silver, "gold": self.gold}
        silver, gold = (t.history().select(F.lit(name).alias("stage"), "*") for name, t in stages.items())
        return silver.unionByName(gold)


def snapshot_tables(spark: SparkSession, lake_root: str, fmt: str = "parquet") -> SnapshotTables:
    """The three stage tables under a lake root; ``fmt="delta"`` uses Delta tables."""
    root = lake_root.rstrip("/")
    table = DeltaSnapshotTable if fmt == "delta" else SnapshotTable
    return SnapshotTables(
        bronze=table(spark, f"{root}/{BRONZE_TABLE}"),
        silver=table(spark, f"{root}/{SILVER_TABLE}"),
        gold=table(spark, f"{root}/{GOLD_TABLE}", partition_by=("DATE",)),
    )


def stage_times(run: Run) -> tuple[datetime, datetime, datetime]:
    """The run's bronze, silver and gold stamps, defaulting to as_of plus 1-3 s."""
    tb = run.bronze_at or run.as_of + timedelta(seconds=1)
    ts = run.silver_at or run.as_of + timedelta(seconds=2)
    tg = run.gold_at or run.as_of + timedelta(seconds=3)
    return tb, ts, tg


def gold_summary(silver: DataFrame, tg: datetime | Column, by_run: bool = False) -> DataFrame:
    """Per-plan gold rows from silver: count of planned rows and stage times.

    With ``by_run`` the rows are grouped per run_id as well, and ``tg``
    may be a column of the per-run gold stamp.
    """
    keys = ["run_id"] if by_run else []
    tg_col = tg if isinstance(tg, Column) else F.lit(tg).cast("timestamp")
    facts = plan_facts(silver.withColumn("_tg", tg_col), keep=("BRONZE_EVENT_TIME", "SILVER_EVENT_TIME", "_tg", *keys))
    g = facts.groupBy(*keys, "PLAN").agg(
        F.max("_tg").alias("_tg"),
        F.count("PLAN").alias("USER_AMOUNT"),
        F.max("BRONZE_EVENT_TIME").alias("BRONZE_EVENT_TIME"),
        F.max("SILVER_EVENT_TIME").alias("SILVER_EVENT_TIME"),
    )
    out = g.select(
        *keys,
        "PLAN",
        plan_price("PLAN").alias("PRICE"),
        sla_tier("PLAN").alias("SLA"),
        "USER_AMOUNT",
        "BRONZE_EVENT_TIME",
        "SILVER_EVENT_TIME",
        F.col("_tg").alias("GOLD_EVENT_TIME"),
    )
    return with_date_partition(out)


def refresh_snapshots(raw: DataFrame, tables: SnapshotTables, run: Run) -> bool:
    """Replace bronze, silver and gold with one batch of raw records.

    Each stage is built from the stored one before it. Returns False when
    the run was logged before.
    """
    tb, ts, tg = stage_times(run)
    wrote = tables.bronze.overwrite(stamp_stage(raw, "bronze", tb), run)
    tables.silver.overwrite(stamp_stage(enrich_subscriptions(tables.bronze.read()), "silver", ts), run)
    tables.gold.overwrite(gold_summary(tables.silver.read(), tg), run, operation="OVERWRITE_SCHEMA")
    return wrote


def publish_gold(tables: SnapshotTables, name: str) -> DataFrame:
    """Replace the catalog table ``name`` with the latest gold run; create it if absent."""
    spark = tables.gold.spark
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in GOLD_SCHEMA)
    create_table(spark, name, columns, partition_by=("DATE",))
    # Dynamic overwrite, if the session uses it, would keep the partitions of earlier dates.
    mode = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(mode)
    spark.conf.set(mode, "static")
    try:
        tables.gold.read().select(*GOLD_SCHEMA.names).write.insertInto(name, overwrite=True)
    finally:
        spark.conf.set(mode, before)
    return spark.table(name)


@dataclass
class SnapshotResult:
    folder: str
    written: bool
    gold: DataFrame
    history: DataFrame
    expired: DataFrame
    silver_history: DataFrame


def run_snapshot_pipeline(
    spark: SparkSession,
    zone: RawZone,
    lake_root: str,
    run: Run,
    hours_back: int = 0,
    retain_hours: int = 168,
    fmt: str = "parquet",
) -> SnapshotResult:
    """Refresh bronze, silver and gold from one São Paulo hour of raw data.

    A missing hour raises before anything is written; an empty hour
    empties all three tables; a run_id already logged changes nothing.
    """
    folder = hour_folder(run.as_of, hours_back)
    hour = zone.read_hour(folder)
    tables = snapshot_tables(spark, lake_root, fmt)
    wrote = refresh_snapshots(hour, tables, run)
    expired = tables.gold.expire(run.as_of, retain_hours)
    return SnapshotResult(
        folder=folder, written=wrote, gold=tables.gold.read(), history=tables.gold.history(), expired=expired,
        silver_history=tables.silver.history(),
    )
