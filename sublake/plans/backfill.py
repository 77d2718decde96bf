"""Backfill: run the append and snapshot jobs for every hour in a range.

Hours are processed oldest first, one logged snapshot run per present
hour. Rather than one small job per hour and table, each table is
written once for the whole range: the append tables get every present
hour's rows and summary batches in one commit each, and each snapshot
table gets all of the range's runs in one partitioned write (one folder
and one log row per run). The tables end on the newest present hour,
exactly as if the hours had been run one by one.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sublake.functions.times import SAO_PAULO, hours_between
from sublake.operators.enrich import enrich_subscriptions
from sublake.plans.append import append_hour_batches, ensure_append_tables
from sublake.plans.snapshot import gold_summary, snapshot_tables
from sublake.schemas import RAW_FIELDS
from sublake.sources.catalog import append_table
from sublake.sources import fs
from sublake.sources.raw import RawZone
from sublake.sources.snapshot import Run


def hour_end(folder: str) -> datetime:
    """The UTC instant at which a São Paulo hour folder closes."""
    local = datetime.strptime(folder, "%Y/%m/%d/%H").replace(tzinfo=ZoneInfo(SAO_PAULO))
    return (local.astimezone(timezone.utc) + timedelta(hours=1)).replace(tzinfo=timezone.utc)


@dataclass
class BackfillResult:
    report: DataFrame
    runs: list[Run]


def hour_backfill(
    spark: SparkSession,
    zone: RawZone,
    lake_root: str,
    namespace: str,
    from_hour: str,
    to_hour: str,
    first_run_id: int | None = None,
    location: str | None = None,
    retain_hours: int = 168,
) -> BackfillResult:
    """Append and refresh every present hour from ``from_hour`` to ``to_hour``.

    Runs are numbered on from the lake's highest logged run, or from ``first_run_id``.
    """
    hours = hours_between(from_hour, to_hour)
    counts = zone.hour_rows(hours)
    report = spark.createDataFrame(
        [(h, int(counts.get(h, 0)), h in counts) for h in hours], "folder string, rows bigint, present boolean"
    )
    present = [h for h in hours if h in counts]
    if not present:
        return BackfillResult(report=report, runs=[])

    tables = snapshot_tables(spark, lake_root)
    first_run_id = first_run_id or tables.next_run_id()
    rows = zone.read_hours(present)
    raw_name, summary_name = ensure_append_tables(spark, namespace, location)
    append_table(rows.select(*RAW_FIELDS), raw_name)
    append_hour_batches(rows, summary_name)

    runs = [Run(run_id=first_run_id + i, as_of=hour_end(h)) for i, h in enumerate(present)]
    # One (folder, run) row per present hour of the range: its size is the
    # range length, known here, so it is broadcast.
    run_map = spark.createDataFrame(
        [(h, r.run_id, r.as_of + timedelta(seconds=1), r.as_of + timedelta(seconds=2), r.as_of + timedelta(seconds=3))
         for h, r in zip(present, runs)],
        "landing_hour string, run_id bigint, _tb timestamp, _ts timestamp, _tg timestamp",
    )
    bronze = rows.join(F.broadcast(run_map), "landing_hour").select(
        *RAW_FIELDS, F.col("_tb").alias("BRONZE_EVENT_TIME"), "run_id"
    )
    tables.bronze.overwrite_runs(bronze, runs)
    stored = _read_runs(tables.bronze, runs, bronze.schema)
    times = F.broadcast(run_map.select("run_id", "_ts", "_tg"))
    enriched = enrich_subscriptions(stored)
    silver_cols = [c for c in enriched.columns if c != "run_id"]
    silver = enriched.join(times, "run_id").select(
        *silver_cols, F.col("_ts").alias("SILVER_EVENT_TIME"), "run_id"
    )
    tables.silver.overwrite_runs(silver, runs)
    stored_silver = _read_runs(tables.silver, runs, silver.schema).join(times, "run_id")
    gold = gold_summary(stored_silver, tg=F.col("_tg"), by_run=True)
    tables.gold.overwrite_runs(gold, runs, operation="OVERWRITE_SCHEMA")
    tables.gold.expire(runs[-1].as_of, retain_hours)
    return BackfillResult(report=report, runs=runs)


def _read_runs(table, runs: list[Run], schema) -> DataFrame:
    """The stored data of several runs of a snapshot table, with run_id."""
    spark = table.spark
    log = table.log().where(F.col("run_id").isin([r.run_id for r in runs]))
    locs = [r["location"] for r in log.select("location").distinct().collect()]
    present = [p for p in locs if fs.exists(spark, p)]
    if not present:
        return spark.createDataFrame([], schema)
    base = present[0].rsplit("/run_id=", 1)[0]
    return spark.read.option("basePath", base).parquet(*present).select(*schema.fieldNames())
