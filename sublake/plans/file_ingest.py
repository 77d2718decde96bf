"""Daily runs that append every raw file exactly once, whichever hour folder it lies in.

Each run's rows are one partition of the raw table. They are written to a new
folder first and become part of the table when the catalog gains the partition, so
a run that breaks off leaves nothing behind that readers see. The table itself
holds the landing hour and name of every row's file, so the files taken so far
are always exactly those whose rows were added.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sublake.schemas import RAW_DDL, RAW_FIELDS
from sublake.session import fresh_dir
from sublake.sources.catalog import create_namespace, create_table, read_table

FILE = ["landing_hour", "source_file"]


def ensure_file_table(spark: SparkSession, namespace: str, location: str | None = None) -> str:
    """Create the raw table if it is absent; returns its name."""
    create_namespace(spark, namespace, location)
    name = f"{namespace}.subscription_files"
    create_table(spark, name, f"{RAW_DDL}, landing_hour STRING, source_file STRING, run_date DATE", partition_by=("run_date",))
    return name


def last_run(spark: SparkSession, name: str) -> date | None:
    """The date of the latest run that added rows, from the catalog alone."""
    latest = spark.sql(f"SHOW PARTITIONS {name}").agg(F.max("partition")).first()[0]
    return date.fromisoformat(latest.removeprefix("run_date=")) if latest else None


def pending_files(raw: DataFrame, name: str, through: date) -> DataFrame:
    """Files that no run took yet, each with the days of its first and last row and the ``run_date`` of the run that takes it.

    A file belongs to the run at the end of the UTC day of its last row. One
    that turns up after that run goes to the next.
    """
    spark = raw.sparkSession
    files = raw.groupBy(FILE).agg(
        F.to_date(F.min("landed_at")).alias("begun"), F.to_date(F.max("landed_at")).alias("complete")
    )
    before = last_run(spark, name)
    if before is not None:
        taken = read_table(spark, name).select(FILE).distinct()
        files = files.join(taken, FILE, "left_anti")
    next_run = F.date_add(F.lit(before).cast("date"), 1)
    taken_by = F.greatest("complete", next_run).alias("run_date")
    return files.select(*FILE, "begun", "complete", taken_by).where(F.col("run_date") <= F.lit(through))


def pending_rows(raw: DataFrame, files: DataFrame) -> DataFrame:
    """The rows of pending files, each with its ``run_date``.

    Only rows landed in the days of these files are joined, so a run moves its own
    rows and not those of all runs before it.
    """
    begun, complete = files.agg(F.min("begun"), F.max("complete")).first()
    landed = F.to_date("landed_at")
    near = raw.where(landed.isNull() | landed.between(F.lit(begun), F.lit(complete)))
    return near.join(files.select(*FILE, "run_date"), FILE).select(*RAW_FIELDS, *FILE, "run_date")


def ingest_new_files(raw: DataFrame, name: str, through: date) -> list[date]:
    """Make all runs up to a date that are still due; returns the dates that took files.

    Missed runs are caught up in one job. Partitions are added oldest first, so
    after a break-off the remaining files still go to the runs they belong to.
    """
    spark = raw.sparkSession
    written, listed = fresh_dir(spark, "file-ingest"), fresh_dir(spark, "pending-files")
    files = pending_files(raw, name, through)
    files.write.parquet(listed)
    rows = pending_rows(raw, spark.read.schema(files.schema).parquet(listed))
    rows.write.partitionBy("run_date").parquet(written)
    stored = spark.read.schema(rows.schema).parquet(written)
    dates = [r[0] for r in stored.select("run_date").distinct().orderBy("run_date").collect()]
    if dates:
        add_runs(spark, name, written, dates)
    return dates


def add_runs(spark: SparkSession, name: str, written: str, dates: list[date]) -> None:
    """Make the written rows of these runs part of the table."""
    added = " ".join(f"PARTITION (run_date = '{day}') LOCATION '{written}/run_date={day}'" for day in dates)
    spark.sql(f"ALTER TABLE {name} ADD {added}")


def runs(spark: SparkSession, name: str) -> DataFrame:
    """One row per run that took a file: its files, their hour folders, and the rows added."""
    per_file = read_table(spark, name).groupBy("run_date", *FILE).agg(F.count("*").alias("rows"))
    return per_file.groupBy("run_date").agg(
        F.count("*").alias("files"), F.count_distinct("landing_hour").alias("hours"), F.sum("rows").alias("rows")
    )
