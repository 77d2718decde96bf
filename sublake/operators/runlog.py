"""Audits of snapshot-table run logs: history, current run, health,
schema changes and retention.

A run log has one row per committed table write: table_path, run_id,
as_of, committed_at, operation, num_rows and schema_json. Exact repeated
rows count once. Logs are small next to the data (one row per run), and
every audit is a grouped aggregation or a window per table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sublake.functions.times import as_utc_instant

_FIELDS_SCHEMA = "struct<fields: array<struct<name: string, type: string>>>"


def _runs(log: DataFrame) -> DataFrame:
    """One row per (table_path, run_id), exact repeats removed."""
    d = log.distinct()
    return (
        d.groupBy("table_path", "run_id")
        .agg(
            F.min_by(
                F.struct("committed_at", "operation", "num_rows", "schema_json", "as_of"),
                F.struct("committed_at", "operation"),
            ).alias("_r")
        )
        .select(
            "table_path",
            "run_id",
            as_utc_instant(F.col("_r.committed_at")).alias("committed_at"),
            "_r.operation",
            "_r.num_rows",
            "_r.schema_json",
            as_utc_instant(F.col("_r.as_of")).alias("as_of"),
        )
    )


def table_history(log: DataFrame, table_path: str | None = None) -> DataFrame:
    """Every logged run of a table (or of all tables), newest first."""
    r = _runs(log)
    if table_path is not None:
        r = r.where(F.col("table_path") == table_path)
    return r.select("table_path", "run_id", "committed_at", "operation", "num_rows").orderBy(
        F.col("table_path").asc(), F.col("run_id").desc()
    )


TABLE_HISTORY_SQL = """
SELECT DISTINCT table_path, run_id, committed_at, operation, num_rows FROM run_log
"""


def snapshot_read_latest(log: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """The run a reader of each table sees: highest run committed by as_of."""
    r = _runs(log)
    if as_of is not None:
        r = r.where(F.col("committed_at") <= F.lit(as_of).cast("timestamp"))
    g = r.groupBy("table_path").agg(
        F.max_by(F.struct("run_id", "committed_at", "num_rows", "schema_json"), F.col("run_id")).alias("_c")
    )
    return g.select("table_path", "_c.run_id", "_c.committed_at", "_c.num_rows", "_c.schema_json")


SNAPSHOT_READ_LATEST_SQL = """
SELECT table_path, run_id, committed_at, num_rows, schema_json FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY table_path ORDER BY run_id DESC) AS rn
  FROM (SELECT DISTINCT * FROM run_log)) WHERE rn = 1
"""


def run_health_report(log: DataFrame) -> DataFrame:
    """Per table: logged, missing and repeated runs, backward clocks, row counts."""
    raw_rows = log.groupBy("table_path").agg(F.count(F.lit(1)).alias("_log_rows"))
    r = _runs(log)
    w = Window.partitionBy("table_path").orderBy("run_id")
    r = r.withColumn("_prev_commit", F.lag("committed_at").over(w))
    g = r.groupBy("table_path").agg(
        F.count(F.lit(1)).alias("logged_runs"),
        (F.max("run_id") - F.min("run_id") + 1 - F.count(F.lit(1))).alias("missing_runs"),
        F.count(F.when(F.col("committed_at") < F.col("_prev_commit"), 1)).alias("backward_commits"),
        F.count(F.when(F.col("num_rows") == 0, 1)).alias("empty_runs"),
        F.count(F.when(F.col("num_rows").isNull(), 1)).alias("unknown_rows"),
        F.max_by("committed_at", "run_id").alias("last_commit"),
    )
    return g.join(raw_rows, "table_path").select(
        "table_path",
        "logged_runs",
        F.col("missing_runs").cast("long").alias("missing_runs"),
        (F.col("_log_rows") - F.col("logged_runs")).alias("repeated_rows"),
        "backward_commits",
        "empty_runs",
        "unknown_rows",
        "last_commit",
    )


RUN_HEALTH_REPORT_SQL = """
WITH d AS (SELECT DISTINCT * FROM run_log),
r AS (SELECT *, LAG(committed_at) OVER (PARTITION BY table_path ORDER BY run_id) AS prev FROM d)
SELECT r.table_path, COUNT(*) AS logged_runs, MAX(run_id) - MIN(run_id) + 1 - COUNT(*) AS missing_runs,
       ANY_VALUE(n.log_rows) - COUNT(*) AS repeated_rows,
       COUNT(CASE WHEN committed_at < prev THEN 1 END) AS backward_commits,
       COUNT(CASE WHEN num_rows = 0 THEN 1 END) AS empty_runs,
       COUNT(CASE WHEN num_rows IS NULL THEN 1 END) AS unknown_rows,
       arg_max(committed_at, run_id) AS last_commit
FROM r JOIN (SELECT table_path, COUNT(*) AS log_rows FROM run_log GROUP BY 1) n USING (table_path)
GROUP BY r.table_path
"""


def schema_change_log(log: DataFrame) -> DataFrame:
    """Runs at which a table's schema changed: columns added, removed, retyped."""
    r = _runs(log).select(
        "table_path",
        "run_id",
        "committed_at",
        F.from_json("schema_json", _FIELDS_SCHEMA).getField("fields").alias("_f"),
    )
    w = Window.partitionBy("table_path").orderBy("run_id")
    r = r.withColumn("_p", F.lag("_f").over(w)).withColumn("_first", F.row_number().over(w) == 1)
    now = F.transform("_f", lambda f: f.getField("name"))
    before = F.transform(F.coalesce("_p", F.array().cast("array<struct<name:string,type:string>>")),
                         lambda f: f.getField("name"))
    added = F.array_sort(F.array_distinct(F.array_except(now, before)))
    removed = F.array_sort(F.array_distinct(F.array_except(before, now)))
    retyped = F.array_sort(
        F.array_distinct(
            F.transform(
                F.filter(
                    "_f",
                    lambda f: F.exists(
                        F.coalesce("_p", F.array().cast("array<struct<name:string,type:string>>")),
                        lambda p: (p.getField("name") == f.getField("name")) & (p.getField("type") != f.getField("type")),
                    ),
                ),
                lambda f: f.getField("name"),
            )
        )
    )
    out = r.select("table_path", "run_id", "committed_at", "_first",
                   added.alias("added"), removed.alias("removed"), retyped.alias("retyped"))
    changed = F.col("_first") | (F.size("added") > 0) | (F.size("removed") > 0) | (F.size("retyped") > 0)
    return out.where(changed).drop("_first")


def expired_runs(
    log: DataFrame,
    as_of: datetime,
    retain_hours: int = 168,
    gold_only: bool = True,
) -> DataFrame:
    """Runs superseded more than ``retain_hours`` before ``as_of``.

    A run is superseded at the commit time of the next run by run_id; the
    highest run has no successor and never expires.
    """
    r = _runs(log)
    if gold_only:
        r = r.where(F.col("table_path").contains("/gold/"))
    cutoff = F.lit(as_of).cast("timestamp")
    r = r.where(F.col("committed_at") <= cutoff)
    w = Window.partitionBy("table_path").orderBy("run_id")
    r = r.withColumn("superseded_at", F.lead("committed_at").over(w))
    limit = cutoff - F.make_dt_interval(F.lit(0), F.lit(retain_hours))
    return r.where(F.col("superseded_at").isNotNull() & (F.col("superseded_at") < limit)).select(
        "table_path", "run_id", "superseded_at"
    )


# Expired gold runs at 2018-12-26 00:00 UTC with a 168-hour window.
GOLD_RETENTION_SQL = """
SELECT table_path, run_id, nxt AS superseded_at FROM (
  SELECT table_path, run_id, LEAD(committed_at) OVER (PARTITION BY table_path ORDER BY run_id) AS nxt
  FROM (SELECT DISTINCT * FROM run_log)
  WHERE table_path LIKE '%/gold/%' AND committed_at <= TIMESTAMP '2018-12-26 00:00:00')
WHERE nxt IS NOT NULL AND nxt < TIMESTAMP '2018-12-26 00:00:00' - INTERVAL 168 HOUR
"""
