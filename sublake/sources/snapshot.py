"""Snapshot tables: full-replacement tables with a run log and history.

A snapshot table at ``<path>`` keeps each run's data in its own folder
under ``<path>/data/`` and one Parquet log row per committed run under
``<path>/run_log/``: table_path, run_id, as_of, committed_at, operation,
num_rows, schema_json and location. Data is written first and the log
row second, so a reader, which takes the highest logged run, never sees
a half-written run; every attempt writes a fresh folder, so a failed
attempt leaves nothing a reader can see. Replaying a logged run_id does
nothing. One writer per table is assumed.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sublake.operators.runlog import expired_runs
from sublake.sources import fs

LOG_DDL = (
    "table_path string, run_id bigint, as_of timestamp, committed_at timestamp, operation string, "
    "num_rows bigint, schema_json string, location string"
)


@dataclass(frozen=True)
class Run:
    """One pipeline run: its number, the instant it processes and stage times."""

    run_id: int
    as_of: datetime
    bronze_at: datetime | None = None
    silver_at: datetime | None = None
    gold_at: datetime | None = None


class SchemaChangeError(ValueError):
    """An ordinary overwrite would add or retype columns of a table."""


def _now() -> datetime:
    return datetime.now(timezone.utc)


class SnapshotTable:
    """A path-addressed table fully replaced on each run."""

    def __init__(self, spark: SparkSession, path: str, partition_by: tuple[str, ...] = ()):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = partition_by
        # The run ids and the latest log row, read once and kept up to date by
        # this writer's own commits (one writer per table is assumed).
        self._ids: set[int] | None = None
        self._latest: dict | None = None

    @property
    def log_path(self) -> str:
        return f"{self.path}/run_log"

    def log(self) -> DataFrame:
        """The run log (empty with its schema when nothing is logged yet)."""
        if not fs.exists(self.spark, self.log_path):
            return self.spark.createDataFrame([], LOG_DDL)
        return self.spark.read.schema(LOG_DDL).parquet(self.log_path)

    def logged_runs(self) -> set[int]:
        if self._ids is None:
            self._ids = {r[0] for r in self.log().select("run_id").distinct().collect()}
        return self._ids

    def _append_log(self, rows: list[tuple]) -> None:
        self.spark.createDataFrame(rows, LOG_DDL).coalesce(1).write.mode("append").parquet(self.log_path)
        ids = self.logged_runs()
        names = [f.split()[0] for f in LOG_DDL.split(", ")]
        for row in rows:
            ids.add(row[1])
            if self._latest is not None and row[1] > self._latest["run_id"]:
                self._latest = dict(zip(names, row))

    def overwrite(
        self,
        df: DataFrame,
        run: Run,
        operation: str = "OVERWRITE",
        known_runs: set[int] | None = None,
        latest: dict | None = None,
    ) -> bool:
        """Replace the table's contents with ``df`` as run ``run.run_id``.

        Returns False, writing nothing, when that run is already logged.
        A caller that has just read the latest log row may pass it as
        ``latest``: a run_id above it cannot be logged yet. The row count
        comes from the written files' metadata. An ordinary overwrite keeps
        the table's columns (see ``_in_layout``); ``OVERWRITE_SCHEMA`` sets new ones.
        """
        if latest is not None and run.run_id > latest["run_id"]:
            logged: set[int] = set()
        else:
            logged = known_runs if known_runs is not None else self.logged_runs()
        if run.run_id in logged:
            return False
        if operation == "OVERWRITE":
            df = self._in_layout(df, latest)
        location = f"{self.path}/data/run-{run.run_id}-{uuid.uuid4().hex[:12]}"
        writer = df.write.mode("overwrite")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(location)
        rows = self._written_rows(location, df.schema)
        self._append_log(
            [(self.path, run.run_id, run.as_of, _now(), operation, rows, df.schema.json(), location)]
        )
        return True

    def _in_layout(self, df: DataFrame, latest: dict | None = None) -> DataFrame:
        """``df`` with the table's columns; those it lacks are NULL.

        Added or retyped columns raise before anything is written.
        """
        latest = latest or self.current()
        if latest is None:
            return df
        stored = StructType.fromJson(json.loads(latest["schema_json"]))
        types = {f.name: f.dataType for f in stored}
        changed = [f.name for f in df.schema if f.name not in types or f.dataType.simpleString() != types[f.name].simpleString()]
        if changed:
            raise SchemaChangeError(f"columns {changed} differ from those of {self.path}; use OVERWRITE_SCHEMA to change them")
        return df.select(*(F.col(c) if c in df.columns else F.lit(None).cast(t).alias(c) for c, t in types.items()))

    def _written_rows(self, location: str, schema: StructType) -> int:
        """Rows of a just-written run, counted from the Parquet footers.

        A count over Parquet reads only row-group metadata, so this does not
        scan the data again.
        """
        if not fs.exists(self.spark, location):
            return 0
        return self.spark.read.schema(schema).parquet(location).count()

    def overwrite_runs(self, df: DataFrame, runs: list[Run], operation: str = "OVERWRITE") -> list[int]:
        """Write several runs in one job; ``df`` carries a ``run_id`` column.

        Each run lands in its own partition folder of one write, and one
        log row per run is appended afterwards, oldest run first. Runs
        already logged are skipped.
        """
        done = self.logged_runs()
        todo = [r for r in runs if r.run_id not in done]
        if not todo:
            return []
        if operation == "OVERWRITE":
            self._in_layout(df.drop("run_id"))
        ids = [r.run_id for r in todo]
        batch = f"{self.path}/data/batch-{uuid.uuid4().hex[:12]}"
        part = df.where(F.col("run_id").isin(ids))
        part.write.mode("overwrite").partitionBy("run_id", *self.partition_by).parquet(batch)
        schema = df.drop("run_id").schema
        counts: dict[int, int] = {}
        if fs.exists(self.spark, batch):
            written = self.spark.read.parquet(batch)
            counts = {r["run_id"]: int(r["n"]) for r in written.groupBy("run_id").agg(F.count(F.lit(1)).alias("n")).collect()}
        rows = [
            (self.path, r.run_id, r.as_of, _now(), operation, counts.get(r.run_id, 0), schema.json(),
             f"{batch}/run_id={r.run_id}")
            for r in sorted(todo, key=lambda x: x.run_id)
        ]
        self._append_log(rows)
        return ids

    def current(self, as_of: datetime | None = None) -> dict | None:
        """The log row of the run a reader sees (highest run_id), or None."""
        if as_of is None and self._latest is not None:
            return self._latest
        log = self.log()
        if as_of is not None:
            log = log.where(F.col("committed_at") <= F.lit(as_of).cast("timestamp"))
        rows = log.orderBy(F.col("run_id").desc()).limit(1).collect()
        latest = rows[0].asDict() if rows else None
        if as_of is None:
            self._latest = latest
        return latest

    def read(self, as_of: datetime | None = None) -> DataFrame:
        """The latest run's data, with the schema it was logged with."""
        cur = self.current(as_of)
        if cur is None:
            raise FileNotFoundError(f"snapshot table {self.path} has no committed run")
        return self.read_logged(cur)

    def read_logged(self, cur: dict) -> DataFrame:
        """The data of the run described by a log row."""
        schema = StructType.fromJson(json.loads(cur["schema_json"]))
        if not cur["num_rows"] or not fs.exists(self.spark, cur["location"]):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(cur["location"])

    def history(self) -> DataFrame:
        """Every logged run, newest first: version, time, operation, rows."""
        return self.log().select("run_id", "committed_at", "operation", "num_rows").orderBy(
            F.col("run_id").desc()
        )

    def expire(self, as_of: datetime, retain_hours: int = 168, dry_run: bool = False) -> DataFrame:
        """Delete the data of runs superseded more than ``retain_hours`` ago.

        The current run is never expired and log rows stay. Only run
        folders recorded in this table's own log, under its data folder,
        are removed.
        """
        log = self.log()
        expired = expired_runs(log, as_of, retain_hours, gold_only=False)
        rows = expired.collect()
        if not dry_run and rows:
            ids = [r["run_id"] for r in rows]
            locs = log.where(F.col("run_id").isin(ids)).select("location").distinct().collect()
            data_root = f"{self.path}/data/"
            for (loc,) in locs:
                if loc and loc.startswith(data_root) and fs.exists(self.spark, loc):
                    fs.delete(self.spark, loc)
        return expired


class DeltaSnapshotTable:
    """The same snapshot interface over a Delta table, for sessions with Delta.

    Overwrites replace the table (gold passes ``overwrite_schema``); history
    and retention use Delta's own commit log. The Delta connector is not
    installed in this build's test environment, so this class is not
    exercised by the tests.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: tuple[str, ...] = ()):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = partition_by

    def overwrite(self, df: DataFrame, run: Run, operation: str = "OVERWRITE", **_: object) -> bool:
        writer = df.write.format("delta").mode("overwrite")
        if operation == "OVERWRITE_SCHEMA":
            writer = writer.option("overwriteSchema", "true")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.option("userMetadata", f"run_id={run.run_id}").save(self.path)
        return True

    def read(self, as_of: datetime | None = None) -> DataFrame:
        reader = self.spark.read.format("delta")
        if as_of is not None:
            reader = reader.option("timestampAsOf", as_of.strftime("%Y-%m-%d %H:%M:%S"))
        return reader.load(self.path)

    def history(self) -> DataFrame:
        return self.spark.sql(f"DESCRIBE HISTORY delta.`{self.path}`").select(
            F.col("version").alias("run_id"),
            F.col("timestamp").alias("committed_at"),
            "operation",
            F.col("operationMetrics").getItem("numOutputRows").cast("long").alias("num_rows"),
        )

    def expire(self, as_of: datetime, retain_hours: int = 168, dry_run: bool = False) -> DataFrame:
        dry = " DRY RUN" if dry_run else ""
        return self.spark.sql(f"VACUUM delta.`{self.path}` RETAIN {retain_hours} HOURS{dry}")
