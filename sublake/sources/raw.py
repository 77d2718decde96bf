"""The raw zone: JSON-lines files in São Paulo hourly folders.

A raw zone is read one hour at a time with the fixed 14-field schema,
permissively: unknown keys are dropped, missing or mistyped fields become
NULL, a broken line becomes an all-NULL row and a blank line is skipped.
Two forms are supported: folders of JSON files under a root
(``root/yyyy/MM/dd/HH``), and a landed raw table that carries the folder
name in a ``landing_hour`` column. A missing hour is an error, so a job
never overwrites a table with nothing by mistake.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sublake.functions.times import hour_folder
from sublake.schemas import RAW_FIELDS, RAW_SCHEMA
from sublake.sources import fs


class MissingHourError(FileNotFoundError):
    """The requested hour folder does not exist."""


def read_raw_json(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """JSON lines with the fixed raw schema, read permissively."""
    return spark.read.schema(RAW_SCHEMA).option("mode", "PERMISSIVE").json(paths)


class JsonRawZone:
    """Hour folders of JSON-lines files under a root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, folder: str) -> str:
        return f"{self.root}/{folder}"

    def has_hour(self, folder: str) -> bool:
        return fs.is_dir(self.spark, self.path(folder))

    def read_hour(self, folder: str) -> DataFrame:
        if not self.has_hour(folder):
            raise MissingHourError(f"raw hour folder {self.path(folder)} does not exist")
        return read_raw_json(self.spark, self.path(folder))

    def read_hours(self, folders: list[str]) -> DataFrame:
        """Rows of several present folders, each tagged with its folder."""
        df = read_raw_json(self.spark, [self.path(f) for f in folders])
        folder = F.regexp_extract(F.input_file_name(), r"([0-9]{4}/[0-9]{2}/[0-9]{2}/[0-9]{2})/[^/]*$", 1)
        return df.withColumn("landing_hour", folder)

    def hour_rows(self, folders: list[str]) -> dict[str, int]:
        """Row count of each present folder among ``folders``."""
        present = [f for f in folders if self.has_hour(f)]
        counts = {f: 0 for f in present}
        if present:
            for r in self.read_hours(present).groupBy("landing_hour").count().collect():
                counts[r["landing_hour"]] = int(r["count"])
        return counts


class TableRawZone:
    """A landed raw table with ``landing_hour`` naming each row's folder."""

    def __init__(self, table: DataFrame):
        self.table = table

    def has_hour(self, folder: str) -> bool:
        return self.table.where(F.col("landing_hour") == folder).limit(1).count() > 0

    def read_hour(self, folder: str) -> DataFrame:
        if not self.has_hour(folder):
            raise MissingHourError(f"raw hour {folder} has no landed rows")
        return self.table.where(F.col("landing_hour") == folder).select(*RAW_FIELDS)

    def _in_hours(self, folders: list[str]):
        # The range bound reaches the Parquet scan as min/max pruning even when
        # the exact list is too long to be pushed down itself.
        hour = F.col("landing_hour")
        return hour.between(min(folders), max(folders)) & hour.isin(folders)

    def read_hours(self, folders: list[str]) -> DataFrame:
        return self.table.where(self._in_hours(folders)).select(*RAW_FIELDS, "landing_hour")

    def hour_rows(self, folders: list[str]) -> dict[str, int]:
        """Row count of each present folder among ``folders`` (one aggregation)."""
        if not folders:
            return {}
        counts = (
            self.table.where(self._in_hours(folders))
            .groupBy("landing_hour")
            .agg(F.count(F.lit(1)).alias("n"))
            .collect()
        )
        return {r["landing_hour"]: int(r["n"]) for r in counts}


RawZone = JsonRawZone | TableRawZone


def scan_hour(zone: RawZone, as_of: datetime, hours_back: int = 0) -> DataFrame:
    """The 14 raw fields of the São Paulo hour of ``as_of - hours_back``."""
    return zone.read_hour(hour_folder(as_of, hours_back))
