"""Catalog tables: namespaces and typed tables that grow by appends.

Tables are plain Parquet catalog tables in the session catalog (or, on a
cluster, whatever metastore the session is configured with). Appends
match columns by name, cast them to the declared types and commit once
per batch; nothing is deduplicated.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def create_namespace(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a database if it is absent."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}{loc}")


def create_table(
    spark: SparkSession,
    name: str,
    columns_ddl: str,
    partition_by: tuple[str, ...] = (),
    location: str | None = None,
    using: str = "parquet",
) -> None:
    """Create a typed table if it is absent; an existing one is left alone.

    ``using="iceberg"`` creates an Iceberg table in a session configured
    with an Iceberg catalog (not exercised here: the connector is absent).
    """
    part = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns_ddl}) USING {using}{part}{loc}")


class ColumnMismatchError(ValueError):
    """A batch's columns do not match the table's by name."""


def _by_name(df: DataFrame, name: str) -> DataFrame:
    """The batch in the table's column order and types; mismatches raise."""
    target = df.sparkSession.table(name).schema
    have = {c.lower(): c for c in df.columns}
    want = [f.name.lower() for f in target.fields]
    if sorted(have) != sorted(want) or len(have) != len(df.columns):
        raise ColumnMismatchError(
            f"batch columns {sorted(df.columns)} do not match table {name} columns {[f.name for f in target.fields]}"
        )
    return df.select(*[F.col(have[f.name.lower()]).cast(f.dataType).alias(f.name) for f in target.fields])


def table_location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where(F.col("col_name") == "Location").collect()
    return rows[0]["data_type"]


def append_table_once(df: DataFrame, name: str, tag: str) -> bool:
    """Append a batch to a Parquet table at most once per ``tag``.

    The batch's files are written to a staging folder, which is renamed to
    ``_batches/<tag>`` only if that folder is absent: this commits the batch.
    Its files then move into the table. Repeating a tagged append (for example
    a replayed stream epoch) moves what an interrupted attempt left and adds
    nothing else. Returns whether the batch was new.
    """
    from sublake.sources import fs

    spark = df.sparkSession
    ordered = _by_name(df, name)
    location = table_location(spark, name).rstrip("/")
    committed = f"{location}/_batches/{tag}"
    new = not fs.exists(spark, committed)
    if new:
        staging = f"{location}/_staging/{tag}-{uuid.uuid4().hex[:8]}"
        ordered.write.parquet(staging)
        fs.mkdirs(spark, f"{location}/_batches")
        fs.move_if_absent(spark, staging, committed)
    for file in fs.list_files(spark, committed):
        fs.move_if_absent(spark, file, f"{location}/{file.rsplit('/', 1)[-1]}")
    spark.catalog.refreshTable(name)
    return new


def append_table(df: DataFrame, name: str) -> None:
    """Append a batch by column name, casting to the table's declared types.

    The batch must have exactly the table's columns (in any order);
    otherwise nothing is written.
    """
    spark = df.sparkSession
    ordered = _by_name(df, name)
    if _provider(spark, name) == "iceberg":
        ordered.writeTo(name).append()
    else:
        ordered.write.insertInto(name)


def _provider(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where(F.col("col_name") == "Provider").collect()
    return rows[0]["data_type"].lower() if rows else "parquet"


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Scan a catalog table by qualified name."""
    return spark.table(name)
