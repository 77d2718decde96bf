"""Small helpers the corpus operators share: Arrow batches, row keys, work tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sublake.session import fresh_dir, ship_library

BATCH_BYTES = 8 << 20
"""Text bytes sent to a Python worker at once, unless one text is longer."""


def map_batches(
    df: DataFrame, step: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | StructType
) -> DataFrame:
    """``mapInArrow`` with the package shipped and batches bounded by bytes."""
    spark = df.sparkSession
    ship_library(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return df.mapInArrow(step, schema)


def schema_with(df: DataFrame, added: str) -> StructType:
    """The schema of a frame with more columns, given as DDL."""
    return StructType([*df.schema.fields, *StructType.fromDDL(added).fields])


def materialise(df: DataFrame, purpose: str) -> DataFrame:
    """Write a frame to the shared work folder and read it back.

    Later steps then read files that outlive any executor instead of
    repeating the work before them.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_bytes(df: DataFrame, column: str = "text") -> int:
    """Total UTF-8 bytes of a text column; nulls count as empty."""
    return df.select(F.sum(F.octet_length(column)).alias("n")).first().n or 0


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The corpus table under a root folder."""
    return spark.read.parquet(f"{root}/documents.parquet")


BROADCAST_ROWS = 1_000_000


def join_small(left: DataFrame, right: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Join a wide table with a narrow one that is usually small.

    ``right`` is a written table of keys and numbers. Up to a million rows of
    it are broadcast, which leaves the wide side where it is; beyond that both
    sides are shuffled.
    """
    return left.join(F.broadcast(right) if right.count() <= BROADCAST_ROWS else right, on, how)
