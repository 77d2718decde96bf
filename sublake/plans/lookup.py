"""Find every raw record of a few subscriptions without reading the whole raw zone.

Records are stored once more, ordered by subscription, with Parquet's own Bloom
filters. A lookup skips files and row groups whose value range or filter
rules out all subscriptions that it asks for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sublake.functions.text import subscription_key

KEY = "uid_key"
LISTED = 1000
"""Subscriptions up to which the list itself is handed to the Parquet reader; more are joined."""

ROWS_PER_GROUP = 100_000


def store_by_subscription(raw: DataFrame, path: str, files: int | None = None) -> None:
    """Write raw records ordered by subscription. Rows without a uid are never asked for and stay out.

    The landing time is part of the order, so one subscription's records can span files.
    """
    keyed = raw.where("uid is not null").withColumn(KEY, subscription_key("uid"))
    order = [KEY, "landed_at"]
    placed = keyed.repartitionByRange(files, *order) if files else keyed.repartitionByRange(*order)
    placed.sortWithinPartitions(*order).write.options(**{
        f"parquet.bloom.filter.enabled#{KEY}": "true", f"parquet.bloom.filter.expected.ndv#{KEY}": str(ROWS_PER_GROUP),
        "parquet.block.row.count.limit": str(ROWS_PER_GROUP),
    }).parquet(path)


def latest_labelled(labels: DataFrame) -> DataFrame:
    """The subscriptions labelled on the latest UTC date of a table of labels."""
    day = F.to_date("labeled_at")
    latest = labels.agg(F.max(day)).first()[0]
    return labels.where(day == F.lit(latest)).select("uid")


def any_of(conditions: list[Column]) -> Column:
    """A balanced OR: unlike a long IN list, each equality reaches the Bloom filters."""
    if len(conditions) == 1:
        return conditions[0]
    half = len(conditions) // 2
    return any_of(conditions[:half]) | any_of(conditions[half:])


def find_records(spark: SparkSession, path: str, uids: DataFrame) -> DataFrame:
    """All stored records of the given subscriptions (column ``uid``), unchanged.

    Upper and lower case name the same subscription; naming one twice gives its
    rows once. Unknown and NULL uids give no row.
    """
    stored = spark.read.parquet(path)
    wanted = uids.select(subscription_key("uid").alias(KEY)).where(F.col(KEY).isNotNull()).distinct()
    listed = [r[0] for r in wanted.limit(LISTED + 1).collect()]
    if len(listed) > LISTED:
        return stored.join(wanted, KEY, "left_semi").drop(KEY)
    if not listed:
        return stored.limit(0).drop(KEY)
    return stored.where(any_of([F.col(KEY) == uid for uid in listed])).drop(KEY)
