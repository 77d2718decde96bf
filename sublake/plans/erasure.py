"""Erase subscribers' personal data from every stored copy of their records."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sublake.functions.text import subscription_key
from sublake.sources import fs
from sublake.sources.snapshot import SnapshotTable

PERSONAL = ("address", "birth_date", "gender", "user_name")


# Up to this many erased subscriptions, 8 bytes of each are sent to all executors.
BROADCAST_KEYS = 10_000_000


class IncompleteRewriteError(RuntimeError):
    """A rewritten copy does not hold as many rows as the folder it is for."""


def cancelled(labels: DataFrame) -> DataFrame:
    """Keys of all subscriptions with a label that says they were cancelled, whatever their other labels say."""
    return labels.where("churned = 1").select(subscription_key("uid").alias("erased")).where("erased is not null").distinct()


def without_personal_data(records: DataFrame, erased: DataFrame, uid: str = "uid") -> DataFrame:
    """``records`` with the personal fields of erased subscriptions set to NULL; no row is added or lost.

    Column names match in any case, so raw, bronze and silver records all work.
    Records whose hashed key is not among those of erased subscriptions stay where they
    are; only the others are shuffled to compare whole keys.
    """
    if erased.count() > BROADCAST_KEYS:
        return _compared(records, erased, uid)
    hashes = F.broadcast(erased.select(F.xxhash64("erased").alias("hash")).distinct())
    same = F.xxhash64(subscription_key(uid)) == F.col("hash")
    return records.join(hashes, same, "left_anti").union(_compared(records.join(hashes, same, "left_semi"), erased, uid))


def _compared(records: DataFrame, erased: DataFrame, uid: str) -> DataFrame:
    """``records`` joined with the erased keys, personal fields NULL where one matches."""
    marked = records.join(erased, subscription_key(uid) == F.col("erased"), "left")
    kept = [F.when(F.col("erased").isNull(), F.col(c)).alias(c) if c.lower() in PERSONAL else F.col(c) for c in records.columns]
    return marked.select(kept)


def rewrite(spark: SparkSession, location: str, change: Callable[[DataFrame], DataFrame]) -> None:
    """Replace the rows of a stored Parquet folder by changed ones.

    The changed rows are written beside the folder, counted, and only then
    written over it. A rewrite that broke off in that last step is finished from
    the complete copy by the next one; before it, the folder is untouched.
    """
    copy = f"{location.rstrip('/')}.rewritten"
    complete = f"{copy}/_SUCCESS"
    if fs.exists(spark, complete):
        spark.read.parquet(copy).write.mode("overwrite").parquet(location)
    stored = spark.read.parquet(location)
    change(stored).write.mode("overwrite").parquet(copy)
    changed = spark.read.schema(stored.schema).parquet(copy)
    if changed.count() != stored.count():
        raise IncompleteRewriteError(f"{copy} and {location} differ in their number of rows")
    changed.write.mode("overwrite").parquet(location)
    # Without its mark, a copy that is only partly removed is never taken for a complete one.
    fs.delete(spark, complete)
    fs.delete(spark, copy)


def folders_to_erase(spark: SparkSession, locations: list[str], erased: DataFrame, uid: str) -> list[str]:
    """Those of the stored folders that hold personal data of erased subscriptions, or whose rewrite broke off."""
    broken = [p for p in locations if fs.exists(spark, f"{p}.rewritten")]
    whole = [p for p in locations if p not in broken and fs.exists(spark, p)]
    if not whole:
        return broken
    personal = F.coalesce(*(F.col(c) for c in PERSONAL)).isNotNull()
    held = [spark.read.parquet(p).where(personal).select(subscription_key(uid).alias("erased"), F.lit(p).alias("folder")).distinct() for p in whole]
    found = reduce(DataFrame.union, held).join(erased, "erased", "left_semi").select("folder").distinct()
    return broken + [r.folder for r in found.collect()]


def erase_everywhere(raw_zone: str, tables: dict[str, SnapshotTable], labels: DataFrame) -> DataFrame:
    """Erase cancelled subscribers from the raw zone and from all runs of snapshot tables; returns the raw zone.

    ``tables`` maps the name of a table's subscription column to the table. Every
    run that is still stored is rewritten in place if it needs to be, so the
    tables' histories, row counts and all other columns stay as they are.
    Running again changes nothing.
    """
    spark = labels.sparkSession
    erased = cancelled(labels)
    places = [("uid", [raw_zone.rstrip("/")])]
    places += [(uid, [r[0] for r in table.log().select("location").distinct().collect()]) for uid, table in tables.items()]
    for uid, locations in places:
        for location in folders_to_erase(spark, locations, erased, uid):
            rewrite(spark, location, lambda rows, uid=uid: without_personal_data(rows, erased, uid))
    return spark.read.parquet(raw_zone)
