"""What changed in the table of active subscriptions from one landing day to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sublake.functions.text import subscription_key
from sublake.functions.times import updated_at_value

ROW = ("plan", "payment_method", "state_UF")


def snapshot_change_feed(raw: DataFrame) -> DataFrame:
    """Subscriptions added to, removed from or changed in the table of each landing day.

    A day's table holds every subscription whose current record, among all rows
    landed up to that day, has the status Active; the first day is compared with
    an empty table. One row per (``day``, ``uid``) with ``change`` and the new
    values, NULL if removed. Applied day by day, the rows rebuild every table.

    Rows first reduce to one record per subscription and day, so a subscription
    with very many rows has as many records as there are days, at most.
    """
    order = ("_event", "landed_at", "source_file", "status", *ROW)
    rows = raw.where("uid is not null").select(
        subscription_key("uid").alias("uid"), F.substring("landing_hour", 1, 10).alias("day"),
        F.struct(updated_at_value("updatedAt").alias("_event"), *order[1:]).alias("record"),
    )
    daily = rows.groupBy("uid", "day").agg(F.max("record").alias("record"))
    by_day = Window.partitionBy("uid").orderBy("day")
    current = F.max("record").over(by_day)
    active = daily.select("uid", "day", F.when(F.coalesce(current["status"] == "Active", F.lit(False)), F.struct(*(current[c].alias(c) for c in ROW))).alias("new"))
    both = active.withColumn("old", F.lag("new").over(by_day))
    change = (
        F.when(F.col("old").isNull() & F.col("new").isNotNull(), "added").when(F.col("old").isNotNull() & F.col("new").isNull(), "removed")
        .when(~F.col("old").eqNullSafe(F.col("new")), "changed")
    )
    return both.withColumn("change", change).where("change is not null").select("day", "uid", "change", *(F.col("new")[c].alias(c) for c in ROW))
