"""A current-state subscription table kept up to date by merging batches.

Each version of the table is one snapshot run holding, in a single
write, both the current record of every subscription and the ledger of
batch keys (landing hours or stream epochs) merged so far. The log row
commits both together, so a merge is atomic: after a crash either the
whole batch is in and recorded, or none of it. A batch whose key is in
the ledger is skipped, so repeats and restarts change nothing.

Merging keeps, per subscription, the record that ranks highest by the
caller's ordering and adds up record counts. Both steps are associative
and commutative, so batches can arrive in any order.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sublake.functions.text import subscription_key
from sublake.functions.times import as_utc_instant, updated_at_value
from sublake.sources.snapshot import Run, SnapshotTable


@dataclass(frozen=True)
class StateLayout:
    """Which fields a state table keeps and how records rank."""

    fields: tuple[str, ...]
    order: tuple[str, ...]
    count_name: str
    ddl: str


HOURLY_LAYOUT = StateLayout(
    fields=("id", "plan", "status", "payment_method", "payment_term", "state_UF", "updated_at"),
    order=("updated_at", "_landed", "_source_file"),
    count_name="records",
    ddl=(
        "uid string, id bigint, plan string, status string, payment_method string, payment_term string, "
        "state_UF string, updated_at timestamp, records bigint"
    ),
)


def hourly_records(raw: DataFrame) -> DataFrame:
    """Raw rows prepared for merging: key, fields, ranking columns, batch key."""
    return raw.where(F.col("uid").isNotNull()).select(
        subscription_key("uid").alias("uid"),
        "id", "plan", "status", "payment_method", "payment_term", "state_UF",
        updated_at_value("updatedAt").alias("updated_at"),
        as_utc_instant("landed_at").alias("_landed"),
        F.col("source_file").alias("_source_file"),
        F.col("landing_hour").alias("_batch"),
    )


def reduce_records(rows: DataFrame, layout: StateLayout, counts: Column | None = None) -> DataFrame:
    """One row per uid: the highest-ranking record and the summed count."""
    order = F.struct(*[F.col(c) for c in layout.order])
    kept = layout.fields + tuple(c for c in layout.order if c not in layout.fields)
    payload = F.struct(*[F.col(c) for c in kept])
    n = counts if counts is not None else F.lit(1)
    g = rows.groupBy("uid").agg(F.max_by(payload, order).alias("_r"), F.sum(n).alias("_n"))
    return g.select(
        "uid", *[F.col("_r").getField(c).alias(c) for c in kept],
        F.col("_n").cast("long").alias(layout.count_name),
    )


class StateTable:
    """Versioned current-state table with its merged-batch ledger."""

    def __init__(self, spark: SparkSession, path: str, layout: StateLayout):
        self.spark = spark
        self.layout = layout
        self.table = SnapshotTable(spark, path, partition_by=("kind",))

    def _version(self) -> tuple[DataFrame | None, dict | None]:
        """The current version's data and its log row (one log read)."""
        cur = self.table.current()
        if cur is None:
            return None, None
        return self.table.read_logged(cur), cur

    def state(self) -> DataFrame:
        v, _ = self._version()
        cols = ["uid", *self.layout.fields, self.layout.count_name]
        if v is None:
            return self.spark.createDataFrame([], self.layout.ddl).select(*cols)
        return v.where(F.col("kind") == "state").select(*cols)

    def merge(self, rows: DataFrame) -> bool:
        """Merge prepared rows (with a ``_batch`` key) as one atomic commit.

        Rows of batches already merged are ignored. Returns False when
        nothing new was merged.
        """
        version, cur = self._version()
        if version is None:
            done = self.spark.createDataFrame([], "_batch string")
        else:
            done = version.where(F.col("kind") == "batch").select("_batch")
        new = rows.join(done, "_batch", "left_anti")
        new_batches = [r[0] for r in new.select("_batch").distinct().collect()]
        if not new_batches:
            return False
        incoming = reduce_records(new, self.layout)
        if version is not None:
            order = [c for c in self.layout.order if c not in self.layout.fields]
            current = version.where(F.col("kind") == "state").select(
                "uid", *self.layout.fields, *order, self.layout.count_name
            )
            merged = reduce_records(current.unionByName(incoming), self.layout, counts=F.col(self.layout.count_name))
        else:
            merged = incoming
        ledger = done.unionByName(self.spark.createDataFrame([(b,) for b in new_batches], "_batch string"))
        state_part = merged.withColumn("_batch", F.lit(None).cast("string")).withColumn("kind", F.lit("state"))
        batch_part = ledger.select(
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in merged.schema.fields],
            "_batch", F.lit("batch").alias("kind"),
        )
        run_id = (cur["run_id"] + 1) if cur else 1
        self.table.overwrite(
            state_part.unionByName(batch_part),
            Run(run_id=run_id, as_of=datetime.now(timezone.utc)),
            operation="MERGE",
            known_runs=set() if cur is None else None,
            latest=cur,
        )
        return True


def subscription_state_table(spark: SparkSession, path: str) -> StateTable:
    return StateTable(spark, path, HOURLY_LAYOUT)


def merge_hours(table: StateTable, raw: DataFrame, hours: list[str] | None = None) -> bool:
    """Merge the given landing hours (or all rows) of a raw table as one commit."""
    rows = hourly_records(raw)
    if hours is not None:
        rows = rows.where(F.col("_batch").isin(hours))
    return table.merge(rows)
