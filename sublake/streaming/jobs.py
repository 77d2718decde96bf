"""Structured Streaming jobs over the topic and the raw zone.

Every job keeps a checkpoint, so it can be stopped anywhere and restarted
without losing or repeating input. Sinks are ``foreachBatch`` writers made
idempotent per epoch: each epoch writes to a place named by its stream and
epoch (or is recorded in a ledger committed with it), so replaying an epoch
after a failure rewrites the same result instead of adding to it, and a new
checkpoint over the same output adds to what is there.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sublake.functions.catalog import plan_price, sla_tier
from sublake.functions.messages import (
    id_is_mistyped,
    is_empty_text,
    is_single_object,
    message_text,
    parse_messages,
)
from sublake.functions.text import subscription_key
from sublake.functions.times import as_utc_instant, epoch_millis_value
from sublake.plans.append import cumulative_totals, ensure_append_tables, summary_batch
from sublake.plans.upsert import StateLayout, StateTable
from sublake.schemas import RAW_FIELDS, TOPIC_SCHEMA
from sublake.session import ship_library
from sublake.sources import fs
from sublake.sources.catalog import append_table_once, create_table
from sublake.sources.landing import land_batch
from sublake.sources.sink import encode_messages, read_published
from sublake.sources.snapshot import Run, SnapshotTable


def _source_path(spark: SparkSession, path: str) -> str:
    """A file-source path: a folder as is, a single file as a one-file glob."""
    if fs.is_dir(spark, path):
        return path
    return f"{path[:-1]}[{path[-1]}]"


# Most bytes of input files in one micro-batch. Each one costs some seconds and a commit however
# little it holds, so their number must follow the size of the input, not its number of files.
BATCH_BYTES = 512 << 20


def _file_stream(spark: SparkSession, path: str, schema) -> DataFrame:
    """Parquet files as a stream, in micro-batches of at most ``BATCH_BYTES`` or one file."""
    source = spark.readStream.schema(schema).option("maxBytesPerTrigger", BATCH_BYTES)
    return source.parquet(_source_path(spark, path))


def topic_stream(spark: SparkSession, path: str | DataFrame) -> DataFrame:
    """The topic as a stream of (partition, offset, timestamp, ..., value) rows.

    ``path`` is a Parquet folder or file of topic rows, or an already built
    streaming DataFrame with the same columns (for example
    ``kafka_topic_stream``).
    """
    if isinstance(path, DataFrame):
        return path
    return _file_stream(spark, path, TOPIC_SCHEMA)


def kafka_topic_stream(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest") -> DataFrame:
    """The topic read from Kafka, with the same columns as ``topic_stream``.

    Needs Spark's Kafka connector, which this build's test environment
    lacks, so it is not exercised by the tests.
    """
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
        .select("partition", "offset", F.col("timestamp").cast("timestamp_ntz").alias("timestamp"),
                "timestampType", "topic", "key", "value")
    )


def table_stream(spark: SparkSession, path: str, schema) -> DataFrame:
    """A Parquet table as a stream of its files."""
    return _file_stream(spark, path, schema)


def _run(writer, checkpoint: str, once: bool = True):
    w = writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if once else w
    q = w.start()
    if once:
        q.awaitTermination()
    return q


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id Spark keeps in a stream's checkpoint.

    Epoch numbers start again under a new checkpoint; with this id before
    them they name one batch for good.
    """
    stored = spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0]
    return json.loads(stored)["id"].replace("-", "")


def batch_folder(spark: SparkSession, out: str, checkpoint: str, epoch: int) -> str:
    """The folder of one epoch of one stream under an output."""
    return f"{out.rstrip('/')}/batch={stream_id(spark, checkpoint)}-{epoch:010d}"


def _write_batches(results: DataFrame, out: str, checkpoint: str, once: bool, fmt: str = "parquet") -> None:
    """Run a stream that writes each epoch's rows to a folder of their own."""

    def write(df: DataFrame, epoch: int) -> None:
        df.write.mode("overwrite").format(fmt).save(batch_folder(df.sparkSession, out, checkpoint, epoch))

    _run(results.writeStream.outputMode("append").foreachBatch(write), checkpoint, once)


def _read_batches(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """The rows of all epochs; none before the first."""
    if not fs.exists(spark, out):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{out.rstrip('/')}/batch=*")


def stream_hour_landing(spark: SparkSession, topic_path: str, root: str, checkpoint: str, once: bool = True):
    """Land the topic into hour folders; each epoch writes its own files.

    Each epoch also records its (folder, lines) counts under
    ``_landing/stream_counts/batch=ID-N``, overwritten on replay, so the
    totals come from that small table instead of re-reading every file.
    """
    counts_path = f"{root.rstrip('/')}/_landing/stream_counts"

    def land(df: DataFrame, epoch: int) -> None:
        batch = f"s{stream_id(df.sparkSession, checkpoint)}-{epoch:06d}"
        counts = land_batch(df.sparkSession, df, root, batch)
        counts.coalesce(1).write.mode("overwrite").parquet(f"{counts_path}/batch={batch}")

    _run(topic_stream(spark, topic_path).writeStream.foreachBatch(land), checkpoint, once)
    if not fs.exists(spark, counts_path):
        return spark.createDataFrame([], "folder string, lines bigint")
    counts = spark.read.parquet(counts_path)
    return counts.groupBy("folder").agg(F.sum("lines").cast("long").alias("lines"))


BATCH_LEDGER_DDL = "epoch BIGINT, query STRING"


def stream_append_ingest(
    spark: SparkSession, topic_path: str, namespace: str, checkpoint: str, location: str | None = None,
    once: bool = True,
):
    """Parse the topic and append raw rows and per-epoch summaries to tables.

    Each epoch adds one file to each table, named by the epoch and added
    only if absent, so a replayed epoch adds nothing whichever step it
    stopped at. The ledger of finished epochs lets a replay skip the work.
    """
    raw_name, summary_name = ensure_append_tables(spark, namespace, location)
    ledger = f"{namespace}.stream_batches"
    create_table(spark, ledger, BATCH_LEDGER_DDL)

    def ingest(df: DataFrame, epoch: int) -> None:
        s = df.sparkSession
        query = stream_id(s, checkpoint)
        if s.table(ledger).where((F.col("epoch") == epoch) & (F.col("query") == query)).limit(1).count() > 0:
            return
        parsed = parse_messages(df, keep=()).persist()
        try:
            append_table_once(parsed.select(*RAW_FIELDS), raw_name, f"{query}-{epoch:010d}")
            append_table_once(summary_batch(parsed), summary_name, f"{query}-{epoch:010d}")
        finally:
            parsed.unpersist()
        s.createDataFrame([(epoch, query)], BATCH_LEDGER_DDL).write.insertInto(ledger)

    _run(topic_stream(spark, topic_path).writeStream.foreachBatch(ingest), checkpoint, once)
    # The stream writes through its own session; refresh this session's view of the tables.
    for name in (raw_name, summary_name, ledger):
        spark.catalog.refreshTable(name)
    return cumulative_totals(spark, summary_name).drop("batches")


def stream_event_publish(spark: SparkSession, raw_path: str, schema, sink: str, checkpoint: str, once: bool = True):
    """Publish raw records as messages; each epoch writes its own text files."""
    values = encode_messages(table_stream(spark, raw_path, schema).select(*RAW_FIELDS))
    _write_batches(values, sink, checkpoint, once, "text")
    return read_published(spark, sink)


def stream_plan_summary(spark: SparkSession, topic_path: str, out: str, checkpoint: str, once: bool = True):
    """Running per-plan counts in checkpointed state, republished each epoch."""
    parsed = parse_messages(topic_stream(spark, topic_path), keep=())
    counts = parsed.groupBy(F.col("plan").alias("PLAN")).agg(F.count("plan").alias("USER_AMOUNT"))
    table = SnapshotTable(spark, out)

    def publish_summary(df: DataFrame, epoch: int) -> None:
        from datetime import datetime, timezone

        summary = df.select(
            "PLAN", plan_price("PLAN").alias("PRICE"), sla_tier("PLAN").alias("SLA"), "USER_AMOUNT"
        )
        # The counts cover the whole stream, so a replayed epoch may publish them again.
        latest = table.current()
        table.overwrite(summary, Run(run_id=latest["run_id"] + 1 if latest else 0, as_of=datetime.now(timezone.utc)))

    _run(counts.writeStream.outputMode("complete").foreachBatch(publish_summary), checkpoint, once)
    return table.read()


def stream_hourly_window_counts(
    spark: SparkSession, topic_path: str, sink: str, checkpoint: str, delay: str = "1 hour", once: bool = True
):
    """Messages per one-hour event-time window, closed after a watermark.

    The event time is updatedAt read as epoch milliseconds; messages
    without one are not counted, and messages older than the watermark
    when they arrive are dropped by the stateful aggregation.
    """
    parsed = parse_messages(topic_stream(spark, topic_path), keep=())
    events = parsed.select(F.timestamp_millis(epoch_millis_value("updatedAt")).alias("event_time")).where(
        F.col("event_time").isNotNull()
    )
    counts = (
        events.withWatermark("event_time", delay)
        .groupBy(F.window("event_time", "1 hour"))
        .agg(F.count(F.lit(1)).alias("messages"))
        .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "messages")
    )
    _write_batches(counts, sink, checkpoint, once)
    return _read_batches(spark, sink, "window_start timestamp, window_end timestamp, messages bigint")


RETRY_WINDOW_MICROS = 10 * 60 * 1_000_000

DEDUP_BUCKETS = 64
DEDUP_STATE = (
    "vh array<string>, us array<long>, part array<int>, off array<long>, kept array<boolean>, seq long, "
    "anchor_vh array<string>, anchor_us array<long>"
)
DEDUP_OUT = "partition int, offset long, timestamp timestamp, kept boolean, seq long"


def _dedup_state(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Decide retries for one hash bucket of message values.

    State keeps each value's recent messages and their decisions. Each
    arrival re-sorts a value's messages by (timestamp, partition, offset):
    a message is kept when the previous copy is more than ten minutes
    older, so copies may arrive in any order. New messages, and earlier
    ones whose decision changed, are emitted with a rising sequence
    number; readers take each message's latest decision. Messages older
    than the watermark minus ten minutes can no longer change a decision
    and leave the state; the newest of them per value stays as an anchor
    until it is too old to matter.
    """
    if state.exists:
        vh, us, part, off, kept, seq, anchor_vh, anchor_us = state.get
        old = pd.DataFrame({"_vh": list(vh), "_us": list(us), "partition": list(part), "offset": list(off),
                            "_kept": list(kept)})
        anchors = dict(zip(anchor_vh, anchor_us))
    else:
        old, seq, anchors = pd.DataFrame(columns=["_vh", "_us", "partition", "offset", "_kept"]), 0, {}
    new = pd.concat(list(batches), ignore_index=True)[["_vh", "_us", "partition", "offset"]]
    new["_kept"] = None
    rows = pd.concat([old.astype(object), new.astype(object)], ignore_index=True)
    rows = rows.drop_duplicates(["partition", "offset"], keep="first")
    rows["_us"] = rows["_us"].astype("int64")
    rows = rows.sort_values(["_vh", "_us", "partition", "offset"], kind="mergesort").reset_index(drop=True)
    prev = rows.groupby("_vh", sort=False)["_us"].shift(1)
    first = prev.isna()
    prev[first] = rows.loc[first, "_vh"].map(anchors)
    decided = (prev.isna() | (rows["_us"] - prev > RETRY_WINDOW_MICROS)).tolist()
    changed = [k is None or bool(k) != d for k, d in zip(rows["_kept"].tolist(), decided)]
    rows["_kept"] = decided
    seq += 1
    out = rows[changed].reset_index(drop=True)
    wm = state.getCurrentWatermarkMs() * 1000
    if wm > 0:
        horizon = wm - RETRY_WINDOW_MICROS
        dropped = rows[rows["_us"] < horizon]
        rows = rows[rows["_us"] >= horizon]
        for v, u in dropped.groupby("_vh")["_us"].max().items():
            anchors[v] = max(int(u), anchors.get(v, int(u)))
        anchors = {v: u for v, u in anchors.items() if u >= horizon - RETRY_WINDOW_MICROS}
    state.update((
        rows["_vh"].tolist(), [int(x) for x in rows["_us"]], [int(x) for x in rows["partition"]],
        [int(x) for x in rows["offset"]], [bool(x) for x in rows["_kept"]], int(seq),
        list(anchors), [int(x) for x in anchors.values()],
    ))
    yield pd.DataFrame({
        "partition": out["partition"].astype("int32"),
        "offset": out["offset"].astype("int64"),
        "timestamp": pd.to_datetime(out["_us"].astype("int64"), unit="us"),
        "kept": pd.Series(out["_kept"].tolist(), dtype=bool),
        "seq": int(seq),
    })


def stream_dedup_messages(
    spark: SparkSession, topic_path: str, sink: str, checkpoint: str, watermark: str = "1 day", once: bool = True
):
    """Drop producer retries: identical bytes within ten minutes of an earlier copy.

    Values are grouped into hash buckets, each with its own state, and
    identified within a bucket by their SHA-256 digest. The stream writes
    decision records; the result takes each
    message's latest decision and keeps the kept ones.
    """
    ship_library(spark)
    msgs = topic_stream(spark, topic_path)
    msgs = msgs.where(~is_empty_text(message_text("value"))).select(
        "partition", "offset", as_utc_instant("timestamp").alias("timestamp"),
        F.sha2(F.col("value"), 256).alias("_vh"),
        F.pmod(F.xxhash64("value"), F.lit(DEDUP_BUCKETS)).alias("_bucket"),
        F.unix_micros(as_utc_instant("timestamp")).alias("_us"),
    )
    decisions = (
        msgs.withWatermark("timestamp", watermark)
        .groupBy("_bucket")
        .applyInPandasWithState(
            _dedup_state,
            outputStructType=DEDUP_OUT,
            stateStructType=DEDUP_STATE,
            outputMode="append",
            timeoutConf=GroupStateTimeout.NoTimeout,
        )
    )
    _write_batches(decisions, sink, checkpoint, once)
    return latest_decisions(_read_batches(spark, sink, DEDUP_OUT))


def latest_decisions(decisions: DataFrame) -> DataFrame:
    """Kept messages: each message's decision with the highest sequence."""
    last = decisions.groupBy("partition", "offset").agg(
        F.max_by(F.struct("kept", "timestamp"), "seq").alias("_d")
    )
    return last.where(F.col("_d.kept")).select("partition", "offset", F.col("_d.timestamp").alias("timestamp"))


def classify_messages(df: DataFrame) -> DataFrame:
    """partition, offset, text and a quarantine reason (NULL for good messages)."""
    t = df.select("partition", "offset", message_text("value").alias("value"))
    reason = (
        F.when(is_empty_text("value"), F.lit("empty"))
        .when(~is_single_object("value"), F.lit("not_json"))
        .when(id_is_mistyped("value"), F.lit("mistyped_id"))
    )
    return t.withColumn("reason", reason)


def stream_quarantine(
    spark: SparkSession, topic_path: str, raw_out: str, quarantine_out: str, checkpoint: str, once: bool = True
):
    """Split the stream into parsed raw rows and quarantined messages.

    Each epoch overwrites its own folder in both outputs, so a replayed
    epoch replaces what it wrote before.
    """
    def split(df: DataFrame, epoch: int) -> None:
        c = classify_messages(df).persist()
        try:
            good = c.where(F.col("reason").isNull()).select("partition", "offset", F.col("value").cast("binary").alias("value"))
            parse_messages(good).write.mode("overwrite").parquet(batch_folder(df.sparkSession, raw_out, checkpoint, epoch))
            bad = c.where(F.col("reason").isNotNull()).select("partition", "offset", "reason", "value")
            bad.write.mode("overwrite").parquet(batch_folder(df.sparkSession, quarantine_out, checkpoint, epoch))
        finally:
            c.unpersist()

    _run(topic_stream(spark, topic_path).writeStream.foreachBatch(split), checkpoint, once)
    return _read_batches(spark, quarantine_out, "partition int, offset long, reason string, value string")


STREAM_LAYOUT = StateLayout(
    fields=("id", "plan", "status", "state_UF", "updated_at"),
    order=("_ms", "_ts", "_partition", "_offset"),
    count_name="messages",
    ddl="uid string, id bigint, plan string, status string, state_UF string, updated_at timestamp, messages bigint",
)


def stream_subscription_upsert(spark: SparkSession, topic_path: str, state_path: str, checkpoint: str,
                               once: bool = True):
    """Merge each epoch's parsed messages into a current-state table.

    The stream's id and epoch are the batch key, so a replayed epoch is skipped by the
    table's ledger and each commit holds one whole epoch.
    """
    table = StateTable(spark, state_path, STREAM_LAYOUT)

    def merge(df: DataFrame, epoch: int) -> None:
        batch = f"{stream_id(df.sparkSession, checkpoint)}-{epoch}"
        # The merge reads its rows twice, and a filter on them would parse each message once more.
        parsed = parse_messages(df, keep=("partition", "offset", "timestamp")).persist()
        ms = epoch_millis_value("updatedAt")
        rows = parsed.where(F.col("uid").isNotNull()).select(
            subscription_key("uid").alias("uid"),
            "id", "plan", "status", "state_UF",
            F.timestamp_millis(ms).alias("updated_at"),
            ms.alias("_ms"),
            as_utc_instant("timestamp").alias("_ts"),
            F.col("partition").alias("_partition"),
            F.col("offset").alias("_offset"),
            F.lit(batch).alias("_batch"),
        )
        try:
            table.merge(rows)
        finally:
            parsed.unpersist()

    _run(topic_stream(spark, topic_path).writeStream.foreachBatch(merge), checkpoint, once)
    return table.state()
