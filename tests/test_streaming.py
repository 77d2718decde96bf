"""Streaming jobs stopped and restarted from their checkpoints give the
batch answer. The topic is split into several files and fed in two runs;
split by offset, messages of one subscription and copies of one message
arrive in different micro-batches."""

from __future__ import annotations

import glob
import json
import os
import shutil

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sublake import jobs
from sublake.operators.summaries import plan_state_summary
from sublake.sources.landing import landed_folder_counts
from sublake.streaming import jobs as streams
from tests.compare import assert_same
from tests.test_topic_runlog import expected_parse

FILES = 4


@pytest.fixture(autouse=True)
def a_file_per_batch(monkeypatch):
    monkeypatch.setattr(streams, "BATCH_BYTES", 1)


def split_table(spark, src, out, files=FILES):
    df = spark.read.parquet(src)
    stage = f"{out}.stage"
    parts = []
    for i in range(files):
        p = f"{stage}/{i}"
        df.where(F.pmod(F.col("offset") if "offset" in df.columns else F.xxhash64(*df.columns), F.lit(files)) == i)\
            .coalesce(1).write.parquet(p)
        parts.append(sorted(glob.glob(f"{p}/part-*.parquet"))[0])
    os.makedirs(out)
    return parts


def feed(parts, out, upto):
    for i, p in enumerate(parts[:upto]):
        dst = f"{out}/{i:03d}.parquet"
        if not os.path.exists(dst):
            shutil.copy(p, dst)


@pytest.fixture()
def topic_files(spark, small, scratch):
    out = f"{scratch}/topic"
    parts = split_table(spark, f"{small}/topic_messages.parquet", out)
    return parts, out


def twice(run, parts, out):
    """Run the stream on half the files, stop, add the rest and restart."""
    feed(parts, out, len(parts) // 2)
    run()
    feed(parts, out, len(parts))
    return run()


def test_stream_plan_summary_restarts(spark, small, scratch, topic_files):
    parts, topic = topic_files
    def run():
        return streams.stream_plan_summary(spark, topic, f"{scratch}/summary", f"{scratch}/ckpt")
    got = twice(run, parts, topic)
    parsed = jobs.parse_raw_json(spark, small)
    expected = parsed.groupBy(F.col("plan").alias("PLAN")).agg(F.count("plan").alias("USER_AMOUNT")).toPandas()
    assert_same(got, expected, ["PLAN", "USER_AMOUNT"])


def test_stream_hour_landing_restarts(spark, small, scratch, topic_files):
    parts, topic = topic_files
    root = f"{scratch}/raw"
    def run():
        return streams.stream_hour_landing(spark, topic, root, f"{scratch}/ckpt")
    got = twice(run, parts, topic)
    batch_root = f"{scratch}/batch"
    from sublake.sources.landing import land_messages

    land_messages(spark, spark.read.parquet(f"{small}/topic_messages.parquet"), batch_root)
    assert_same(got, landed_folder_counts(spark, batch_root).toPandas())


def test_stream_append_ingest_restarts(spark, small, scratch, topic_files):
    parts, topic = topic_files
    def run():
        return streams.stream_append_ingest(spark, topic, "stream_append_ns", f"{scratch}/ckpt", f"{scratch}/ns")
    got = twice(run, parts, topic)
    expected = plan_state_summary(jobs.parse_raw_json(spark, small)).toPandas()
    assert_same(got, expected, ["PLAN", "PRICE", "SLA", "STATE_UF", "USER_AMOUNT"])
    raw_rows = spark.table("stream_append_ns.raw_subscriptions").count()
    assert raw_rows == jobs.parse_raw_json(spark, small).count()


def test_stream_quarantine_restarts(spark, small, scratch, topic_files):
    parts, topic = topic_files
    def run():
        return streams.stream_quarantine(spark, topic, f"{scratch}/raw", f"{scratch}/q", f"{scratch}/ckpt")
    got = twice(run, parts, topic)
    msgs = pd.read_parquet(f"{small}/topic_messages.parquet")
    exp = []
    for p, o, v in msgs[["partition", "offset", "value"]].itertuples(index=False, name=None):
        text = bytes(v).decode("utf-8")
        if not text.strip(" \t\r\n"):
            exp.append((p, o, "empty", text))
            continue
        try:
            obj = json.loads(text, parse_int=lambda s: ("int", s), parse_float=lambda s: ("float", s))
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            exp.append((p, o, "not_json", text))
        elif "id" in obj and obj["id"] is not None and not (isinstance(obj["id"], tuple) and obj["id"][0] == "int"):
            exp.append((p, o, "mistyped_id", text))
    assert sorted(tuple(r) for r in got.collect()) == sorted(exp)
    appended = spark.read.parquet(f"{scratch}/raw").count()
    assert appended + len(exp) == len(msgs)


def test_stream_subscription_upsert_restarts(spark, small, scratch, topic_files):
    parts, topic = topic_files
    def run():
        return streams.stream_subscription_upsert(spark, topic, f"{scratch}/state", f"{scratch}/ckpt")
    got = {r["uid"]: r for r in twice(run, parts, topic).collect()}
    msgs = pd.read_parquet(f"{small}/topic_messages.parquet")
    parsed = expected_parse(small)
    best, count = {}, {}
    uid_i = list(jobs.RAW_FIELDS).index("uid")
    up_i = list(jobs.RAW_FIELDS).index("updatedAt")
    ts = {(p, o): t for p, o, t in msgs[["partition", "offset", "timestamp"]].itertuples(index=False, name=None)}
    for (p, o), fields in parsed.items():
        uid = fields[uid_i]
        if uid is None:
            continue
        key = uid.translate(str.maketrans("ABCDEF", "abcdef"))
        up = fields[up_i]
        ms = int(up) if isinstance(up, str) and len(up) == 13 and up.isascii() and up.isdigit() else -1
        rank = (ms, ts[(p, o)], p, o)
        count[key] = count.get(key, 0) + 1
        if key not in best or rank > best[key][0]:
            best[key] = (rank, fields)
    assert set(got) == set(best)
    plan_i = list(jobs.RAW_FIELDS).index("plan")
    for key, (rank, fields) in best.items():
        assert got[key]["messages"] == count[key]
        assert got[key]["plan"] == fields[plan_i]


def brute_force_kept(root):
    msgs = pd.read_parquet(f"{root}/topic_messages.parquet")
    msgs = msgs[[bool(bytes(v).decode("utf-8").strip(" \t\r\n")) for v in msgs["value"]]]
    msgs = msgs.sort_values(["timestamp", "partition", "offset"], kind="mergesort")
    last, kept = {}, set()
    for p, o, t, v in msgs[["partition", "offset", "timestamp", "value"]].itertuples(index=False, name=None):
        v = bytes(v)
        if v not in last or t - last[v] > pd.Timedelta(minutes=10):
            kept.add((p, o))
        last[v] = t
    return kept


def split_by_time(src, out, files=FILES):
    """Files holding consecutive stretches of time, rows shuffled inside each."""
    import numpy as np

    df = pd.read_parquet(src).sort_values("timestamp", kind="mergesort")
    parts = []
    os.makedirs(f"{out}.stage")
    for i, chunk in enumerate(np.array_split(df, files)):
        p = f"{out}.stage/{i}.parquet"
        chunk.sample(frac=1.0, random_state=i).to_parquet(p, index=False)
        parts.append(p)
    os.makedirs(out)
    return parts


def test_stream_dedup_restarts_with_shuffled_batches(spark, small, scratch):
    topic = f"{scratch}/topic"
    parts = split_by_time(f"{small}/topic_messages.parquet", topic)
    def run():
        return streams.stream_dedup_messages(spark, topic, f"{scratch}/sink", f"{scratch}/ckpt")
    got = {(r["partition"], r["offset"]) for r in twice(run, parts, topic).collect()}
    assert got == brute_force_kept(small)


def test_stream_event_publish_restarts(spark, small, scratch):
    out = f"{scratch}/raw_table"
    parts = split_table(spark, f"{small}/raw_subscriptions.parquet", out)
    schema = spark.read.parquet(f"{small}/raw_subscriptions.parquet").schema
    def run():
        return streams.stream_event_publish(spark, out, schema, f"{scratch}/sink", f"{scratch}/ckpt")
    got = sorted(r["value"] for r in twice(run, parts, out).collect())
    exp = sorted(r["value"] for r in jobs.event_publish(spark, small).collect())
    assert [json.loads(g) for g in got] == [json.loads(e) for e in exp] or sorted(
        json.dumps(json.loads(g), sort_keys=True) for g in got
    ) == sorted(json.dumps(json.loads(e), sort_keys=True) for e in exp)


def test_stream_window_counts_are_bounded(spark, small, scratch, topic_files):
    parts, topic = topic_files
    def run():
        return streams.stream_hourly_window_counts(spark, topic, f"{scratch}/sink", f"{scratch}/ckpt")
    got = twice(run, parts, topic).collect()
    for r in got:
        assert (r["window_end"] - r["window_start"]).total_seconds() == 3600
    parsed = jobs.parse_raw_json(spark, small).where(F.col("updatedAt").rlike("^[0-9]{13}$")).count()
    assert sum(r["messages"] for r in got) <= parsed


def test_streams_on_odd_messages(spark, data_dir, scratch):
    """The dirtiest topic copy: quarantine and live counts after a restart."""
    root = f"{data_dir}/odd"
    if not os.path.isdir(root):
        pytest.skip("no odd-rows copy of the tables")
    topic = f"{scratch}/topic"
    parts = split_table(spark, f"{root}/topic_messages.parquet", topic)

    def quarantine():
        return streams.stream_quarantine(spark, topic, f"{scratch}/raw", f"{scratch}/q", f"{scratch}/ckpt-q")

    got = twice(quarantine, parts, topic)
    msgs = pd.read_parquet(f"{root}/topic_messages.parquet")
    appended = spark.read.parquet(f"{scratch}/raw").count()
    assert appended + got.count() == len(msgs)
    assert {r["reason"] for r in got.collect()} <= {"empty", "not_json", "mistyped_id"}

    def plans():
        return streams.stream_plan_summary(spark, topic, f"{scratch}/summary", f"{scratch}/ckpt-p")

    summary = plans()
    parsed = jobs.parse_raw_json(spark, root)
    expected = parsed.groupBy(F.col("plan").alias("PLAN")).agg(F.count("plan").alias("USER_AMOUNT")).toPandas()
    assert_same(summary, expected, ["PLAN", "USER_AMOUNT"])


READERS = {
    "append_ingest": lambda s, topic, out, ckpt: streams.stream_append_ingest(s, topic, "small_files_ns", ckpt, f"{out}/ns"),
    "subscription_upsert": lambda s, topic, out, ckpt: streams.stream_subscription_upsert(s, topic, out, ckpt),
    "plan_summary": lambda s, topic, out, ckpt: streams.stream_plan_summary(s, topic, out, ckpt),
    "dedup_messages": lambda s, topic, out, ckpt: streams.stream_dedup_messages(s, topic, out, ckpt),
    "hourly_window_counts": lambda s, topic, out, ckpt: streams.stream_hourly_window_counts(s, topic, out, ckpt),
    "quarantine": lambda s, topic, out, ckpt: streams.stream_quarantine(s, topic, f"{out}/raw", f"{out}/bad", ckpt),
    "hour_landing": lambda s, topic, out, ckpt: streams.stream_hour_landing(s, topic, out, ckpt),
}


@pytest.mark.parametrize("name", READERS)
def test_small_files_share_a_batch(spark, scratch, monkeypatch, name):
    """A topic of many small files takes one batch, whose time and commits don't depend on the files."""
    monkeypatch.undo()
    # Made-up messages.
    made = spark.range(60).selectExpr(
        "0 as partition", "id as offset", "timestamp_ntz'2019-01-01 00:00:00' + make_dt_interval(0, id) as timestamp",
        "0 as timestampType", "'t' as topic", "cast(null as binary) as key",
        """cast(concat('{"id": ', id, ', "uid": "a', id, '", "plan": "Basic", "updatedAt": 1546300800000}') as binary) as value""",
    )
    made.repartition(6).write.parquet(f"{scratch}/topic")
    READERS[name](spark, f"{scratch}/topic", f"{scratch}/out", f"{scratch}/ckpt").collect()
    assert len(glob.glob(f"{scratch}/ckpt/sources/0/[0-9]*")) == 1


def test_upsert_parses_each_message_once(spark, small, scratch, monkeypatch):
    """The merge reads parsed rows that are kept, however often it reads them."""
    monkeypatch.undo()
    plans = []
    monkeypatch.setattr(streams.StateTable, "merge", lambda table, rows: plans.append(rows._jdf.queryExecution().toString()))
    streams.stream_subscription_upsert(spark, f"{small}/topic_messages.parquet", f"{scratch}/state", f"{scratch}/ckpt")
    assert len(plans) == 1 and "InMemoryTableScan" in plans[0]
    # One reader for the fields and one for the id.
    assert plans[0].split("== Physical Plan ==")[1].count("from_json(") == 2
