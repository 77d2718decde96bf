"""Text rules at their edges, large counts, and streams that start anew. All values are made up."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from sublake.functions import messages, text, times
from sublake.operators import timeseries
from sublake.schemas import RAW_SCHEMA
from sublake.session import use_utc
from sublake.streaming import jobs


@pytest.mark.parametrize("end", ["\n", "\r", "\u0085", " "])
def test_a_final_line_break_is_no_match_and_no_error(spark, end):
    values = ["1535762998188", "1535762998", "2018-11-04", "2018-11-04 10:00:00", "0a1b2c3d-0000-1111-2222-333344445555"]
    rules = [times.updated_at_value("v"), times.epoch_millis_value("v"), times.birth_date_value("v"), times.created_at_value("v")]
    df = spark.createDataFrame([(v + end,) for v in values], "v string")
    for r in df.select(*rules, F.col("v").rlike(text.UUID_PATTERN)).collect():
        assert r[:4] == (None,) * 4 and r[4] is False


def test_only_one_complete_json_object_counts(spark):
    use_utc(spark)
    good = ['{"id":1}', ' {"id":1,"id":2}\n', '{"a":{"b":[1,2]}}', "{}", '{"a":"} x {"}']
    bad = ["{'id':1}", '{"plan":"Gold"}] x [{"b":2}', '{"a":1}{"b":2}', '{"a":1} x', '[{"a":1}]', '{"a":1', "", '{"a":"\t"}']
    df = spark.createDataFrame([(v,) for v in good + bad], "v string")
    assert [r[0] for r in df.select(messages.is_single_object("v")).collect()] == [True] * len(good) + [False] * len(bad)


def test_long_digit_strings_are_sent_as_integers(spark):
    values = ["9" * 60, "0012", "12\n", "1.5", None]
    rows = [tuple(v if f.name == "updatedAt" else None for f in RAW_SCHEMA) for v in values]
    df = spark.createDataFrame(rows, RAW_SCHEMA)
    sent = [json.loads(r[0])["updatedAt"] for r in df.select(messages.encode_record(df)).collect()]
    assert sent == [int("9" * 60), 12, "12\n", "1.5", None]


def test_anomalies_with_many_records_per_hour(spark, monkeypatch):
    start = F.to_timestamp(F.lit("2018-09-01 00:00:00"))
    hours = spark.range(200).select(
        (start + F.make_dt_interval(F.lit(0), F.col("id").cast("int"))).alias("hour_start"),
        F.when(F.col("id") == 190, 9_000_000_000).otherwise(3_000_000_000 + F.col("id")).alias("records"),
    )
    monkeypatch.setattr(timeseries, "hourly_series", lambda raw: raw)
    assert [r.records for r in timeseries.volume_anomalies(hours).collect()] == [9_000_000_000]


def test_two_checkpoints_into_the_same_tables(spark, small, scratch):
    use_utc(spark)
    topic = spark.read.parquet(f"{small}/topic_messages.parquet")
    for half in (0, 1):
        topic.where(F.col("offset") % 2 == half).coalesce(1).write.parquet(f"{scratch}/half{half}")
    for half in (0, 1):
        landed = jobs.stream_hour_landing(spark, f"{scratch}/half{half}", f"{scratch}/landing", f"{scratch}/c{half}")
        state = jobs.stream_subscription_upsert(spark, f"{scratch}/half{half}", f"{scratch}/state", f"{scratch}/u{half}")
    topic.coalesce(1).write.parquet(f"{scratch}/all")
    whole = jobs.stream_hour_landing(spark, f"{scratch}/all", f"{scratch}/landing2", f"{scratch}/c2")
    merged = jobs.stream_subscription_upsert(spark, f"{scratch}/all", f"{scratch}/state2", f"{scratch}/u2")
    assert sorted(landed.collect()) == sorted(whole.collect())
    assert state.agg(F.sum("messages")).first() == merged.agg(F.sum("messages")).first()


def test_reports_and_messages_of_an_earlier_checkpoint_stay(spark, small, scratch):
    use_utc(spark)
    topic = spark.read.parquet(f"{small}/topic_messages.parquet")
    raw = spark.read.parquet(f"{small}/raw_subscriptions.parquet")
    windows, kept = [], []
    for half in (0, 1):
        topic.where(F.col("offset") % 2 == half).coalesce(1).write.parquet(f"{scratch}/half{half}")
        raw.where(F.pmod(F.xxhash64(*raw.columns), F.lit(2)) == half).coalesce(1).write.parquet(f"{scratch}/raw{half}")
        bad = jobs.stream_quarantine(spark, f"{scratch}/half{half}", f"{scratch}/good", f"{scratch}/bad", f"{scratch}/q{half}")
        sent = jobs.stream_event_publish(spark, f"{scratch}/raw{half}", raw.schema, f"{scratch}/sent", f"{scratch}/p{half}")
        windows.append(set(jobs.stream_hourly_window_counts(spark, f"{scratch}/half{half}", f"{scratch}/hours", f"{scratch}/w{half}").collect()))
        kept.append(set(jobs.stream_dedup_messages(spark, f"{scratch}/half{half}", f"{scratch}/kept", f"{scratch}/d{half}").collect()))
    assert bad.count() + spark.read.parquet(f"{scratch}/good").count() == topic.count()
    assert sent.count() == raw.count()
    assert windows[0] and windows[0] < windows[1] and kept[0] and kept[0] < kept[1]


def test_numbers_keep_their_text_and_ids_of_any_size_are_integers(spark):
    use_utc(spark)
    text = '{"id":%s,"plan":%s,"address":"Rua 1.50, \\"2e3\\"","x":{"id":"1"}}'
    for written in ("1.50", "1e3", "-1.0E+2", "-0", "12", "9" * 60):
        df = spark.createDataFrame([(text % (7, written),)], "v string")
        got = df.select(messages.parse_fields("v").alias("r")).select("r.*").first()
        assert (got.id, got.plan, got.address) == (7, written, 'Rua 1.50, "2e3"')
    ids = {"1": False, "-5": False, "9" * 20: False, "9" * 60: False, "null": False, '"1"': True, "1.0": True, "1e3": True, "true": True, "[1]": True, '"x"': True}
    df = spark.createDataFrame([(text % (i, 1), wrong) for i, wrong in ids.items()], "v string, wrong boolean")
    assert df.where(messages.id_is_mistyped("v") != F.col("wrong")).count() == 0


def test_published_gold_shows_only_the_latest_date(spark, scratch):
    from sublake.plans.snapshot import publish_gold, refresh_snapshots, snapshot_tables
    from sublake.sources.snapshot import Run

    use_utc(spark)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS gold_dates LOCATION '{scratch}/gold'")
    tables = snapshot_tables(spark, f"{scratch}/lake")
    empty = tuple(None for _ in RAW_SCHEMA)
    rows = spark.createDataFrame([empty, tuple("Gold" if f.name == "plan" else None for f in RAW_SCHEMA)], RAW_SCHEMA)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        for day in (1, 2):
            refresh_snapshots(rows, tables, Run(day, times.utc(2018, 12, day)))
            shown = publish_gold(tables, "gold_dates.plans").collect()
            assert len(shown) == 2 and {r.DATE.day for r in shown} == {day}
        assert spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower() == "dynamic"
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
