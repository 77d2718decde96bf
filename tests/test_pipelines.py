"""Snapshot, append, backfill, upsert, landing and publishing jobs over
raw zones and topics that the tests write from the given tables."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta, timezone
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from sublake.functions.times import hour_folder
from sublake.operators.current import latest_subscription_state
from sublake.operators.summaries import plan_state_summary
from sublake.plans.append import cumulative_totals, run_append_pipeline
from sublake.plans.backfill import hour_backfill
from sublake.plans.snapshot import run_snapshot_pipeline, snapshot_tables
from sublake.plans.upsert import merge_hours, subscription_state_table
from sublake.schemas import RAW_DDL, RAW_FIELDS
from sublake.sources.catalog import ColumnMismatchError, append_table, create_namespace, create_table
from sublake.sources.landing import land_messages, read_landed
from sublake.sources.raw import JsonRawZone, MissingHourError, TableRawZone
from sublake.sources.sink import publish, read_published
from sublake.sources.snapshot import Run

SP = ZoneInfo("America/Sao_Paulo")


def as_of_for(folder: str) -> datetime:
    local = datetime.strptime(folder, "%Y/%m/%d/%H").replace(tzinfo=SP) + timedelta(minutes=30)
    return local.astimezone(timezone.utc)


def busiest_hours(raw, n):
    rows = raw.groupBy("landing_hour").count().orderBy(F.col("count").desc(), "landing_hour").limit(n).collect()
    return sorted(r["landing_hour"] for r in rows)


def land_json_zone(raw, root, hours):
    for h in hours:
        raw.where(F.col("landing_hour") == h).select(*RAW_FIELDS).coalesce(1).write.json(f"{root}/{h}")


def expected_gold(raw, hour):
    pdf = raw.where(F.col("landing_hour") == hour).select("plan").toPandas()
    counts = pdf.groupby(pdf["plan"].fillna("<no plan>"))["plan"].count()
    return {None if k == "<no plan>" else k: int(v) for k, v in counts.items()}


def test_snapshot_runs_history_replay_retention(spark, medium, scratch):
    raw = spark.read.parquet(f"{medium}/raw_subscriptions.parquet")
    hours = busiest_hours(raw, 3)
    zone = JsonRawZone(spark, f"{scratch}/raw")
    land_json_zone(raw, f"{scratch}/raw", hours)
    lake = f"{scratch}/lake"
    for i, h in enumerate(hours):
        res = run_snapshot_pipeline(spark, zone, lake, Run(run_id=i, as_of=as_of_for(h)))
        assert res.folder == h and res.written
        got = {r["PLAN"]: r["USER_AMOUNT"] for r in res.gold.collect()}
        assert got == expected_gold(raw, h)
        dates = {r["DATE"] for r in res.gold.collect()}
        assert len(dates) == 1
    tables = snapshot_tables(spark, lake)
    n_last = raw.where(F.col("landing_hour") == hours[-1]).count()
    assert tables.bronze.read().count() == n_last
    silver = tables.silver.read()
    assert silver.count() == n_last
    assert silver.select("BRONZE_EVENT_TIME").distinct().count() == 1
    assert "SUBSCRIPTION_TERM" in silver.columns and silver.columns.count("USER_NAME") == 1
    assert [r["run_id"] for r in tables.gold.history().collect()] == [2, 1, 0]

    replay = run_snapshot_pipeline(spark, zone, lake, Run(run_id=1, as_of=as_of_for(hours[1])))
    assert not replay.written
    assert {r["PLAN"]: r["USER_AMOUNT"] for r in replay.gold.collect()} == expected_gold(raw, hours[-1])

    later = datetime.now(timezone.utc) + timedelta(days=8)
    dry = tables.gold.expire(later, 168, dry_run=True).collect()
    assert sorted(r["run_id"] for r in dry) == [0, 1]
    assert spark.read.parquet(tables.gold.log().where("run_id = 0").collect()[0]["location"]).count() > 0
    expired = tables.gold.expire(later, 168).collect()
    assert sorted(r["run_id"] for r in expired) == [0, 1]
    from sublake.sources import fs

    for run_id in (0, 1):
        loc = tables.gold.log().where(f"run_id = {run_id}").collect()[0]["location"]
        assert not fs.exists(spark, loc)
    assert {r["PLAN"]: r["USER_AMOUNT"] for r in tables.gold.read().collect()} == expected_gold(raw, hours[-1])


def test_empty_hour_empties_and_missing_hour_fails(spark, medium, scratch):
    raw = spark.read.parquet(f"{medium}/raw_subscriptions.parquet")
    hours = busiest_hours(raw, 1)
    land_json_zone(raw, f"{scratch}/raw", hours)
    zone = JsonRawZone(spark, f"{scratch}/raw")
    lake = f"{scratch}/lake"
    run_snapshot_pipeline(spark, zone, lake, Run(run_id=0, as_of=as_of_for(hours[0])))
    empty = "2030/01/01/00"
    (spark.createDataFrame([], "value string").write.text(f"{scratch}/raw/{empty}"))
    res = run_snapshot_pipeline(spark, zone, lake, Run(run_id=1, as_of=as_of_for(empty)))
    tables = snapshot_tables(spark, lake)
    assert res.gold.count() == 0 and tables.bronze.read().count() == 0 and tables.silver.read().count() == 0
    with pytest.raises(MissingHourError):
        run_snapshot_pipeline(spark, zone, lake, Run(run_id=2, as_of=as_of_for("2030/01/02/00")))
    assert [r["run_id"] for r in tables.gold.history().collect()] == [1, 0]


def test_append_pipeline_grows_and_readers_sum(spark, medium, scratch):
    raw = spark.read.parquet(f"{medium}/raw_subscriptions.parquet")
    hour = busiest_hours(raw, 1)[0]
    zone = TableRawZone(raw)
    ns = "append_test_ns"
    first = run_append_pipeline(spark, zone, ns, as_of_for(hour), location=f"{scratch}/ns")
    second = run_append_pipeline(spark, zone, ns, as_of_for(hour), location=f"{scratch}/ns")
    n = raw.where(F.col("landing_hour") == hour).count()
    assert first.hour_rows == first.raw_table_rows == n and second.raw_table_rows == 2 * n
    batch = {(r["PLAN"], r["STATE_UF"]): r["USER_AMOUNT"] for r in first.summary.collect()}
    totals = {(r["PLAN"], r["STATE_UF"]): (r["USER_AMOUNT"], r["batches"])
              for r in cumulative_totals(spark, f"{ns}.plan_state_summary").collect()}
    assert totals == {k: (2 * v, 2) for k, v in batch.items()}
    with pytest.raises(MissingHourError):
        run_append_pipeline(spark, zone, "never_created_ns", as_of_for("2030/01/01/00"))
    assert not spark.catalog.databaseExists("never_created_ns")


def test_catalog_append_by_name_and_rejects_mismatch(spark, small, scratch):
    raw = spark.read.parquet(f"{small}/raw_subscriptions.parquet")
    create_namespace(spark, "catalog_test_ns", f"{scratch}/c")
    create_table(spark, "catalog_test_ns.raw", RAW_DDL)
    create_table(spark, "catalog_test_ns.raw", RAW_DDL)
    batch = raw.select(*reversed(RAW_FIELDS))
    append_table(batch, "catalog_test_ns.raw")
    append_table(batch, "catalog_test_ns.raw")
    table = spark.table("catalog_test_ns.raw")
    assert table.count() == 2 * raw.count()
    assert table.exceptAll(raw.select(*RAW_FIELDS).unionAll(raw.select(*RAW_FIELDS))).count() == 0
    with pytest.raises(ColumnMismatchError):
        append_table(raw.select(*RAW_FIELDS[:-1]), "catalog_test_ns.raw")
    with pytest.raises(ColumnMismatchError):
        append_table(raw.select(*RAW_FIELDS, "landing_hour"), "catalog_test_ns.raw")
    assert spark.table("catalog_test_ns.raw").count() == 2 * raw.count()


def test_backfill_covers_range_and_ends_on_newest_hour(spark, medium, scratch):
    raw = spark.read.parquet(f"{medium}/raw_subscriptions.parquet")
    zone = TableRawZone(raw)
    res = hour_backfill(spark, zone, f"{scratch}/lake", "backfill_test_ns", "2018/11/03/20", "2018/11/04/03",
                        location=f"{scratch}/ns")
    report = res.report.collect()
    folders = [r["folder"] for r in report]
    assert "2018/11/04/00" not in folders
    counts = {r["landing_hour"]: r["count"] for r in raw.where(F.col("landing_hour").isin(folders))
              .groupBy("landing_hour").count().collect()}
    for r in report:
        assert r["present"] == (r["folder"] in counts)
        assert r["rows"] == counts.get(r["folder"], 0)
    present = [r["folder"] for r in report if r["present"]]
    tables = snapshot_tables(spark, f"{scratch}/lake")
    assert {r["PLAN"]: r["USER_AMOUNT"] for r in tables.gold.read().collect()} == expected_gold(raw, present[-1])
    assert len(tables.gold.history().collect()) == len(present)
    assert spark.table("backfill_test_ns.raw_subscriptions").count() == sum(counts.values())
    summed = spark.table("backfill_test_ns.plan_state_summary").agg(F.sum("USER_AMOUNT")).collect()[0][0]
    assert summed == raw.where(F.col("landing_hour").isin(present) & F.col("plan").isNotNull()).count()


def test_upsert_any_order_and_idempotent(spark, small, scratch):
    raw = spark.read.parquet(f"{small}/raw_subscriptions.parquet")
    hours = sorted(r[0] for r in raw.select("landing_hour").distinct().collect())
    random.Random(3).shuffle(hours)
    table = subscription_state_table(spark, f"{scratch}/state")
    chunks = [hours[i::4] for i in range(4)]
    for c in chunks:
        assert merge_hours(table, raw, c)
    assert not merge_hours(table, raw, chunks[1])
    assert not merge_hours(table, raw)
    expected = latest_subscription_state(raw)
    cols = ["uid", "records", "updated_at"]
    got = sorted(tuple(r) for r in table.state().select(*cols).collect())
    exp = sorted(tuple(r) for r in expected.select(*cols).collect())
    assert got == exp


def test_landing_is_exactly_once_and_unchanged(spark, small, scratch):
    topic = spark.read.parquet(f"{small}/topic_messages.parquet")
    root = f"{scratch}/landed"
    offsets = {}
    for r in topic.select("partition", "offset").collect():
        offsets.setdefault(r["partition"], []).append(r["offset"])
    prefix = None
    for part, offs in offsets.items():
        cond = (F.col("partition") == part) & (F.col("offset") <= sorted(offs)[len(offs) // 2])
        prefix = cond if prefix is None else prefix | cond
    first = land_messages(spark, topic.where(prefix), root)
    second = land_messages(spark, topic, root)
    again = land_messages(spark, topic, root)
    assert again.count() == 0
    # Small files force busy hours over several files; every line still lands once.
    split_root = f"{scratch}/split"
    land_messages(spark, topic, split_root, lines_per_file=2)
    split = read_landed(spark, split_root).collect()
    assert sorted(r["value"] for r in split) == sorted(r["value"] for r in read_landed(spark, root).collect())
    total = sum(r["lines"] for r in first.collect()) + sum(r["lines"] for r in second.collect())
    values = [bytes(r["value"]).decode("utf-8") for r in topic.select("value").collect()
              if bytes(r["value"]).decode("utf-8").strip(" \t\r\n")]
    assert total == len(values)
    landed = read_landed(spark, root).collect()
    assert sorted(r["value"] for r in landed) == sorted(values)
    want = {}
    for r in topic.collect():
        v = bytes(r["value"]).decode("utf-8")
        if v.strip(" \t\r\n"):
            f = hour_folder(r["timestamp"].replace(tzinfo=timezone.utc))
            want[f] = want.get(f, 0) + 1
    got = {}
    for r in landed:
        got[r["folder"]] = got.get(r["folder"], 0) + 1
    assert got == want


def test_publish_one_message_per_record(spark, small, scratch):
    raw = spark.read.parquet(f"{small}/raw_subscriptions.parquet").select(*RAW_FIELDS)
    publish(raw, f"{scratch}/sink")
    msgs = [json.loads(r["value"]) for r in read_published(spark, f"{scratch}/sink").collect()]
    assert len(msgs) == raw.count()
    assert all(set(m) == set(RAW_FIELDS) for m in msgs)
    exp = sorted(str(r["id"]) for r in raw.select("id").collect())
    assert sorted(str(m["id"]) for m in msgs) == exp


def test_plan_state_summary_rolls_up_to_plan_summary(spark, small):
    raw = spark.read.parquet(f"{small}/raw_subscriptions.parquet")
    states = plan_state_summary(raw).groupBy("PLAN").agg(F.sum("USER_AMOUNT").alias("s"))
    plans = raw.groupBy(F.col("plan").alias("PLAN")).agg(F.count("plan").alias("n"))
    joined = plans.join(states, plans["PLAN"].eqNullSafe(states["PLAN"]))
    assert joined.where(F.col("n") != F.col("s")).count() == 0
    assert joined.count() == plans.count()


def test_tagged_append_adds_a_batch_once(spark, small, scratch):
    from sublake.sources.catalog import append_table_once

    raw = spark.read.parquet(f"{small}/raw_subscriptions.parquet").select(*RAW_FIELDS)
    create_namespace(spark, "tagged_append_ns", f"{scratch}/t")
    create_table(spark, "tagged_append_ns.raw", RAW_DDL)
    assert append_table_once(raw, "tagged_append_ns.raw", "epoch-1")
    assert not append_table_once(raw, "tagged_append_ns.raw", "epoch-1")
    assert append_table_once(raw.limit(5), "tagged_append_ns.raw", "epoch-2")
    assert spark.table("tagged_append_ns.raw").count() == raw.count() + 5


def test_backfill_over_json_folders_with_empty_and_missing_hours(spark, medium, scratch):
    raw = spark.read.parquet(f"{medium}/raw_subscriptions.parquet")
    hours = ["2018/11/23/10", "2018/11/23/12"]
    land_json_zone(raw, f"{scratch}/raw", hours)
    spark.createDataFrame([], "value string").write.text(f"{scratch}/raw/2018/11/23/11")
    zone = JsonRawZone(spark, f"{scratch}/raw")
    res = hour_backfill(spark, zone, f"{scratch}/lake", "json_backfill_ns", "2018/11/23/09", "2018/11/23/12",
                        location=f"{scratch}/ns")
    report = {r["folder"]: (r["rows"], r["present"]) for r in res.report.collect()}
    n = {h: raw.where(F.col("landing_hour") == h).count() for h in hours}
    assert report == {
        "2018/11/23/09": (0, False),
        "2018/11/23/10": (n[hours[0]], True),
        "2018/11/23/11": (0, True),
        "2018/11/23/12": (n[hours[1]], True),
    }
    tables = snapshot_tables(spark, f"{scratch}/lake")
    assert [r["run_id"] for r in tables.gold.history().collect()] == [3, 2, 1]
    assert {r["PLAN"]: r["USER_AMOUNT"] for r in tables.gold.read().collect()} == expected_gold(raw, hours[1])
    assert spark.table("json_backfill_ns.raw_subscriptions").count() == sum(n.values())
