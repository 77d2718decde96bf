"""Snapshot tables guard their layout, gold is readable by name, and backfills follow earlier runs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sublake import jobs
from sublake.functions.times import utc
from sublake.plans.backfill import hour_backfill
from sublake.plans.snapshot import snapshot_tables
from sublake.schemas import RAW_FIELDS
from sublake.sources.raw import TableRawZone
from sublake.sources.snapshot import Run, SchemaChangeError, SnapshotTable


def raw_table(spark, root):
    return spark.read.parquet(f"{root}/raw_subscriptions.parquet")


def test_ordinary_overwrites_keep_the_layout(spark, small):
    raw = raw_table(spark, small)
    total, keyed = raw.count(), raw.where("uid is not null").count()
    assert keyed < total
    rows = {r.attempt: r for r in jobs.snapshot_schema_guard(spark, small).collect()}
    assert [rows[i].accepted for i in range(1, 6)] == [True, False, False, True, True]
    assert [rows[i].table_rows for i in range(1, 6)] == [total, total, total, keyed, keyed]
    assert "id bigint" in rows[4].table_schema and len(rows[4].table_schema) == 14
    assert {"id string", "channel string"} < set(rows[5].table_schema)


def test_refused_overwrite_leaves_no_log_row_and_missing_columns_become_null(spark, scratch):
    table = SnapshotTable(spark, f"{scratch}/t")
    at = utc(2018, 12, 1)
    table.overwrite(spark.createDataFrame([(1, "x")], "a int, b string"), Run(1, at))
    with pytest.raises(SchemaChangeError):
        table.overwrite(spark.createDataFrame([(1, 2)], "a int, b int"), Run(2, at))
    table.overwrite(spark.createDataFrame([(5,)], "a int"), Run(3, at))
    assert [tuple(r) for r in table.read().collect()] == [(5, None)]
    assert [r.run_id for r in table.history().collect()] == [3, 1]


def test_gold_by_name_shows_each_batch_only(spark, small):
    shown = jobs.gold_table_publish(spark, small)
    raw = raw_table(spark, small).select(F.substring("landing_hour", 1, 7).alias("batch"), "plan")
    expected = raw.groupBy("batch", "plan").agg(F.count("plan").alias("n")).collect()
    assert sorted(map(str, expected)) == sorted(
        map(str, shown.select("batch", F.col("PLAN").alias("plan"), F.col("USER_AMOUNT").alias("n")).collect())
    )
    assert len(expected) > 14


def test_second_backfill_numbers_its_runs_after_the_first(spark, medium, scratch):
    raw = raw_table(spark, medium)
    zone = TableRawZone(raw)
    ranges = [("2018/11/23/10", "2018/11/23/11"), ("2018/11/23/12", "2018/11/23/13")]
    for start, end in ranges:
        hour_backfill(spark, zone, f"{scratch}/lake", "two_backfills_ns", start, end, location=f"{scratch}/ns")
    tables = snapshot_tables(spark, f"{scratch}/lake")
    assert [r.run_id for r in tables.gold.history().collect()] == [4, 3, 2, 1]
    assert tables.bronze.read().count() == raw.where("landing_hour = '2018/11/23/13'").count() > 0
    assert spark.table("two_backfills_ns.raw_subscriptions").count() == raw.where(
        F.col("landing_hour").between(ranges[0][0], ranges[1][1])
    ).count()


def test_clean_records_give_an_empty_quarantine(spark, small, scratch):
    raw = raw_table(spark, small)
    dirty = jobs.raw_quarantine(spark, small).select("landing_hour", "source_file", *RAW_FIELDS)
    clean = raw.join(dirty.select("landing_hour", "source_file").distinct(), ["landing_hour", "source_file"], "left_anti")
    assert clean.count() > 0
    clean.select(raw.columns).write.parquet(f"{scratch}/raw_subscriptions.parquet")
    assert jobs.raw_quarantine(spark, scratch).count() == 0


def test_times_are_written_as_sent(spark, scratch):
    # Records made up for this test.
    times = [
        ("a", "1985-12-31", "2018-03-01T10:20:30.5", "1535762998"), ("b", "0999-01-01", "2018-03-01 10:20:30", "1535762998123"),
        ("c", "1985-02-30", "2018-03-01 10:20:30.000", "x"), ("d", None, None, None),
    ]
    spark.createDataFrame(times, "uid string, birth_date string, createdAt string, updatedAt string").write.parquet(
        f"{scratch}/raw_subscriptions.parquet"
    )
    assert sorted(tuple(r) for r in jobs.format_event_times(spark, scratch).collect()) == [
        ("a", "1985-12-31", "2018-03-01 10:20:30.500000", 1535762998000),
        ("b", "0999-01-01", "2018-03-01 10:20:30", 1535762998123),
        ("c", None, "2018-03-01 10:20:30", None), ("d", None, None, None),
    ]
