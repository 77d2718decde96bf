"""File ingest, erasure, compaction and the message schema, broken off and repeated. All records are made up."""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from sublake import jobs
from sublake.functions.times import utc
from sublake.operators.message_schema import message_schema_catalog
from sublake.plans import compaction, erasure, file_ingest
from sublake.plans.snapshot import refresh_snapshots, snapshot_tables
from sublake.schemas import RAW_DDL, RAW_FIELDS
from sublake.session import use_utc
from sublake.sources import fs
from sublake.sources.snapshot import Run

LANDED = f"landing_hour string, source_file string, landed_at timestamp_ntz, {RAW_DDL}"
A, B, C = (f"{d * 8}-0000-1111-2222-33334444{e}" for d, e in (("a", "aaaa"), ("b", "bbbb"), ("c", "cccc")))


def record(hour, file, day, uid=None, name=None, minute=0):
    values = {"uid": uid, "user_name": name, "address": name and f"{name} street", "plan": "Gold" if uid else None}
    return (hour, file, datetime(2018, 12, day, 10, minute), *(values.get(f) for f in RAW_FIELDS))


@pytest.fixture()
def raw(spark):
    use_utc(spark)
    rows = [record("2018/12/01/07", "a", 1, A, "Ana", m % 3) for m in range(7)]
    rows += [record("2018/12/01/07", "b", 1), record("2018/12/01/07", "b", 1), record("2018/12/01/08", "a", 1, A.upper(), "Ana")]
    rows += [record("2018/12/01/07", "late", 2, B, "Bia"), record("2018/12/02/07", "a", 2, None, "Caio"), record("2018/12/04/07", "a", 4, C, "Davi")]
    return spark.createDataFrame(rows, LANDED).repartition(3)


def same_rows(one, other):
    return one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty()


def test_every_file_is_appended_once_whatever_breaks_off(spark, raw, scratch, monkeypatch):
    name = file_ingest.ensure_file_table(spark, "file_runs", f"{scratch}/tables")
    days = lambda: [(r.run_date.day, r.files, r.hours, r.rows) for r in file_ingest.runs(spark, name).orderBy("run_date").collect()]
    assert days() == []

    def broken(*_):
        raise OSError("stopped")

    with monkeypatch.context() as m:
        m.setattr(file_ingest, "add_runs", broken)
        with pytest.raises(OSError):
            file_ingest.ingest_new_files(raw, name, date(2018, 12, 1))
    assert days() == []
    add = file_ingest.add_runs
    with monkeypatch.context() as m:
        m.setattr(file_ingest, "add_runs", lambda s, n, w, dates: (add(s, n, w, dates[:1]), broken()))
        with pytest.raises(OSError):
            file_ingest.ingest_new_files(raw, name, date(2018, 12, 2))
    assert days() == [(1, 3, 2, 10)]
    for _ in range(2):
        file_ingest.ingest_new_files(raw, name, date(2018, 12, 4))
    assert days() == [(1, 3, 2, 10), (2, 2, 2, 2), (4, 1, 1, 1)]
    assert same_rows(spark.table(name).select(*RAW_FIELDS), raw.select(*RAW_FIELDS))
    # A file that turns up after the run of its day goes to the next one.
    more = raw.union(spark.createDataFrame([record("2018/12/01/09", "found", 1)], LANDED))
    assert file_ingest.ingest_new_files(more, name, date(2018, 12, 4)) == []
    assert file_ingest.ingest_new_files(more, name, date(2018, 12, 5)) == [date(2018, 12, 5)]


def test_a_run_joins_only_rows_landed_in_the_days_of_its_files(spark, raw, scratch):
    name = file_ingest.ensure_file_table(spark, "file_days", f"{scratch}/tables")
    file_ingest.ingest_new_files(raw, name, date(2018, 12, 2))
    seen = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(uid):
        seen.add(1)
        return uid

    files = file_ingest.pending_files(raw, name, date(2018, 12, 4))
    assert len(file_ingest.pending_rows(raw.withColumn("uid", counted("uid")), files).collect()) == 1
    assert seen.value == 1


def lake(spark, raw, scratch):
    """A raw zone, and bronze and silver with two runs each."""
    raw.write.mode("overwrite").parquet(f"{scratch}/raw")
    tables = snapshot_tables(spark, f"{scratch}/lake")
    for run in (1, 2):
        refresh_snapshots(raw.select(*RAW_FIELDS), tables, Run(run, utc(2018, 12, run)))
    return tables, {"uid": tables.bronze, "SUBSCRIPTION_UID": tables.silver}


def names_stored(spark, scratch):
    """All names in any Parquet file of the lake, whether a reader would see it or not."""
    stored = spark.read.option("recursiveFileLookup", "true").parquet
    folders = [f"{scratch}/raw", f"{scratch}/lake/bronze/subscriptions/data", f"{scratch}/lake/silver/subscriptions/data"]
    return {r[0] for f in folders for r in stored(f).select("user_name").distinct().collect()}


def test_erased_names_are_in_no_stored_file(spark, raw, scratch):
    tables, by_uid = lake(spark, raw, scratch)
    labels = spark.createDataFrame([(A, 0), (A.upper(), 1), (B, 0), (None, 1)], "uid string, churned int")
    assert "Ana" in names_stored(spark, scratch)
    for _ in range(2):
        clean = erasure.erase_everywhere(f"{scratch}/raw", by_uid, labels)
        personal = [F.when(~F.coalesce(F.lower("uid") == A, F.lit(False)), F.col(c)).alias(c) if c in erasure.PERSONAL else c for c in raw.columns]
        assert same_rows(clean, raw.select(*personal))
        assert names_stored(spark, scratch) == {None, "Bia", "Caio", "Davi"}
    assert [r.num_rows for r in tables.silver.history().collect()] == [raw.count()] * 2
    assert not fs.exists(spark, f"{scratch}/raw.rewritten")


def test_records_of_kept_subscriptions_are_not_shuffled(spark, raw, monkeypatch):
    erased = spark.createDataFrame([(A,)], "erased string")
    cleaned = erasure.without_personal_data(raw, erased)
    plan = cleaned._jdf.queryExecution().executedPlan().toString()
    assert "Union" in plan and "LeftAnti, BuildRight" in plan
    monkeypatch.setattr(erasure, "BROADCAST_KEYS", 0)
    assert same_rows(cleaned, erasure.without_personal_data(raw, erased))


def test_a_rewrite_that_broke_off_loses_nothing(spark, raw, scratch):
    raw.write.parquet(f"{scratch}/raw")
    keep = lambda rows: rows.withColumn("plan", F.lit("x"))

    def broken(rows):
        raise OSError("stopped")

    with pytest.raises(OSError):
        erasure.rewrite(spark, f"{scratch}/raw", broken)
    with pytest.raises(erasure.IncompleteRewriteError):
        erasure.rewrite(spark, f"{scratch}/raw", lambda rows: rows.limit(3))
    assert same_rows(spark.read.parquet(f"{scratch}/raw"), raw)
    # Stopped while writing over the folder: only the copy is whole.
    raw.write.mode("overwrite").parquet(f"{scratch}/raw.rewritten")
    raw.limit(0).write.mode("overwrite").parquet(f"{scratch}/raw")
    erasure.rewrite(spark, f"{scratch}/raw", keep)
    assert same_rows(spark.read.parquet(f"{scratch}/raw"), keep(raw))


def test_compacted_hours_hold_the_same_rows_in_few_files(spark, raw, scratch):
    zone = f"{scratch}/zone"
    want = {"2018/12/01/07": (3, 4, 10), "2018/12/01/08": (1, 1, 1), "2018/12/02/07": (1, 1, 1), "2018/12/04/07": (1, 1, 1)}
    rows = raw
    for run in ("first", "again"):
        got = {r.landing_hour: (r.files_before, r.files_after, r.rows) for r in compaction.compact(rows, zone, run, max_rows=3).collect()}
        assert got == want
        rows = compaction.read_zone(spark, zone, raw.schema)
        assert same_rows(rows, raw)
    assert spark.read.parquet(f"{zone}/2018/12/01/07").count() == 10
    # Stopped between taking the old folder away and putting the new one in its place.
    assert fs.move_if_absent(spark, f"{zone}/2018/12/01/07", f"{zone}/_replaced/third/2018-12-01-07")
    hour = raw.where("landing_hour = '2018/12/02/07'")
    assert compaction.compact(hour, zone, "fourth", max_rows=3).count() == 4
    assert same_rows(compaction.read_zone(spark, zone, raw.schema), raw)


class Members(list):
    """The members of a JSON object, repeated keys included."""


def walked(text):
    """(path, type) of every member of an object, by recursion; None for other texts."""
    try:
        value = json.loads(text, object_pairs_hook=Members, parse_int=lambda _: 1, parse_float=lambda _: 1.5)
    except ValueError:
        return None
    names = {str: "string", int: "integer", float: "decimal", bool: "boolean", Members: "object", list: "array", type(None): "null"}

    def below(members, path):
        for key, value in members:
            own = f"{path}/{key.replace('~', '~0').replace('/', '~1')}"
            yield own, names[type(value)]
            if type(value) is Members:
                yield from below(value, own)

    return set(below(value, "")) if type(value) is Members else None


def test_message_schema_equals_a_recursive_walk(spark, data_dir):
    use_utc(spark)
    odd = [
        '{"a":1,"a":"x","a":2.0,"m":{"k":{"z":[{"q":1}],"~/":1e3},"k":{"z":null}},"m":{"k":true},"":{"":-0}}',
        '{"big":123456789012345678901234567890123456789012345,"e":"\\u00e9","\\u0065":1,"plan":{}}', '{"a":1} x', "[1]", "", "{}", '{"plan":"{"}',
    ]
    made = spark.createDataFrame([(datetime(2020, 1, i + 1), bytearray(t.encode())) for i, t in enumerate(odd)], "timestamp timestamp_ntz, value binary")
    for topic in (made, spark.read.parquet(f"{data_dir}/sf0.01/topic_messages.parquet")):
        want: dict = {}
        for r in topic.select("timestamp", "value").collect():
            for key in walked(bytes(r.value).decode()) or ():
                n, first, last = want.get(key, (0, r.timestamp, r.timestamp))
                want[key] = n + 1, min(first, r.timestamp), max(last, r.timestamp)
        got = {(r.path, r.json_type): (r.messages, r.first_seen, r.last_seen) for r in message_schema_catalog(topic).collect()}
        assert got == want
    known = {r.path for r in message_schema_catalog(made).where("known").collect()}
    assert known == {"/plan"}
    assert message_schema_catalog(made.limit(0)).count() == 0


def test_jobs_over_stored_tables(spark, small):
    raw = spark.read.parquet(f"{small}/raw_subscriptions.parquet")
    runs = jobs.new_file_ingest(spark, small).agg(F.sum("files"), F.sum("rows")).first()
    assert tuple(runs) == (raw.select("landing_hour", "source_file").distinct().count(), raw.count())
