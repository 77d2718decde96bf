"""Catalog, time, text and message rules on small inputs built here."""

from __future__ import annotations

import json
from datetime import date, datetime, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from sublake.functions.catalog import PLAN_CATALOG, plan_price, register_sla_function, sla_tier
from sublake.functions.messages import encode_record, is_single_object, parse_fields
from sublake.functions.text import address_state, flatten_address, subscription_key
from sublake.functions.times import (
    birth_date_value,
    created_at_value,
    hour_folder,
    hours_between,
    sao_paulo_hour,
    updated_at_value,
    utc,
)
from sublake.operators.summaries import plan_state_summary, plan_summary
from sublake.schemas import RAW_FIELDS
from sublake.sources.raw import read_raw_json

# Made-up raw lines: a full record, an exact duplicate, a wrongly cased plan,
# NULLs, a mistyped id with an unknown key, a wrongly cased key, a broken line.
DIRTY_LINES = [
    '{"id":1924,"uid":"8e8c5d38-087d-4079-84f8-cf522b220280","plan":"Student","status":"Pending",'
    '"payment_method":"Google Pay","subscription_term":"Biennal","payment_term":"Full subscription",'
    '"user_name":"João Souza","birth_date":"1990-05-17","gender":"M","state_UF":"SP",'
    '"address":"Rua Um, 10 Centro","createdAt":"2023-06-01 10:00:00","updatedAt":1705320000000}',
    '{"id":2,"plan":"Gold","state_UF":"RJ"}',
    '{"id":2,"plan":"Gold","state_UF":"RJ"}',
    '{"id":3,"plan":"gold","state_UF":"RJ"}',
    '{"id":4,"plan":"Free Trial","state_UF":null}',
    '{"id":5,"plan":null,"state_UF":"SP"}',
    '{"id":"x","plan":"Silver","state_UF":"MG","extra":1}',
    '{"id":7,"PLAN":"Gold","state_UF":"SP"}',
    "{broken",
]


def _dirty(spark, tmp_path):
    p = tmp_path / "hour.json"
    p.write_text("\n".join(DIRTY_LINES) + "\n\n", encoding="utf-8")
    return read_raw_json(spark, str(p))


def test_every_catalog_plan_and_unknowns(spark):
    values = [p for p, _, _ in PLAN_CATALOG] + ["gold", "Basic ", "Free trial", "Legacy", "Gold ", None]
    df = spark.createDataFrame([(v,) for v in values], "plan string")
    got = {r["plan"]: (r["price"], r["sla"]) for r in
           df.select("plan", plan_price("plan").alias("price"), sla_tier("plan").alias("sla")).collect()}
    for name, price, tier in PLAN_CATALOG:
        assert got[name] == (Decimal(price), tier)
    for odd in ["gold", "Basic ", "Free trial", "Legacy", "Gold ", None]:
        assert got[odd] == (Decimal("0.00"), "Low")


def test_sql_function_matches_column_rule(spark):
    register_sla_function(spark)
    register_sla_function(spark)
    values = [p for p, _, _ in PLAN_CATALOG] + ["gold", None]
    spark.createDataFrame([(v,) for v in values], "plan string").createOrReplaceTempView("plans_under_test")
    rows = spark.sql("SELECT plan, fn_subscription_sla(plan) AS s FROM plans_under_test").collect()
    expected = {p: t for p, _, t in PLAN_CATALOG}
    for r in rows:
        assert r["s"] == expected.get(r["plan"], "Low")


def test_dirty_hour_read_and_summaries(spark, tmp_path):
    raw = _dirty(spark, tmp_path)
    assert raw.count() == 9
    assert raw.where(F.col("id") == 2).count() == 2
    broken = raw.where(F.coalesce(*[F.col(f).cast("string") for f in RAW_FIELDS]).isNull()).count()
    assert broken == 1
    mistyped = raw.where(F.col("plan") == "Silver").collect()[0]
    assert mistyped["id"] is None and mistyped["state_UF"] == "MG"
    t = utc(2024, 1, 1)
    got = {r["PLAN"]: (r["PRICE"], r["SLA"], r["USER_AMOUNT"]) for r in plan_summary(raw, t, t, t).collect()}
    assert got == {
        None: (Decimal("0.00"), "Low", 0),
        "Free Trial": (Decimal("0.00"), "Low", 1),
        "Gold": (Decimal("25.00"), "High", 2),
        "Silver": (Decimal("11.00"), "Normal", 1),
        "Student": (Decimal("2.00"), "Low", 1),
        "gold": (Decimal("0.00"), "Low", 1),
    }
    assert plan_state_summary(raw).count() == 7


def test_plan_summary_is_ordered_null_first(spark, tmp_path):
    t = utc(2024, 1, 1)
    plans = [r["PLAN"] for r in plan_summary(_dirty(spark, tmp_path), t, t, t).collect()]
    assert plans[0] is None
    assert plans[1:] == sorted(plans[1:])


def test_typed_event_times(spark):
    rows = [
        ("1985-01-31", "2018-01-02 10:00:00", "1535762998188"),
        ("2031-02-30", "2018-01-02T10:00:00.123456", "1535762998"),
        ("31/12/1985", "2018-01-02 10:00:00.1234567", "15357629981"),
        ("19850101", "2018-02-30 10:00:00", " 1535762998188"),
        ("1900-01-01", "2018-01-02 24:00:00", "abc"),
        (None, None, None),
    ]
    df = spark.createDataFrame(rows, "b string, c string, u string")
    got = df.select(
        birth_date_value("b").alias("b"), created_at_value("c").alias("c"), updated_at_value("u").alias("u")
    ).collect()
    assert got[0]["b"] == date(1985, 1, 31)
    assert got[0]["c"] == datetime(2018, 1, 2, 10, 0, 0)
    assert got[0]["u"].replace(tzinfo=timezone.utc) == datetime(2018, 9, 1, 0, 49, 58, 188000, tzinfo=timezone.utc)
    assert got[1]["b"] is None
    assert got[1]["c"] == datetime(2018, 1, 2, 10, 0, 0, 123456)
    assert got[1]["u"].replace(tzinfo=timezone.utc) == datetime(2018, 9, 1, 0, 49, 58, tzinfo=timezone.utc)
    for i in (2, 3):
        assert got[i]["b"] is None and got[i]["c"] is None and got[i]["u"] is None
    assert got[4]["b"] == date(1900, 1, 1)
    assert got[4]["c"] is None and got[4]["u"] is None
    assert got[5] == (None, None, None)


def test_hour_folders_follow_sao_paulo_rules(spark):
    assert hour_folder(utc(2018, 12, 1, 12, 30)) == "2018/12/01/10"
    assert hour_folder(utc(2018, 9, 1, 0, 10)) == "2018/08/31/21"
    assert hour_folder(utc(2024, 1, 15, 12, 30)) == "2024/01/15/09"
    assert hour_folder(utc(2024, 1, 1, 0, 0, 7)) == "2023/12/31/21"
    assert hour_folder(utc(2024, 1, 15, 3), hours_back=1) == "2024/01/14/23"
    assert hour_folder(utc(2018, 1, 15, 12, 30)) == "2018/01/15/10"
    instants = [utc(2018, 12, 1, 12, 30), utc(2018, 9, 1, 0, 10), utc(2019, 2, 17, 1, 30), utc(2019, 2, 17, 2, 30)]
    df = spark.createDataFrame([(i,) for i in instants], "t timestamp")
    got = [r[0] for r in df.select(sao_paulo_hour("t")).collect()]
    assert got == [hour_folder(i) for i in instants]
    assert got[2] == got[3] == "2019/02/16/23"


def test_hours_between_skips_spring_and_folds_autumn():
    spring = hours_between("2018/11/03/22", "2018/11/04/02")
    assert spring == ["2018/11/03/22", "2018/11/03/23", "2018/11/04/01", "2018/11/04/02"]
    autumn = hours_between("2019/02/16/22", "2019/02/17/00")
    assert autumn == ["2019/02/16/22", "2019/02/16/23", "2019/02/17/00"]


def test_flatten_address_laws(spark):
    values = ["Rua A\r\nB", "A\rB\nC", "  keep  spaces ", None, "\n\n", "São Paulo / SP"]
    df = spark.createDataFrame([(v,) for v in values], "a string")
    once = df.select(flatten_address("a").alias("a"))
    twice = once.select(flatten_address("a").alias("a"))
    a1 = [r[0] for r in once.collect()]
    assert a1 == [r[0] for r in twice.collect()]
    assert a1[0] == "Rua A  B" and a1[1] == "A B C" and a1[2] == "  keep  spaces " and a1[3] is None
    for v, f in zip(values, a1):
        assert v is None or len(v) == len(f)


def test_address_state_and_uid_key(spark):
    rows = [("Rua X / SP", "ab-CD"), ("Rua X /SP  ", None), ("Rua X / sp", "X"), ("Rua / SPX", "F"), ("Rua\r\n/ RJ", "E")]
    got = spark.createDataFrame(rows, "a string, u string").select(
        address_state("a").alias("s"), subscription_key("u").alias("k")
    ).collect()
    assert [r["s"] for r in got] == ["SP", "SP", None, None, "RJ"]
    assert [r["k"] for r in got] == ["ab-cd", None, "X", "f", "e"]


def test_message_parsing_edges(spark):
    values = [
        '{"id":1,"plan":"Gold"}',
        '{"id":1,"plan":"Gold"} trailing',
        '{"id":1}{"id":2}',
        "[1, 2]",
        '{"id":"5","plan":"Gold","updatedAt":1535762998188}',
        '{"id":5.0,"plan":"Gold"}',
        '{"id":1,"PLAN":"Gold","extra":{"n":[1,2]}}',
        '{"id":1,"plan":',
        ' {"plan":"Caf\\u00e9"} ',
    ]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = df.select(is_single_object("t").alias("ok"), parse_fields("t").alias("r")).collect()
    assert [r["ok"] for r in got] == [True, False, False, False, True, True, True, False, True]
    assert got[0]["r"]["id"] == 1 and got[0]["r"]["plan"] == "Gold"
    assert all(v is None for v in got[1]["r"])
    assert got[4]["r"]["id"] is None and got[4]["r"]["plan"] == "Gold" and got[4]["r"]["updatedAt"] == "1535762998188"
    assert got[5]["r"]["id"] is None
    assert got[6]["r"]["id"] == 1 and got[6]["r"]["plan"] is None
    assert got[8]["r"]["plan"] == "Café"


def test_encoded_messages_round_trip(spark):
    rows = [
        ("Rua A\r\nB", "1990-01-01", "2018-01-01 00:00:00", "M", 7, "Pix", "Monthly", "Gold", "SP", "Active",
         "Annual", "u-1", "1535762998188", "Zé"),
        (None, None, None, None, None, None, None, None, None, None, None, None, "12ab", None),
    ]
    schema = ", ".join(f"{f} {'bigint' if f == 'id' else 'string'}" for f in RAW_FIELDS)
    df = spark.createDataFrame(rows, schema)
    values = [json.loads(r[0]) for r in df.select(encode_record(df)).collect()]
    assert set(values[0]) == set(RAW_FIELDS)
    assert values[0]["address"] == "Rua A  B"
    assert values[0]["updatedAt"] == 1535762998188 and values[0]["id"] == 7
    assert values[0]["user_name"] == "Zé"
    assert values[1]["updatedAt"] == "12ab" and values[1]["id"] is None and values[1]["plan"] is None


def test_format_event_times(spark):
    from datetime import date

    from sublake.functions.times import format_event_times

    df = spark.createDataFrame(
        [(date(1990, 5, 17), datetime(2023, 6, 1, 10, 0, 0, tzinfo=timezone.utc),
          datetime(2024, 1, 15, 12, 0, 0, 499500, tzinfo=timezone.utc))],
        "birth_date date, createdAt timestamp, updatedAt timestamp",
    )
    r = format_event_times(df).collect()[0]
    assert r["birth_date"] == "1990-05-17"
    assert r["createdAt"] == "2023-06-01 10:00:00"
    assert r["updatedAt"] == "1705320000500"
    back = spark.createDataFrame([(r["updatedAt"],)], "u string").select(updated_at_value("u")).collect()[0][0]
    assert back.replace(tzinfo=timezone.utc) == datetime(2024, 1, 15, 12, 0, 0, 500000, tzinfo=timezone.utc)
