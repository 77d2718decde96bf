"""Physical plans: no Python step in the rules, one shuffle per summary,
filters and columns pushed into the scan, range chunks for ordered scans."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from sublake import jobs
from sublake.functions.catalog import plan_price, sla_tier
from sublake.functions.messages import parse_messages
from sublake.functions.times import hour_folder
from sublake.operators import current, summaries


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rules_and_sql_function_stay_in_the_jvm(spark, small):
    for df in (jobs.sla_sql_function(spark, small), jobs.enrich_subscriptions(spark, small), jobs.plan_summary(spark, small)):
        p = plan_of(df)
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_summary_has_one_hash_shuffle(spark, small):
    raw = spark.read.parquet(f"{small}/raw_subscriptions.parquet")
    g = raw.groupBy("plan", "state_UF").agg(F.count("plan").alias("n")).select(
        "plan", plan_price("plan"), sla_tier("plan"), "state_UF", "n"
    )
    p = plan_of(g)
    assert p.count("Exchange hashpartitioning") == 1
    assert "partial_count" in p
    p2 = plan_of(summaries.plan_state_summary(raw))
    assert p2.count("Exchange hashpartitioning") == 1 and p2.count("Exchange rangepartitioning") == 1


def test_hour_scan_pushes_filter_and_prunes_columns(spark, medium):
    p = plan_of(jobs.scan_hour(spark, medium))
    folder = hour_folder(jobs.AS_OF)
    assert f"PushedFilters: [IsNotNull(landing_hour), EqualTo(landing_hour,{folder})]" in p
    assert "landed_at" not in p.split("ReadSchema:")[1].split("\n")[0]


def test_summary_reads_only_needed_columns(spark, small):
    p = plan_of(jobs.plan_state_summary(spark, small))
    schema = p.split("ReadSchema:")[1].split("\n")[0]
    assert "plan" in schema and "state_UF" in schema and "address" not in schema


def test_ordered_scans_use_range_chunks(spark, small):
    raw = spark.read.parquet(f"{small}/raw_subscriptions.parquet")
    p = plan_of(current.status_history_intervals(raw))
    # The range split runs once, into a checkpoint; row windows then run per
    # (chunk, key), and only the small per-chunk summary is keyed by subscription.
    assert "Scan ExistingRDD" in p and "_pid" in p
    assert re.search(r"hashpartitioning\(_pid#\d+, _key#\d+", p)


def test_current_state_aggregates_map_side(spark, small):
    p = plan_of(jobs.latest_subscription_state(spark, small))
    assert "partial_max_by" in p and p.count("Exchange hashpartitioning") == 1


def test_messages_are_parsed_once_for_all_fields(spark, small):
    p = plan_of(parse_messages(spark.read.parquet(f"{small}/topic_messages.parquet")))
    # One reader for the fields and one for the id.
    assert p.count("from_json(") == 2
