"""Each job with an SQL statement of its expected result gives the same rows in DuckDB."""

from __future__ import annotations

import os

import duckdb
import pytest

from sublake import jobs
from sublake.operators import current, quality, revenue, runlog, summaries, topic
from tests.compare import assert_same

TABLES = ("raw_subscriptions", "topic_messages", "run_log", "churn_labels")

CASES = {
    "plan_price": (jobs.plan_price, summaries.PLAN_PRICE_SQL, None),
    "sla_tier": (jobs.sla_tier, summaries.SLA_TIER_SQL, None),
    "sla_sql_function": (jobs.sla_sql_function, summaries.SLA_SQL_FUNCTION_SQL, None),
    "plan_summary": (jobs.plan_summary, summaries.PLAN_SUMMARY_SQL, ["PLAN", "PRICE", "SLA", "USER_AMOUNT"]),
    "plan_state_summary": (jobs.plan_state_summary, summaries.PLAN_STATE_SUMMARY_SQL, None),
    "stage_row_counts": (jobs.stage_row_counts, summaries.STAGE_ROW_COUNTS_SQL, None),
    "state_tier_mix": (jobs.state_tier_mix, summaries.STATE_TIER_MIX_SQL, None),
    "status_payment_breakdown": (jobs.status_payment_breakdown, summaries.STATUS_PAYMENT_BREAKDOWN_SQL, None),
    "distinct_subscribers_by_plan": (
        jobs.distinct_subscribers_by_plan, summaries.DISTINCT_SUBSCRIBERS_BY_PLAN_SQL, None),
    "top_states_per_plan": (jobs.top_states_per_plan, summaries.TOP_STATES_PER_PLAN_SQL, None),
    "flatten_address": (jobs.flatten_address, quality.FLATTEN_ADDRESS_SQL, None),
    "exact_duplicate_rows": (jobs.exact_duplicate_rows, quality.EXACT_DUPLICATE_ROWS_SQL, None),
    "id_collision_report": (jobs.id_collision_report, quality.ID_COLLISION_REPORT_SQL, None),
    "hot_subscription_report": (jobs.hot_subscription_report, quality.HOT_SUBSCRIPTION_REPORT_SQL, None),
    "address_state_mismatch": (jobs.address_state_mismatch, quality.ADDRESS_STATE_MISMATCH_SQL, None),
    "table_history": (jobs.table_history, runlog.TABLE_HISTORY_SQL, None),
    "snapshot_read_latest": (jobs.snapshot_read_latest, runlog.SNAPSHOT_READ_LATEST_SQL, None),
    "retry_duplicate_messages": (jobs.retry_duplicate_messages, topic.RETRY_DUPLICATE_MESSAGES_SQL, None),
    "offset_gap_report": (jobs.offset_gap_report, topic.OFFSET_GAP_REPORT_SQL, None),
    "hourly_plan_counts": (jobs.hourly_plan_counts, summaries.HOURLY_PLAN_COUNTS_SQL, None),
    "daily_active_subscriptions": (jobs.daily_active_subscriptions, summaries.DAILY_ACTIVE_SUBSCRIPTIONS_SQL, None),
    "unknown_plan_report": (jobs.unknown_plan_report, quality.UNKNOWN_PLAN_REPORT_SQL, None),
    "field_quality_profile": (jobs.field_quality_profile, quality.FIELD_QUALITY_PROFILE_SQL, None),
    "late_arrivals": (jobs.late_arrivals, quality.LATE_ARRIVALS_SQL, None),
    "run_health_report": (jobs.run_health_report, runlog.RUN_HEALTH_REPORT_SQL, None),
    "gold_retention": (jobs.gold_retention, runlog.GOLD_RETENTION_SQL, None),
    "enrich_subscriptions": (jobs.enrich_subscriptions, jobs.ENRICH_SUBSCRIPTIONS_SQL, None),
    "plan_summary_stamped": (jobs.plan_summary, jobs.PLAN_SUMMARY_SQL, None),
    "scan_hour": (jobs.scan_hour, jobs.SCAN_HOUR_SQL, None),
    "catalog_append": (jobs.catalog_append, jobs.CATALOG_APPEND_SQL, None),
    "append_ingest": (jobs.append_ingest, jobs.APPEND_INGEST_SQL, None),
    "cumulative_state_totals": (jobs.cumulative_state_totals, jobs.CUMULATIVE_STATE_TOTALS_SQL, None),
    "snapshot_refresh": (jobs.snapshot_refresh, jobs.SNAPSHOT_REFRESH_SQL, None),
    "typed_event_times": (jobs.typed_event_times, jobs.TYPED_EVENT_TIMES_SQL, None),
    "plan_mix_drift": (jobs.plan_mix_drift, summaries.PLAN_MIX_DRIFT_SQL, None),
    "signup_cohorts": (jobs.signup_cohorts, current.SIGNUP_COHORTS_SQL, None),
    "message_lag_profile": (jobs.message_lag_profile, topic.MESSAGE_LAG_PROFILE_SQL, None),
    "json_line_diagnostics": (jobs.json_line_diagnostics, topic.JSON_LINE_DIAGNOSTICS_SQL, None),
    "producer_pacing_profile": (jobs.producer_pacing_profile, topic.PRODUCER_PACING_PROFILE_SQL, None),
    "partition_balance_report": (jobs.partition_balance_report, topic.PARTITION_BALANCE_REPORT_SQL, None),
    "monthly_revenue_bridge": (jobs.monthly_revenue_bridge, revenue.MONTHLY_REVENUE_BRIDGE_SQL, None),
}


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


# Jobs that read one landing hour; that hour has rows from sf0.01 up.
HOURLY = {"scan_hour", "append_ingest", "snapshot_refresh"}


def roots(data_dir: str, name: str = "") -> list[str]:
    out = [f"{data_dir}/sf0.01" if name in HOURLY else f"{data_dir}/sf0.001"]
    if os.path.isdir(f"{data_dir}/odd"):
        out.append(f"{data_dir}/odd")
    return out


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, data_dir, name):
    job, sql, cols = CASES[name]
    for root in roots(data_dir, name):
        got = job(spark, root)
        expected = duck(root).execute(sql).df()
        assert_same(got, expected, cols)
