"""Runnable jobs: each reads the lake's tables under a root folder and
returns its result as a DataFrame.

``root`` holds ``raw_subscriptions.parquet`` (the landed raw zone, one
row per landed line), ``topic_messages.parquet`` (the topic as a stream
reader receives it), ``run_log.parquet`` (the snapshot tables' write
log) and ``churn_labels.parquet``. Jobs that write tables put them in a
fresh folder under the session's shared checkpoint folder, so each call
starts from empty tables. Parameters that a scheduler would pass (the
instant to process, stage times, ranges) default to fixed values so a
call is repeatable.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sublake.functions.catalog import register_sla_function, sql_price_case, sql_tier_case
from sublake.functions.times import birth_date_value, created_at_value, hour_folder, updated_at_value, utc
from sublake.functions.times import format_event_times as as_sent
from sublake.operators import approx, current, enrich, identity, models, quality, revenue, runlog, summaries, timeseries
from sublake.operators import active_ranges, changes, message_schema
from sublake.operators import topic as topic_ops
from sublake.plans.append import append_hour_batches, cumulative_totals, ensure_append_tables, run_append_pipeline
from sublake.plans import file_ingest, lookup
from sublake.plans.backfill import hour_backfill as run_hour_backfill
from sublake.plans.compaction import compact
from sublake.plans.snapshot import publish_gold, refresh_snapshots, run_snapshot_pipeline, snapshot_tables
from sublake.plans.upsert import merge_hours, subscription_state_table
from sublake.schemas import GOLD_SCHEMA, RAW_DDL, RAW_FIELDS
from sublake.session import fresh_dir, use_utc
from sublake.sources.catalog import append_table, create_namespace, create_table
from sublake.sources.landing import land_messages
from sublake.sources.raw import TableRawZone
from sublake.sources.sink import publish, read_published
from sublake.sources.snapshot import Run, SchemaChangeError, SnapshotTable
from sublake.streaming import jobs as streams

# Default parameters of the scheduled jobs.
AS_OF = utc(2018, 12, 1, 12, 30)
STAGE_TB = utc(2019, 3, 5, 6, 0, 0)
STAGE_TS = utc(2019, 3, 5, 6, 1, 0)
STAGE_TG = utc(2019, 3, 5, 6, 2, 0)
RETENTION_AS_OF = utc(2018, 12, 26, 0, 0)
BACKFILL_FROM = "2018/11/03/20"
BACKFILL_TO = "2018/11/04/03"
CATALOG_SPLIT = datetime(2018, 12, 1, 0, 0)

_FIELDS = ", ".join(RAW_FIELDS)
_PRICE = sql_price_case("plan")
_TIER = sql_tier_case("plan")
_HOUR = hour_folder(AS_OF)


def _ts(t: datetime) -> str:
    return f"TIMESTAMP '{t.strftime('%Y-%m-%d %H:%M:%S')}'"


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return _table(spark, root, "raw_subscriptions")


def _topic(spark: SparkSession, root: str) -> DataFrame:
    return _table(spark, root, "topic_messages")


def _log(spark: SparkSession, root: str) -> DataFrame:
    return _table(spark, root, "run_log")


def _namespace() -> str:
    return f"sublake_{uuid.uuid4().hex[:10]}"


# Catalog rules


def plan_price(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct plan value with its catalog price."""
    return summaries.plan_prices(_raw(spark, root))


def sla_tier(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct plan value with its service tier."""
    return summaries.plan_tiers(_raw(spark, root))


def sla_sql_function(spark: SparkSession, root: str) -> DataFrame:
    """The tier rule as a session SQL function, applied by SQL to every plan."""
    raw = _raw(spark, root)
    register_sla_function(spark)
    return enrich.query_views(spark, summaries.SLA_SQL_FUNCTION_QUERY, raw_subscriptions=raw)


# Stage projections


def enrich_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows for every raw record, stamped with bronze and silver times."""
    raw = _raw(spark, root).select(*RAW_FIELDS)
    bronze = enrich.stamp_stage(raw, "bronze", STAGE_TB)
    return enrich.stamp_stage(enrich.enrich_subscriptions(bronze), "silver", STAGE_TS)


ENRICH_SUBSCRIPTIONS_SQL = f"""
SELECT id AS SUBSCRIPTION_ID, uid AS SUBSCRIPTION_UID, plan AS SUBSCRIPTION_PLAN, {_TIER} AS SUBSCRIPTION_SLA,
       {_PRICE} AS SUBSCRIPTION_PRICE, status AS SUBSCRIPTION_STATUS, payment_term AS SUBSCRIPTION_PAYMENT_TERM,
       payment_method AS SUBSCRIPTION_PAYMENT_METHOD, subscription_term AS SUBSCRIPTION_TERM, user_name AS USER_NAME,
       birth_date AS BIRTH_DATE, gender AS GENDER, address AS ADDRESS, state_UF AS STATE_UF, createdAt AS CREATEDAT,
       updatedAt AS UPDATEDAT, {_ts(STAGE_TB)} AS BRONZE_EVENT_TIME, {_ts(STAGE_TS)} AS SILVER_EVENT_TIME
FROM raw_subscriptions
"""


def flatten_address(spark: SparkSession, root: str) -> DataFrame:
    """uid and one-line address of every raw record."""
    return quality.flatten_addresses(_raw(spark, root))


def typed_event_times(spark: SparkSession, root: str) -> DataFrame:
    """Typed birth date, creation time and update instant of every raw record."""
    raw = _raw(spark, root)
    return raw.select(
        "uid",
        birth_date_value("birth_date").alias("birth_date"),
        created_at_value("createdAt").alias("created_at"),
        updated_at_value("updatedAt").alias("updated_at"),
    )


TYPED_EVENT_TIMES_SQL = r"""
SELECT uid,
       CASE WHEN regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(birth_date, '%Y-%m-%d') AS DATE) END AS birth_date,
       CASE WHEN regexp_full_match(createdAt, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?')
                 AND CAST(substr(createdAt, 12, 2) AS INTEGER) < 24
            THEN TRY_CAST(replace(createdAt, 'T', ' ') AS TIMESTAMP) END AS created_at,
       CASE WHEN regexp_full_match(updatedAt, '[0-9]{13}') THEN make_timestamp(CAST(updatedAt AS BIGINT) * 1000)
            WHEN regexp_full_match(updatedAt, '[0-9]{10}') THEN make_timestamp(CAST(updatedAt AS BIGINT) * 1000000)
       END AS updated_at
FROM raw_subscriptions
"""


def format_event_times(spark: SparkSession, root: str) -> DataFrame:
    """The three time fields of every raw record, written the way the producer sends them."""
    sent = as_sent(typed_event_times(spark, root), created="created_at", updated="updated_at")
    return sent.select(
        "uid", "birth_date", F.col("created_at").alias("createdAt"), F.col("updated_at").cast("long").alias("updatedAt")
    )


def stage_preview(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The first n raw rows by id, uid, updatedAt and source_file."""
    raw = _raw(spark, root).select("id", "uid", "updatedAt", "source_file", "plan")
    return enrich.preview(raw, n, order_by=("id", "uid", "updatedAt", "source_file"))


SQL_VIEW_QUERY = """
SELECT s.SUBSCRIPTION_SLA AS sla, s.SUBSCRIPTION_STATUS AS status, COUNT(*) AS records,
       COUNT(DISTINCT lower(s.SUBSCRIPTION_UID)) AS subscriptions,
       CAST(SUM(s.SUBSCRIPTION_PRICE) AS DECIMAL(18,2)) AS list_price_total
FROM silver s GROUP BY s.SUBSCRIPTION_SLA, s.SUBSCRIPTION_STATUS
"""


def sql_view_query(spark: SparkSession, root: str) -> DataFrame:
    """Analyst SQL over stage views: records, subscriptions and price per tier and status."""
    raw = _raw(spark, root).select(*RAW_FIELDS)
    silver = enrich.enrich_subscriptions(raw)
    return enrich.query_views(spark, SQL_VIEW_QUERY, bronze=raw, silver=silver)


# Summaries


def plan_summary(spark: SparkSession, root: str) -> DataFrame:
    """Records per plan with price, tier and the three stage times."""
    return summaries.plan_summary(_raw(spark, root), STAGE_TB, STAGE_TS, STAGE_TG)


PLAN_SUMMARY_SQL = f"""
SELECT plan AS PLAN, {_PRICE} AS PRICE, {_TIER} AS SLA, COUNT(plan) AS USER_AMOUNT,
       {_ts(STAGE_TB)} AS BRONZE_EVENT_TIME, {_ts(STAGE_TS)} AS SILVER_EVENT_TIME, {_ts(STAGE_TG)} AS GOLD_EVENT_TIME
FROM raw_subscriptions GROUP BY plan
"""


def plan_state_summary(spark: SparkSession, root: str) -> DataFrame:
    """Records per plan and state with price and tier."""
    return summaries.plan_state_summary(_raw(spark, root))


def stage_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per landing hour, the rows of each snapshot stage."""
    return summaries.stage_row_counts(_raw(spark, root))


def state_tier_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per state code, records and share of each service tier."""
    return summaries.state_tier_mix(_raw(spark, root))


def status_payment_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Records and distinct subscriptions per status, payment method and payment term."""
    return summaries.status_payment_breakdown(_raw(spark, root))


def distinct_subscribers_by_plan(spark: SparkSession, root: str) -> DataFrame:
    """Distinct subscriptions and records that ever had each plan value."""
    return summaries.distinct_subscribers_by_plan(_raw(spark, root))


def top_states_per_plan(spark: SparkSession, root: str) -> DataFrame:
    """For each catalog plan, the three states with the most records, ties kept."""
    return summaries.top_states_per_plan(_raw(spark, root))


def hourly_plan_counts(spark: SparkSession, root: str) -> DataFrame:
    """Records per São Paulo event hour and plan: the series behind hourly dashboards."""
    return summaries.hourly_plan_counts(_raw(spark, root))


def plan_mix_drift(spark: SparkSession, root: str) -> DataFrame:
    """Weekly plan shares and their change from the previous week."""
    return summaries.plan_mix_drift(_raw(spark, root))


def daily_active_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    """Distinct subscriptions active on each day, per tier and overall."""
    return summaries.daily_active_subscriptions(_raw(spark, root))


def summary_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """The lake's invariants over a full load, checked stage against stage."""
    raw = _raw(spark, root)
    silver = enrich.enrich_subscriptions(raw.select(*RAW_FIELDS))
    plans = summaries.plan_summary(raw, STAGE_TB, STAGE_TS, STAGE_TG)
    states = summaries.plan_state_summary(raw)
    return summaries.summary_reconciliation(raw, silver, plans, states)


# Quality reports


def unknown_plan_report(spark: SparkSession, root: str) -> DataFrame:
    """Plan values outside the catalog, with counts and the catalog plan each nearly matches."""
    return quality.unknown_plan_report(_raw(spark, root))


def field_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    """Nulls, blanks, distinct values and lengths of each raw field."""
    return quality.field_quality_profile(_raw(spark, root))


def exact_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows delivered more than once into the same file, with their copy counts."""
    return quality.exact_duplicate_rows(_raw(spark, root))


def id_collision_report(spark: SparkSession, root: str) -> DataFrame:
    """Numeric ids shared by several distinct subscriptions."""
    return quality.id_collision_report(_raw(spark, root))


def hot_subscription_report(spark: SparkSession, root: str) -> DataFrame:
    """The subscriptions with the most raw records (rank at most 10, ties kept)."""
    return quality.hot_subscription_report(_raw(spark, root))


def address_state_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Per state code, how often the address ends with the same state."""
    return quality.address_state_mismatch(_raw(spark, root))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per landing folder, records that landed after (or before) their event hour, and how late."""
    return quality.late_arrivals(_raw(spark, root))


def raw_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Split the raw zone into clean and quarantine tables; return the quarantine.

    Clean rows keep exactly the columns of the raw zone.
    """
    out, raw = fresh_dir(spark, "quarantine"), _raw(spark, root)
    reasons = quality.quarantine_reasons(raw)
    raw.where(F.size(reasons) == 0).write.parquet(f"{out}/clean")
    bad = raw.withColumn("reasons", reasons).where(F.size("reasons") > 0)
    bad.select("landing_hour", "source_file", *RAW_FIELDS, "reasons").write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


# Current state and histories


def latest_subscription_state(spark: SparkSession, root: str) -> DataFrame:
    """The current record of every subscription."""
    return current.latest_subscription_state(_raw(spark, root))


def age_band_by_plan(spark: SparkSession, root: str) -> DataFrame:
    """Current subscriptions per plan and subscriber age band."""
    return current.age_band_by_plan(_raw(spark, root))


def gender_plan_mix(spark: SparkSession, root: str) -> DataFrame:
    """Gender mix of current subscriptions within each plan."""
    return current.gender_plan_mix(_raw(spark, root))


def tenure_by_plan(spark: SparkSession, root: str) -> DataFrame:
    """Days from creation to the latest update of current subscriptions, per plan."""
    return current.tenure_by_plan(_raw(spark, root))


def revenue_by_plan_state(spark: SparkSession, root: str) -> DataFrame:
    """List price of currently active subscriptions per plan and state."""
    return current.revenue_by_plan_state(_raw(spark, root))


def monthly_revenue_bridge(spark: SparkSession, root: str) -> DataFrame:
    """What changed recurring list-price revenue from one month's end to the next."""
    return revenue.monthly_revenue_bridge(_raw(spark, root))


def signup_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Subscriptions of each creation-month cohort still active in each later month."""
    return current.signup_cohorts(_raw(spark, root))


def snapshot_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """Subscriptions added to, removed from or changed in the active ones, landing day by landing day."""
    return changes.snapshot_change_feed(_raw(spark, root))


def status_history_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Each subscription's status history as validity intervals."""
    return current.status_history_intervals(_raw(spark, root))


def status_transition_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Counts and probabilities of status changes between consecutive updates."""
    return current.status_transition_matrix(_raw(spark, root))


def status_steady_state(spark: SparkSession, root: str) -> DataFrame:
    """Long-run share of subscriptions in each status, from the transition chain."""
    return current.stationary_distribution(current.status_transition_matrix(_raw(spark, root)))


def approx_distinct_subscribers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct subscriptions per plan and per day (within 10%)."""
    return approx.approx_distinct_subscribers(_raw(spark, root))


def active_subscribers_any_range(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct active subscriptions in every range of weeks, from stored hourly sketches."""
    out = fresh_dir(spark, "active-sketches")
    active_ranges.hourly_sketches(_raw(spark, root)).write.parquet(f"{out}/hours")
    active_ranges.weekly_sketches(spark.read.parquet(f"{out}/hours")).write.parquet(f"{out}/weeks")
    return active_ranges.active_in_every_range(spark.read.parquet(f"{out}/weeks"))


def approx_heavy_hitter_uids(spark: SparkSession, root: str) -> DataFrame:
    """Subscriptions holding at least 1% of records, from bounded-memory summaries."""
    return approx.approx_heavy_hitter_uids(_raw(spark, root))


def approx_tenure_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, 90th and 99th percentile tenure per current plan (1% rank error)."""
    return approx.approx_tenure_quantiles(_raw(spark, root))


def subscriber_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Subscriptions of the same person (shared name and birth date), as clusters."""
    return identity.subscriber_identity_clusters(_raw(spark, root))


def churn_model(spark: SparkSession, root: str) -> DataFrame:
    """Churn probability of every current subscription; the model is saved."""
    labels = _table(spark, root, "churn_labels")
    result = models.churn_model(_raw(spark, root), labels, model_path=fresh_dir(spark, "churn-model"))
    return result.scores


def subscriber_segments(spark: SparkSession, root: str) -> DataFrame:
    """Behavioural segments of current subscriptions (k-means)."""
    return models.subscriber_segments(_raw(spark, root))


def volume_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """UTC hours whose volume departs sharply from the previous week's."""
    return timeseries.volume_anomalies(_raw(spark, root))


def volume_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next day's hourly record volume, from the weekly pattern of recent weeks."""
    return timeseries.volume_forecast(_raw(spark, root))


# Run-log audits


def table_history(spark: SparkSession, root: str) -> DataFrame:
    """Every logged run of every snapshot table, newest first."""
    return runlog.table_history(_log(spark, root))


def snapshot_read_latest(spark: SparkSession, root: str) -> DataFrame:
    """The run a reader of each snapshot table sees."""
    return runlog.snapshot_read_latest(_log(spark, root))


def run_health_report(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot table: failed runs, repeated log rows, backward clocks, row counts."""
    return runlog.run_health_report(_log(spark, root))


def schema_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Runs at which a snapshot table's schema changed, with the columns affected."""
    return runlog.schema_change_log(_log(spark, root))


def gold_retention(spark: SparkSession, root: str) -> DataFrame:
    """Gold runs expired at the retention instant (listed; the logged lake's
    data lives elsewhere, so nothing is deleted here)."""
    return runlog.expired_runs(_log(spark, root), RETENTION_AS_OF, 168)


# Topic reports


def parse_raw_json(spark: SparkSession, root: str) -> DataFrame:
    """Every non-empty topic message parsed with the fixed raw schema."""
    return topic_ops.parse_raw_json(_topic(spark, root))


def json_line_diagnostics(spark: SparkSession, root: str) -> DataFrame:
    """Topic messages that are empty, not JSON, or drift from the field names."""
    return topic_ops.json_line_diagnostics(_topic(spark, root))


def message_schema_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every key path and value type that messages hold, with counts and first and last times."""
    return message_schema.message_schema_catalog(_topic(spark, root))


def retry_duplicate_messages(spark: SparkSession, root: str) -> DataFrame:
    """Message values published more than once: producer retries."""
    return topic_ops.retry_duplicate_messages(_topic(spark, root))


def offset_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Holes in each topic partition's offsets."""
    return topic_ops.offset_gap_report(_topic(spark, root))


def message_lag_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per day, the delay between a record's update time and its topic timestamp."""
    return topic_ops.message_lag_profile(_topic(spark, root))


def producer_pacing_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition, message rates and gaps against the producer's send interval."""
    return topic_ops.producer_pacing_profile(_topic(spark, root))


def partition_balance_report(spark: SparkSession, root: str) -> DataFrame:
    """Per hour, each topic partition's share of messages and bytes."""
    return topic_ops.partition_balance_report(_topic(spark, root))


# Storage jobs


def scan_hour(spark: SparkSession, root: str) -> DataFrame:
    """The 14 raw fields of one São Paulo hour of the landed raw zone."""
    from sublake.sources.raw import scan_hour as scan

    return scan(TableRawZone(_raw(spark, root)), AS_OF)


SCAN_HOUR_SQL = f"SELECT {_FIELDS} FROM raw_subscriptions WHERE landing_hour = '{_HOUR}'"


def catalog_append(spark: SparkSession, root: str) -> DataFrame:
    """Two by-name appends (reversed column order) to a typed raw table."""
    raw = _raw(spark, root)
    ns = _namespace()
    create_namespace(spark, ns, fresh_dir(spark, "catalog"))
    name = f"{ns}.raw_subscriptions"
    create_table(spark, name, RAW_DDL)
    split = F.col("landed_at") < F.lit(CATALOG_SPLIT).cast("timestamp_ntz")
    reversed_fields = list(reversed(RAW_FIELDS))
    append_table(raw.where(split).select(*reversed_fields), name)
    append_table(raw.where(~split).select(*reversed_fields), name)
    return spark.table(name).select(*RAW_FIELDS)


CATALOG_APPEND_SQL = f"SELECT {_FIELDS} FROM raw_subscriptions"


def append_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Append one hour and its plan/state summary batch to catalog tables."""
    zone = TableRawZone(_raw(spark, root))
    result = run_append_pipeline(spark, zone, _namespace(), AS_OF, location=fresh_dir(spark, "append"))
    return result.summary.select("PLAN", "PRICE", "SLA", "STATE_UF", "USER_AMOUNT")


APPEND_INGEST_SQL = f"""
SELECT plan AS PLAN, {_PRICE} AS PRICE, {_TIER} AS SLA, state_UF AS STATE_UF, COUNT(plan) AS USER_AMOUNT
FROM raw_subscriptions WHERE landing_hour = '{_HOUR}' GROUP BY plan, state_UF
"""


def cumulative_state_totals(spark: SparkSession, root: str) -> DataFrame:
    """One summary batch per landing hour appended, then totalled as readers must."""
    raw = _raw(spark, root)
    ns = _namespace()
    _, summary_name = ensure_append_tables(spark, ns, fresh_dir(spark, "cumulative"))
    append_hour_batches(raw, summary_name)
    return cumulative_totals(spark, summary_name)


CUMULATIVE_STATE_TOTALS_SQL = f"""
SELECT plan AS PLAN, {_PRICE} AS PRICE, {_TIER} AS SLA, state_UF AS STATE_UF, COUNT(plan) AS USER_AMOUNT,
       COUNT(DISTINCT landing_hour) AS batches
FROM raw_subscriptions GROUP BY plan, state_UF
"""


def snapshot_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Bronze, silver and gold refreshed from one hour; returns the new gold."""
    zone = TableRawZone(_raw(spark, root))
    run = Run(run_id=1, as_of=AS_OF, bronze_at=STAGE_TB, silver_at=STAGE_TS, gold_at=STAGE_TG)
    result = run_snapshot_pipeline(spark, zone, fresh_dir(spark, "lake"), run)
    return result.gold.select(
        "PLAN", "PRICE", "SLA", "USER_AMOUNT", "BRONZE_EVENT_TIME", "SILVER_EVENT_TIME", "GOLD_EVENT_TIME", "DATE"
    )


SNAPSHOT_REFRESH_SQL = f"""
SELECT plan AS PLAN, {_PRICE} AS PRICE, {_TIER} AS SLA, COUNT(plan) AS USER_AMOUNT,
       {_ts(STAGE_TB)} AS BRONZE_EVENT_TIME, {_ts(STAGE_TS)} AS SILVER_EVENT_TIME, {_ts(STAGE_TG)} AS GOLD_EVENT_TIME,
       CAST({_ts(STAGE_TG)} AS DATE) AS DATE
FROM raw_subscriptions WHERE landing_hour = '{_HOUR}' GROUP BY plan
"""


def gold_table_publish(spark: SparkSession, root: str) -> DataFrame:
    """Gold as the catalog table PLANS, replaced by each month's run; what it showed after every run.

    The write history of silver and gold is stored beside the tables.
    """
    raw = _raw(spark, root)
    work, namespace = fresh_dir(spark, "gold-table"), _namespace()
    create_namespace(spark, namespace, f"{work}/catalog")
    tables = snapshot_tables(spark, f"{work}/lake")
    shown = spark.createDataFrame([], GOLD_SCHEMA).select(F.lit("").alias("batch"), "*")
    shown.write.parquet(f"{work}/shown")
    months = raw.select(F.substring("landing_hour", 1, 7).alias("month")).distinct().orderBy("month").collect()
    for number, (month,) in enumerate(months, 1):
        batch = raw.where(F.col("landing_hour").startswith(month)).select(*RAW_FIELDS)
        refresh_snapshots(batch, tables, Run(number, AS_OF, STAGE_TB, STAGE_TS, STAGE_TG))
        plans = publish_gold(tables, f"{namespace}.PLANS")
        plans.select(F.lit(month).alias("batch"), "*").write.mode("append").parquet(f"{work}/shown")
    tables.history().write.parquet(f"{work}/history")
    return spark.read.schema(shown.schema).parquet(f"{work}/shown")


def snapshot_schema_guard(spark: SparkSession, root: str) -> DataFrame:
    """Five overwrites of one table: which are accepted, and the table after each.

    Only a schema overwrite may add or retype columns.
    """
    raw = _raw(spark, root).select(*RAW_FIELDS)
    table = SnapshotTable(spark, f"{fresh_dir(spark, 'guarded')}/subscriptions")
    keyed = raw.where(F.col("uid").isNotNull())
    channel, text_id = {"channel": F.lit(None).cast("string")}, {"id": F.col("id").cast("string")}
    writes = [
        (raw, "OVERWRITE"), (keyed.withColumns(channel), "OVERWRITE"), (keyed.withColumns(text_id), "OVERWRITE"),
        (keyed, "OVERWRITE"), (keyed.withColumns(channel | text_id), "OVERWRITE_SCHEMA"),
    ]
    report = []
    for attempt, (rows, operation) in enumerate(writes, 1):
        try:
            accepted = table.overwrite(rows, Run(attempt, AS_OF), operation)
        except SchemaChangeError:
            accepted = False
        stored = table.read()
        columns = sorted(f"{f.name} {f.dataType.simpleString()}" for f in stored.schema)
        report.append((attempt, accepted, stored.count(), columns))
    return spark.createDataFrame(report, "attempt int, accepted boolean, table_rows bigint, table_schema array<string>")


def hour_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Append and refresh every hour of a range; one row per hour."""
    zone = TableRawZone(_raw(spark, root))
    work = fresh_dir(spark, "backfill")
    result = run_hour_backfill(
        spark, zone, f"{work}/lake", _namespace(), BACKFILL_FROM, BACKFILL_TO, location=f"{work}/catalog"
    )
    return result.report


def new_file_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Append every raw file exactly once in daily runs, caught up month by month; one row per run."""
    raw = _raw(spark, root)
    name = file_ingest.ensure_file_table(spark, _namespace(), fresh_dir(spark, "files"))
    months = raw.select(F.last_day(F.to_date("landed_at")).alias("end")).distinct().orderBy("end").collect()
    for (end,) in months:
        file_ingest.ingest_new_files(raw, name, end)
    return file_ingest.runs(spark, name)


def raw_zone_compaction(spark: SparkSession, root: str) -> DataFrame:
    """The raw zone in few large files per hour folder; one row per hour."""
    return compact(_raw(spark, root), fresh_dir(spark, "compacted"), "first")


def subscriber_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Every raw record of the subscriptions labelled last, from a table ordered by subscription."""
    stored = fresh_dir(spark, "by-subscription")
    lookup.store_by_subscription(_raw(spark, root), stored)
    return lookup.find_records(spark, stored, lookup.latest_labelled(_table(spark, root, "churn_labels")))


def subscription_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge landing hours into a current-state table, newest month first."""
    raw = _raw(spark, root)
    table = subscription_state_table(spark, fresh_dir(spark, "state"))
    months = sorted(
        (r[0] for r in raw.select(F.substring("landing_hour", 1, 7).alias("m")).distinct().collect()),
        reverse=True,
    )
    for m in months:
        merge_hours(table, raw.where(F.substring("landing_hour", 1, 7) == m))
    return table.state()


def hour_landing(spark: SparkSession, root: str) -> DataFrame:
    """Land the topic into hour folders; (folder, lines) of this run."""
    return land_messages(spark, _topic(spark, root), fresh_dir(spark, "landing"))


def event_publish(spark: SparkSession, root: str) -> DataFrame:
    """Publish every raw record as a keyless JSON message; read the sink back."""
    sink = fresh_dir(spark, "messages")
    publish(_raw(spark, root).select(*RAW_FIELDS), sink)
    return read_published(spark, sink)


# Streaming jobs


def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    work = fresh_dir(spark, name)
    return work, f"{work}/checkpoint"


def stream_hour_landing(spark: SparkSession, root: str) -> DataFrame:
    """Land the topic into hour folders as a restartable stream."""
    work, ckpt = _stream_dirs(spark, "stream-landing")
    use_utc(spark)
    return streams.stream_hour_landing(spark, f"{root.rstrip('/')}/topic_messages.parquet", f"{work}/raw", ckpt)


def stream_append_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Parse the topic as a stream and append raw rows and summaries exactly once."""
    work, ckpt = _stream_dirs(spark, "stream-append")
    use_utc(spark)
    return streams.stream_append_ingest(
        spark, f"{root.rstrip('/')}/topic_messages.parquet", _namespace(), ckpt, location=f"{work}/catalog"
    )


def stream_event_publish(spark: SparkSession, root: str) -> DataFrame:
    """Publish raw records as messages as a restartable stream."""
    work, ckpt = _stream_dirs(spark, "stream-publish")
    schema = _raw(spark, root).schema
    return streams.stream_event_publish(
        spark, f"{root.rstrip('/')}/raw_subscriptions.parquet", schema, f"{work}/sink", ckpt
    )


def stream_plan_summary(spark: SparkSession, root: str) -> DataFrame:
    """Live per-plan counts with price and tier, kept in checkpointed stream state."""
    work, ckpt = _stream_dirs(spark, "stream-plans")
    use_utc(spark)
    return streams.stream_plan_summary(spark, f"{root.rstrip('/')}/topic_messages.parquet", f"{work}/summary", ckpt)


def stream_hourly_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """Messages per one-hour event-time window, closed by a watermark."""
    work, ckpt = _stream_dirs(spark, "stream-windows")
    use_utc(spark)
    return streams.stream_hourly_window_counts(
        spark, f"{root.rstrip('/')}/topic_messages.parquet", f"{work}/sink", ckpt
    )


def stream_dedup_messages(spark: SparkSession, root: str) -> DataFrame:
    """The topic without producer retries (identical bytes within ten minutes)."""
    work, ckpt = _stream_dirs(spark, "stream-dedup")
    use_utc(spark)
    return streams.stream_dedup_messages(spark, f"{root.rstrip('/')}/topic_messages.parquet", f"{work}/sink", ckpt)


def stream_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Split the topic stream into parsed rows and quarantined messages."""
    work, ckpt = _stream_dirs(spark, "stream-quarantine")
    use_utc(spark)
    return streams.stream_quarantine(
        spark, f"{root.rstrip('/')}/topic_messages.parquet", f"{work}/raw", f"{work}/quarantine", ckpt
    )


def stream_subscription_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The current record of every subscription, maintained from the stream."""
    work, ckpt = _stream_dirs(spark, "stream-upsert")
    use_utc(spark)
    return streams.stream_subscription_upsert(
        spark, f"{root.rstrip('/')}/topic_messages.parquet", f"{work}/state", ckpt
    )


