"""Reports over the message topic: parsing, diagnostics, retries, gaps, lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sublake.functions.messages import (
    id_is_mistyped,
    is_empty_text,
    is_single_object,
    message_text,
    parse_messages,
    top_level_keys,
)
from sublake.functions.times import as_utc_instant, epoch_millis_value
from sublake.operators.sequence import scan_by_key
from sublake.schemas import RAW_FIELDS

_FIELDS_LOWER = [f.lower() for f in RAW_FIELDS]


def parse_raw_json(topic: DataFrame) -> DataFrame:
    """partition, offset and the 14 fields of every non-empty message."""
    return parse_messages(topic, keep=("partition", "offset"))


def json_line_diagnostics(topic: DataFrame) -> DataFrame:
    """Messages that are empty, not JSON, or drift from the field names."""
    t = topic.select("partition", "offset", message_text("value").alias("_t"))
    keys = top_level_keys("_t")
    names = F.array(*[F.lit(f) for f in RAW_FIELDS])
    lower_names = F.array(*[F.lit(f) for f in _FIELDS_LOWER])
    extra = F.array_sort(F.array_distinct(F.filter(keys, lambda k: ~F.array_contains(names, k))))
    case_key = F.exists(extra, lambda k: F.array_contains(lower_names, F.lower(k)))
    unknown_key = F.exists(extra, lambda k: ~F.array_contains(lower_names, F.lower(k)))
    empty = is_empty_text("_t")
    valid = is_single_object("_t")
    findings = F.when(empty, F.array(F.lit("empty"))).when(~valid, F.array(F.lit("not_json"))).otherwise(
        F.filter(
            F.array(
                F.when(case_key, F.lit("case_key")),
                F.when(unknown_key, F.lit("unknown_key")),
                F.when(id_is_mistyped("_t"), F.lit("mistyped_id")),
            ),
            lambda x: x.isNotNull(),
        )
    )
    extra_keys = F.when(empty | ~valid, F.array().cast("array<string>")).otherwise(extra)
    out = t.select("partition", "offset", findings.alias("findings"), extra_keys.alias("extra_keys"))
    return out.where(F.size("findings") > 0)


def retry_duplicate_messages(topic: DataFrame) -> DataFrame:
    """Message values published two or more times, with first copy and spread."""
    t = topic.where(~is_empty_text(message_text("value"))).select(
        "value", "partition", "offset", as_utc_instant("timestamp").alias("_ts")
    )
    g = t.groupBy("value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("_ts", "partition", "offset")).alias("_first"),
        F.max("_ts").alias("_last"),
    )
    return g.where(F.col("copies") >= 2).select(
        F.col("_first.partition").alias("partition"),
        F.col("_first.offset").alias("offset"),
        "copies",
        ((F.unix_micros("_last") - F.unix_micros(F.col("_first._ts"))) / 1000).cast("long").alias("spread_ms"),
    )


RETRY_DUPLICATE_MESSAGES_SQL = """
SELECT (arg_min(struct_pack(p := "partition", o := "offset"), struct_pack(t := "timestamp", p := "partition", o := "offset"))).p AS "partition",
       (arg_min(struct_pack(p := "partition", o := "offset"), struct_pack(t := "timestamp", p := "partition", o := "offset"))).o AS "offset",
       COUNT(*) AS copies,
       CAST((epoch_us(MAX("timestamp")) - epoch_us(MIN("timestamp"))) / 1000 AS BIGINT) AS spread_ms
FROM topic_messages
WHERE NOT regexp_matches(decode(value), '^[ \\t\\r\\n]*$')
GROUP BY value HAVING COUNT(*) >= 2
"""

# Offsets per range bucket of the gap scan; a bucket is the most one
# task holds for the ordered scan, however large a topic partition is.
OFFSET_BUCKET = 1 << 20


def offset_gap_report(topic: DataFrame, bucket: int = OFFSET_BUCKET) -> DataFrame:
    """Maximal runs of absent offsets inside each topic partition's range.

    Offsets are cut into fixed-size buckets: holes inside a bucket come
    from an ordered window over that bucket, holes between buckets from a
    window over the small per-bucket (min, max) summary.
    """
    offs = topic.select("partition", "offset").distinct().withColumn("_b", F.floor(F.col("offset") / bucket))
    w = Window.partitionBy("partition", "_b").orderBy("offset")
    inner = (
        offs.withColumn("_next", F.lead("offset").over(w))
        .where(F.col("_next") - F.col("offset") > 1)
        .select("partition", F.col("offset").alias("after_offset"), F.col("_next").alias("before_offset"))
    )
    spans = offs.groupBy("partition", "_b").agg(F.min("offset").alias("_lo"), F.max("offset").alias("_hi"))
    wb = Window.partitionBy("partition").orderBy("_b")
    between = (
        spans.withColumn("_next_lo", F.lead("_lo").over(wb))
        .where(F.col("_next_lo") - F.col("_hi") > 1)
        .select("partition", F.col("_hi").alias("after_offset"), F.col("_next_lo").alias("before_offset"))
    )
    return inner.unionByName(between).withColumn(
        "missing", F.col("before_offset") - F.col("after_offset") - 1
    )


OFFSET_GAP_REPORT_SQL = """
SELECT "partition", "offset" AS after_offset, nxt AS before_offset, nxt - "offset" - 1 AS missing
FROM (SELECT "partition", "offset", LEAD("offset") OVER (PARTITION BY "partition" ORDER BY "offset") AS nxt
      FROM (SELECT DISTINCT "partition", "offset" FROM topic_messages))
WHERE nxt - "offset" > 1
"""


def message_lag_profile(topic: DataFrame) -> DataFrame:
    """Per UTC day of the message timestamp: lag between update and publish."""
    parsed = parse_messages(topic, keep=("partition", "offset", "timestamp"))
    ts = as_utc_instant("timestamp")
    lag = F.unix_millis(ts) - epoch_millis_value("updatedAt")
    r = parsed.select(F.to_date(ts).alias("day"), lag.alias("_lag"))
    return r.groupBy("day").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("_lag").alias("with_lag"),
        F.min("_lag").alias("min_lag_ms"),
        F.max("_lag").alias("max_lag_ms"),
        F.avg("_lag").alias("avg_lag_ms"),
    )


MESSAGE_LAG_PROFILE_SQL = r"""
WITH m AS (SELECT "timestamp" AS ts, decode(value) AS v FROM topic_messages),
p AS (
  SELECT ts, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN json_extract_string(v, '$.updatedAt') END AS u
  FROM m WHERE NOT regexp_full_match(v, '[ \t\r\n]*'))
SELECT CAST(ts AS DATE) AS day, COUNT(*) AS messages, COUNT(lag) AS with_lag,
       MIN(lag) AS min_lag_ms, MAX(lag) AS max_lag_ms, AVG(lag) AS avg_lag_ms
FROM (SELECT ts, CASE WHEN regexp_full_match(u, '[0-9]{13}') THEN epoch_ms(ts) - CAST(u AS BIGINT) END AS lag FROM p)
GROUP BY 1
"""


JSON_LINE_DIAGNOSTICS_SQL = r"""
WITH m AS (SELECT "partition", "offset", decode(value) AS v FROM topic_messages),
b AS (
  SELECT "partition", "offset", v, regexp_full_match(v, '[ \t\r\n]*') AS empty,
         CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END AS obj
  FROM m),
c AS (
  SELECT "partition", "offset", empty, obj,
         CASE WHEN obj THEN json_keys(v) END AS keys,
         CASE WHEN obj THEN json_type(v, '$.id') END AS id_type
  FROM b),
e AS (
  SELECT *, list_sort(list_distinct(list_filter(keys, lambda k: NOT list_contains(['address', 'birth_date', 'createdAt', 'gender', 'id', 'payment_method', 'payment_term', 'plan', 'state_UF', 'status', 'subscription_term', 'uid', 'updatedAt', 'user_name'], k)))) AS extra FROM c)
SELECT "partition", "offset",
       CASE WHEN empty THEN ['empty'] WHEN NOT obj THEN ['not_json']
            ELSE list_filter([
              CASE WHEN len(list_filter(extra, lambda k: list_contains(['address', 'birth_date', 'createdat', 'gender', 'id', 'payment_method', 'payment_term', 'plan', 'state_uf', 'status', 'subscription_term', 'uid', 'updatedat', 'user_name'], lower(k)))) > 0 THEN 'case_key' END,
              CASE WHEN len(list_filter(extra, lambda k: NOT list_contains(['address', 'birth_date', 'createdat', 'gender', 'id', 'payment_method', 'payment_term', 'plan', 'state_uf', 'status', 'subscription_term', 'uid', 'updatedat', 'user_name'], lower(k)))) > 0 THEN 'unknown_key' END,
              CASE WHEN id_type IS NOT NULL AND id_type <> 'NULL' AND id_type NOT IN ('BIGINT', 'UBIGINT') THEN 'mistyped_id' END
            ], lambda x: x IS NOT NULL) END AS findings,
       CASE WHEN empty OR NOT obj THEN CAST([] AS VARCHAR[]) ELSE extra END AS extra_keys
FROM e
WHERE empty OR NOT obj OR len(list_filter([
              CASE WHEN len(extra) > 0 THEN 'k' END,
              CASE WHEN id_type IS NOT NULL AND id_type <> 'NULL' AND id_type NOT IN ('BIGINT', 'UBIGINT') THEN 'i' END
            ], lambda x: x IS NOT NULL)) > 0
"""


def producer_pacing_profile(topic: DataFrame, interval_ms: int = 3000) -> DataFrame:
    """Per topic partition, message rates and gaps between sends.

    ``pace`` is 1 where messages come as fast as one producer sends them,
    one every ``interval_ms``.
    """
    sent = topic.select("partition", "offset", as_utc_instant("timestamp").alias("at"))
    gap = F.floor((F.unix_micros("at") - F.unix_micros("_prev.at")) / 1000)
    gaps = scan_by_key(sent, "partition", ["offset"], prev_cols=("at",)).groupBy("partition").agg(
        F.min(gap).alias("min_gap_ms"), F.median(gap).alias("median_gap_ms"), F.max(gap).alias("max_gap_ms"),
        F.count_if(gap < interval_ms).alias("early_gaps"),
    )
    minute = F.floor(F.unix_seconds("at") / 60)
    minutes = sent.groupBy("partition", minute.alias("minute")).agg(F.count(F.lit(1)).alias("n"))
    rates = minutes.groupBy("partition").agg(
        F.sum("n").alias("messages"), F.max("n").alias("peak_per_minute"),
        (F.sum("n") / (F.max("minute") - F.min("minute") + 1)).alias("per_minute"),
    )
    return rates.join(gaps, "partition").select(
        "partition", "messages", "per_minute", "peak_per_minute", "min_gap_ms", "median_gap_ms", "max_gap_ms",
        "early_gaps", (F.col("per_minute") * interval_ms / 60000).alias("pace"),
    )


PRODUCER_PACING_PROFILE_SQL = """
WITH g AS (SELECT "partition" AS p, date_trunc('minute', "timestamp") AS m,
    CAST(floor((epoch_us("timestamp") - lag(epoch_us("timestamp")) OVER (PARTITION BY "partition" ORDER BY "offset")) / 1000.0) AS BIGINT) AS gap
  FROM topic_messages),
peaks AS (SELECT p, max(n) AS peak FROM (SELECT p, m, count(*) AS n FROM g GROUP BY p, m) GROUP BY p)
SELECT CAST(p AS INTEGER) AS "partition", count(*) AS messages,
  count(*) / (date_diff('minute', min(m), max(m)) + 1) AS per_minute, any_value(peak) AS peak_per_minute,
  min(gap) AS min_gap_ms, quantile_cont(gap, 0.5) AS median_gap_ms, max(gap) AS max_gap_ms,
  count(*) FILTER (gap < 3000) AS early_gaps, count(*) / (date_diff('minute', min(m), max(m)) + 1) * 3000 / 60000 AS pace
FROM g JOIN peaks USING (p) GROUP BY p
"""


def partition_balance_report(topic: DataFrame) -> DataFrame:
    """Messages and bytes of every topic partition in every hour, with their shares.

    A partition without messages in an hour shows 0. The list of partitions
    is the topic's own layout, a few numbers, and is read first.
    """
    partitions = sorted(p for (p,) in topic.select("partition").distinct().collect())
    hour = F.date_trunc("hour", as_utc_instant("timestamp"))
    counts = topic.groupBy(hour.alias("hour_start"), "partition").agg(
        F.count(F.lit(1)).alias("messages"), F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).alias("bytes")
    )
    hours = counts.groupBy("hour_start").agg(
        F.map_from_entries(F.collect_list(F.struct("partition", F.struct("messages", "bytes")))).alias("by"),
        F.sum("messages").alias("all_messages"), F.sum("bytes").alias("all_bytes"),
    )
    rows = hours.withColumn("partition", F.explode(F.lit(partitions).cast("array<int>")))
    found = F.try_element_at("by", F.col("partition"))
    messages, size = (F.coalesce(found[c], F.lit(0).cast("long")) for c in ("messages", "bytes"))
    return rows.select(
        "hour_start", "partition", messages.alias("messages"), size.alias("bytes"),
        (messages / F.col("all_messages")).alias("message_share"),
        F.try_divide(size, F.col("all_bytes")).alias("byte_share"),
    )


PARTITION_BALANCE_REPORT_SQL = """
WITH c AS (SELECT date_trunc('hour', "timestamp") AS h, "partition" AS p, count(*) AS n, sum(octet_length("value")) AS b
  FROM topic_messages GROUP BY 1, 2),
grid AS (SELECT h, p FROM (SELECT DISTINCT h FROM c), (SELECT DISTINCT p FROM c))
SELECT h AS hour_start, p AS "partition", coalesce(n, 0) AS messages, CAST(coalesce(b, 0) AS BIGINT) AS bytes,
  coalesce(n, 0) / sum(n) OVER (PARTITION BY h) AS message_share,
  coalesce(b, 0) / nullif(sum(b) OVER (PARTITION BY h), 0) AS byte_share
FROM grid LEFT JOIN c USING (h, p)
"""
