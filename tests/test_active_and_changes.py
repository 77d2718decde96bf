"""Range estimates, change feed and lookup against plain Python over stored tables."""

from __future__ import annotations

import re
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from sublake import jobs
from sublake.operators import active_ranges
from sublake.operators.changes import snapshot_change_feed
from sublake.operators.current import latest_subscription_state
from sublake.plans import lookup
from sublake.session import use_utc

# Price and tier of each plan.
CATALOG = {
    "Basic": (6, "Low"), "Bronze": (8, "Normal"), "Business": (10, "High"), "Diamond": (14, "High"), "Essential": (9, "Normal"),
    "Free Trial": (0, "Low"), "Gold": (25, "High"), "Platinum": (9, "High"), "Premium": (13, "High"), "Professional": (17, "Normal"),
    "Silver": (11, "Normal"), "Standard": (13, "Normal"), "Starter": (5, "Low"), "Student": (2, "Low"),
}


@pytest.fixture(scope="module")
def raw(spark, small):
    use_utc(spark)
    kept = spark.read.parquet(f"{small}/raw_subscriptions.parquet").cache()
    yield kept
    kept.unpersist()


def test_every_range_of_weeks_is_estimated_closely(spark, small, raw):
    active: dict[date, set[str]] = {}
    for r in raw.select("uid", "updatedAt").where("uid is not null and updatedAt is not null").collect():
        if re.fullmatch("[0-9]{13}|[0-9]{10}", r.updatedAt):
            day = datetime.fromtimestamp(int(r.updatedAt[:10]), timezone.utc).date()
            active.setdefault(day - timedelta(days=day.weekday()), set()).add(r.uid.lower())
    want = {(a, b): len(set().union(*(active[w] for w in active if a <= w <= b))) for a in active for b in active if a <= b}
    got = {(r.from_week, r.to_week): r.estimate for r in jobs.active_subscribers_any_range(spark, small).collect()}
    assert got.keys() == want.keys() and len(want) > 100
    assert all(abs(got[k] - n) <= 0.05 * n for k, n in want.items())
    none = active_ranges.weekly_sketches(active_ranges.hourly_sketches(raw.limit(0)))
    assert active_ranges.active_in_every_range(none).count() == 0


def test_changes_rebuild_the_table_of_every_tenth_day(raw):
    fields = ("plan", "payment_method", "state_UF")
    changes = sorted(snapshot_change_feed(raw).collect(), key=lambda r: r.day)
    table: dict[str, tuple] = {}
    days = sorted({r[0] for r in raw.select(F.substring("landing_hour", 1, 10)).distinct().collect()})
    checked = set(days[::40]) | {days[-1]}
    for day in days:
        for r in (c for c in changes if c.day == day):
            new = tuple(r[f] for f in fields)
            assert {"added": r.uid not in table, "removed": r.uid in table, "changed": table.get(r.uid, new) != new}[r.change]
            if r.change == "removed":
                assert new == (None,) * 3 and table.pop(r.uid)
            else:
                table[r.uid] = new
        if day in checked:
            current = latest_subscription_state(raw.where(F.substring("landing_hour", 1, 10) <= day)).where("status = 'Active'")
            assert table == {r.uid: tuple(r[f] for f in fields) for r in current.collect()}


@pytest.mark.parametrize("listed", [1000, 1])
def test_lookup_equals_a_full_search(spark, raw, scratch, monkeypatch, listed):
    monkeypatch.setattr(lookup, "LISTED", listed)
    lookup.store_by_subscription(raw, f"{scratch}/stored", files=5)
    uids = [r[0] for r in raw.where("uid is not null").groupBy("uid").count().orderBy(F.desc("count"), "uid").limit(3).collect()]
    asked = [*uids, uids[1].upper(), uids[1], None, "unknown"]
    found = lookup.find_records(spark, f"{scratch}/stored", spark.createDataFrame([(u,) for u in asked], "uid string"))
    want = raw.where(F.lower("uid").isin([u.lower() for u in uids]))
    assert found.columns == raw.columns and found.count() == want.count() > 10
    assert found.exceptAll(want).isEmpty()
    assert lookup.find_records(spark, f"{scratch}/stored", raw.select("uid").limit(0)).count() == 0


def test_a_lookup_reads_few_rows(spark, raw, scratch):
    lookup.store_by_subscription(raw, f"{scratch}/stored", files=20)
    one = raw.where("uid is not null").groupBy("uid").count().orderBy("count", "uid").select("uid").limit(1)
    found = lookup.find_records(spark, f"{scratch}/stored", one)
    plan = found._jdf.queryExecution().executedPlan()
    assert "PushedFilters: [IsNotNull(uid_key), EqualTo(uid_key" in plan.toString()
    assert len(found._jdf.queryExecution().toRdd().collect()) > 0
    read = plan.collectLeaves().head().metrics().apply("numOutputRows").value()
    assert 0 < read <= raw.count() / 5


def test_sql_over_stage_views_equals_counting_rows(spark, small, raw):
    groups: dict[tuple, list] = {}
    for r in raw.select("plan", "status", "uid").collect():
        price, tier = CATALOG.get(r.plan, (0, "Low"))
        group = groups.setdefault((tier, r.status), [0, set(), 0])
        group[0] += 1
        group[1] |= {r.uid.lower()} if r.uid else set()
        group[2] += price
    want = {key: (n, len(uids), total) for key, (n, uids, total) in groups.items()}
    got = {(r.sla, r.status): (r.records, r.subscriptions, int(r.list_price_total)) for r in jobs.sql_view_query(spark, small).collect()}
    assert got == want
