"""Reports and time series against brute-force pandas versions."""

from __future__ import annotations

import math
import os
from decimal import Decimal
from zoneinfo import ZoneInfo

import pandas as pd

from sublake import jobs
from sublake.functions.catalog import PLAN_CATALOG
from sublake.schemas import RAW_FIELDS
from tests.test_state import created_time, raw_pandas

SP = ZoneInfo("America/Sao_Paulo")
PRICE = {p: Decimal(pr) for p, pr, _ in PLAN_CATALOG}
TIER = {p: t for p, _, t in PLAN_CATALOG}
NONE = "<none>"


def roots(data_dir):
    out = [f"{data_dir}/sf0.001"]
    if os.path.isdir(f"{data_dir}/odd"):
        out.append(f"{data_dir}/odd")
    return out


def sp_hour(t):
    return t.tz_localize("UTC").tz_convert(SP).strftime("%Y/%m/%d/%H")


def key(v):
    return NONE if v is None or (isinstance(v, float) and math.isnan(v)) else v


def test_hourly_plan_counts(spark, data_dir):
    for root in roots(data_dir):
        raw = raw_pandas(root)
        r = raw[raw["_event"].notna()]
        exp = {}
        for t, p in zip(r["_event"], r["plan"]):
            k = (sp_hour(t), key(p))
            exp[k] = exp.get(k, 0) + 1
        got = {(x["event_hour"], key(x["plan"])): x["records"] for x in jobs.hourly_plan_counts(spark, root).collect()}
        assert got == exp


def test_late_arrivals(spark, data_dir):
    for root in roots(data_dir):
        raw = raw_pandas(root)
        r = raw[raw["_event"].notna()]
        exp = {}
        for lh, landed, t in zip(r["landing_hour"], r["landed_at"], r["_event"]):
            e = exp.setdefault(lh, [0, 0, 0, None])
            h = sp_hour(t)
            e[0] += 1
            e[1] += h < lh
            e[2] += h > lh
            d = math.floor((landed - t).total_seconds())
            e[3] = d if e[3] is None else max(e[3], d)
        got = {x["landing_hour"]: [x["rows"], x["late_rows"], x["early_rows"], x["max_delay_s"]]
               for x in jobs.late_arrivals(spark, root).collect()}
        assert got == exp


def test_daily_active_subscriptions(spark, data_dir):
    for root in roots(data_dir):
        raw = raw_pandas(root)
        r = raw[raw["_event"].notna() & raw["_key"].notna()]
        exp = {}
        for t, p, k in zip(r["_event"], r["plan"], r["_key"]):
            d = t.date()
            exp.setdefault((d, TIER.get(p, "Low")), set()).add(k)
            exp.setdefault((d, "All"), set()).add(k)
        got = {(x["day"], x["sla"]): x["subscriptions"] for x in jobs.daily_active_subscriptions(spark, root).collect()}
        assert got == {k: len(v) for k, v in exp.items()}


def test_plan_mix_drift(spark, data_dir):
    for root in roots(data_dir):
        raw = raw_pandas(root)
        r = raw[raw["_event"].notna()].copy()
        r["week"] = r["_event"].map(lambda t: (t.normalize() - pd.Timedelta(days=t.weekday())).date())
        r["p"] = r["plan"].map(key)
        counts = r.groupby(["week", "p"]).size()
        totals = r.groupby("week").size()
        first = min(totals.index)
        got = {(x["week_start"], key(x["plan"])): x for x in jobs.plan_mix_drift(spark, root).collect()}
        assert set(got) == set(counts.index)
        for (w, p), n in counts.items():
            share = n / totals[w]
            prev_w = w - pd.Timedelta(days=7)
            prev = counts.get((prev_w, p), 0) / totals[prev_w] if prev_w in totals.index else 0.0
            x = got[(w, p)]
            assert x["records"] == n and math.isclose(x["share"], share)
            if w == first:
                assert x["share_change"] is None
            else:
                assert math.isclose(x["share_change"], share - prev, abs_tol=1e-12)


def test_volume_anomalies(spark, data_dir):
    for root in [f"{data_dir}/sf0.01", *roots(data_dir)]:
        raw = raw_pandas(root)
        hours = raw["_event"].dropna().dt.floor("h")
        counts = hours.value_counts()
        idx = pd.date_range(counts.index.min(), counts.index.max(), freq="h")
        series = counts.reindex(idx, fill_value=0).astype(float)
        exp = {}
        vals = series.values
        for i in range(168, len(vals)):
            window = vals[i - 168:i]
            m, sd = window.mean(), window.std()
            dev = vals[i] - m
            if (sd == 0 and dev != 0) or (sd > 0 and abs(dev) > 4 * sd):
                exp[idx[i]] = (int(vals[i]), m, sd)
        got = {pd.Timestamp(x["hour_start"]): x for x in jobs.volume_anomalies(spark, root).collect()}
        near = [t for t, (_, m, sd) in exp.items() if sd > 0 and abs(abs(vals[list(idx).index(t)] - m) - 4 * sd) < 1e-6]
        assert set(got) - set(near) == set(exp) - set(near)
        for t, (n, m, sd) in exp.items():
            if t in got:
                assert got[t]["records"] == n
                assert math.isclose(got[t]["baseline_mean"], m, rel_tol=1e-9)
                assert math.isclose(got[t]["baseline_sd"], sd, rel_tol=1e-6, abs_tol=1e-9)


def _current(raw):
    rows = raw[raw["_key"].notna()].copy()
    rows["_has"] = rows["_event"].notna()
    rows["_ev"] = rows["_event"].fillna(pd.Timestamp(0))
    rows = rows.sort_values(["_key", "_has", "_ev", "landed_at", "source_file"], kind="mergesort")
    return rows.groupby("_key").tail(1).set_index("_key")


def test_current_state_reports(spark, data_dir):
    for root in roots(data_dir):
        cur = _current(raw_pandas(root))
        tenure = {}
        for p, c, t in zip(cur["plan"], cur["createdAt"], cur["_event"]):
            ct = created_time(c)
            if pd.isna(ct) or pd.isna(t):
                continue
            tenure.setdefault(key(p), []).append(math.floor((t - ct).total_seconds() / 86400))
        got = {key(x["plan"]): x for x in jobs.tenure_by_plan(spark, root).collect()}
        assert set(got) == set(tenure)
        for p, days in tenure.items():
            assert got[p]["subscriptions"] == len(days)
            assert got[p]["min_days"] == min(days) and got[p]["max_days"] == max(days)
            assert math.isclose(got[p]["avg_days"], sum(days) / len(days))

        genders = {}
        for p, g in zip(cur["plan"], cur["gender"]):
            k = (key(p), g if g in ("M", "F") else "unknown")
            genders[k] = genders.get(k, 0) + 1
        got = {(key(x["plan"]), x["gender"]): x for x in jobs.gender_plan_mix(spark, root).collect()}
        assert {k: v["subscriptions"] for k, v in got.items()} == genders
        for (p, g), x in got.items():
            total = sum(n for (q, _), n in genders.items() if q == p)
            assert math.isclose(x["share"], genders[(p, g)] / total)

        revenue = {}
        for p, s, st in zip(cur["plan"], cur["status"], cur["state_UF"]):
            if s == "Active":
                e = revenue.setdefault((key(p), key(st)), [0, Decimal("0.00")])
                e[0] += 1
                e[1] += PRICE.get(p, Decimal("0.00"))
        got = {(key(x["plan"]), key(x["state_UF"])): [x["active_subscriptions"], x["price_total"]]
               for x in jobs.revenue_by_plan_state(spark, root).collect()}
        assert got == revenue


def test_age_bands(spark, data_dir):
    import re
    from datetime import date

    def band(birth, t):
        if birth is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", birth) or pd.isna(t):
            return "unknown"
        try:
            b = date.fromisoformat(birth)
        except ValueError:
            return "unknown"
        d = t.date()
        age = d.year - b.year - ((d.month, d.day) < (b.month, b.day))
        if age < 0 or age > 120:
            return "unknown"
        for upper, label in ((18, "under_18"), (25, "18_24"), (35, "25_34"), (45, "35_44"), (55, "45_54"), (65, "55_64")):
            if age < upper:
                return label
        return "65_plus"

    for root in roots(data_dir):
        cur = _current(raw_pandas(root))
        exp = {}
        for p, b, t in zip(cur["plan"], cur["birth_date"], cur["_event"]):
            k = (key(p), band(b, t))
            exp[k] = exp.get(k, 0) + 1
        got = {(key(x["plan"]), x["age_band"]): x["subscriptions"] for x in jobs.age_band_by_plan(spark, root).collect()}
        assert got == exp


def test_field_profile_and_unknown_plans(spark, data_dir):
    blank = set(" \t\r\n ")
    for root in roots(data_dir):
        raw = pd.read_parquet(f"{root}/raw_subscriptions.parquet")
        got = {x["field"]: x for x in jobs.field_quality_profile(spark, root).collect()}
        assert set(got) == set(RAW_FIELDS)
        for f in RAW_FIELDS:
            vals = [None if pd.isna(v) else (str(int(v)) if f == "id" else v) for v in raw[f]]
            present = [v for v in vals if v is not None]
            x = got[f]
            assert x["rows"] == len(vals) and x["nulls"] == len(vals) - len(present)
            assert x["blanks"] == sum(1 for v in present if set(v) <= blank)
            assert x["distinct_values"] == len(set(present))
            assert x["min_length"] == (min(map(len, present)) if present else None)
            assert x["max_length"] == (max(map(len, present)) if present else None)

        names = {p.lower(): p for p in TIER}
        exp = {}
        for p, u in zip(raw["plan"], raw["uid"]):
            if p is None or p in TIER:
                continue
            e = exp.setdefault(p, [0, set()])
            e[0] += 1
            if u is not None:
                e[1].add(u)
        got = {x["plan"]: x for x in jobs.unknown_plan_report(spark, root).collect()}
        assert set(got) == set(exp)
        for p, (n, uids) in exp.items():
            norm = " ".join("".join(" " if c in blank else c for c in p).split()).lower()
            assert got[p]["rows"] == n and got[p]["subscriptions"] == len(uids)
            assert got[p]["near_plan"] == names.get(norm)


def test_quarantine_reasons_and_split(spark, data_dir):
    import re

    ufs = set("AC AL AM AP BA CE DF ES GO MA MG MS MT PA PB PE PI PR RJ RN RO RR RS SC SE SP TO".split())
    for root in roots(data_dir):
        raw = pd.read_parquet(f"{root}/raw_subscriptions.parquet")
        exp = 0
        for row in raw[list(RAW_FIELDS)].itertuples(index=False):
            vals = dict(zip(RAW_FIELDS, row))
            vals = {k: (None if (v is None or (isinstance(v, float) and math.isnan(v))) else v) for k, v in vals.items()}
            if all(v is None for v in vals.values()):
                exp += 1
                continue
            reasons = [vals["id"] is None,
                       vals["uid"] is None or not re.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}", vals["uid"]),
                       vals["plan"] not in TIER, vals["state_UF"] not in ufs,
                       not (isinstance(vals["updatedAt"], str) and re.fullmatch(r"[0-9]{13}", vals["updatedAt"]))]
            exp += any(reasons)
        got = jobs.raw_quarantine(spark, root)
        assert got.count() == exp
        assert all(len(r["reasons"]) > 0 for r in got.select("reasons").collect())


def test_reconciliation_and_cumulative_totals(spark, data_dir):
    for root in roots(data_dir):
        checks = {x["check_name"]: x for x in jobs.summary_reconciliation(spark, root).collect()}
        assert set(checks) == {"silver_rows", "plan_amount", "state_amount", "state_rollup"}
        assert all(x["passed"] for x in checks.values())
        cum = {(x["PLAN"], x["STATE_UF"]): x for x in jobs.cumulative_state_totals(spark, root).collect()}
        direct = {(x["PLAN"], x["STATE_UF"]): x["USER_AMOUNT"] for x in jobs.plan_state_summary(spark, root).collect()}
        assert {k: v["USER_AMOUNT"] for k, v in cum.items()} == direct
        hours = spark.read.parquet(f"{root}/raw_subscriptions.parquet").select("landing_hour").distinct().count()
        assert all(1 <= v["batches"] <= hours for v in cum.values())


def test_preview_and_scan_hour(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    raw = pd.read_parquet(f"{root}/raw_subscriptions.parquet")
    got = jobs.stage_preview(spark, root).collect()
    assert len(got) == 20
    keys = [(r["id"] is None, r["id"] or 0, r["uid"] is None, r["uid"] or "", r["updatedAt"] is None,
             r["updatedAt"] or "", r["source_file"]) for r in got]
    assert keys == sorted(keys)
    ids = sorted((x for x in raw["id"].dropna().astype("int64")))
    assert [r["id"] for r in got] == ids[:20]
    hour = jobs.scan_hour(spark, root)
    assert hour.columns == list(RAW_FIELDS)
    from sublake.functions.times import hour_folder

    assert hour.count() == (raw["landing_hour"] == hour_folder(jobs.AS_OF)).sum()
