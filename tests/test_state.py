"""Per-subscription analytics against brute-force pandas versions."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from sublake import jobs
from sublake.operators import approx, current, identity

HEX = str.maketrans("ABCDEF", "abcdef")


def roots(data_dir):
    out = [f"{data_dir}/sf0.001"]
    if os.path.isdir(f"{data_dir}/odd"):
        out.append(f"{data_dir}/odd")
    return out


def event_time(v):
    if isinstance(v, str) and v.isascii() and v.isdigit():
        if len(v) == 13:
            return pd.Timestamp(int(v), unit="ms")
        if len(v) == 10:
            return pd.Timestamp(int(v), unit="s")
    return pd.NaT


def raw_pandas(root):
    df = pd.read_parquet(f"{root}/raw_subscriptions.parquet")
    df["_key"] = df["uid"].map(lambda u: None if u is None else u.translate(HEX))
    df["_event"] = df["updatedAt"].map(event_time)
    return df


def test_latest_state_matches_brute_force(spark, data_dir):
    for root in roots(data_dir):
        raw = raw_pandas(root)
        got = {r["uid"]: r for r in jobs.latest_subscription_state(spark, root).collect()}
        rows = raw[raw["_key"].notna()].copy()
        rows["_has"] = rows["_event"].notna()
        rows["_ev"] = rows["_event"].fillna(pd.Timestamp(0))
        for key, g in rows.groupby("_key"):
            r = got[key]
            assert r["records"] == len(g)
            top = g.sort_values(["_has", "_ev", "landed_at", "source_file"]).iloc[-1]
            tied = g[(g["_has"] == top["_has"]) & (g["_ev"] == top["_ev"]) & (g["landed_at"] == top["landed_at"])
                     & (g["source_file"] == top["source_file"])]
            options = {tuple(None if pd.isna(x) else x for x in t)
                       for t in tied[["plan", "status", "state_UF"]].itertuples(index=False, name=None)}
            assert (r["plan"], r["status"], r["state_UF"]) in options
        assert len(got) == rows["_key"].nunique()


def _history_frame(root):
    raw = raw_pandas(root)
    d = raw.drop(columns=["_key", "_event"]).drop_duplicates()
    d["_key"] = d["uid"].map(lambda u: None if u is None else u.translate(HEX))
    d["_event"] = d["updatedAt"].map(event_time)
    d = d[d["_key"].notna() & d["_event"].notna()].copy()
    d["_status_sort"] = d["status"].map(lambda s: (0, "") if s is None else (1, s))
    return d.sort_values(["_key", "_event", "landed_at", "_status_sort"], kind="mergesort")


def expected_intervals(root):
    out = []
    for key, g in _history_frame(root).groupby("_key", sort=False):
        statuses, events = list(g["status"]), list(g["_event"])
        start = 0
        for i in range(1, len(g) + 1):
            if i == len(g) or statuses[i] != statuses[start]:
                out.append((key, statuses[start], events[start], events[i] if i < len(g) else None, i - start))
                start = i
    return out


@pytest.mark.parametrize("chunks", [None, 3])
def test_status_intervals_match_brute_force(spark, data_dir, chunks):
    for root in roots(data_dir):
        got = current.status_history_intervals(spark.read.parquet(f"{root}/raw_subscriptions.parquet"), chunks=chunks)
        got_rows = sorted(
            ((r["uid"], r["status"], pd.Timestamp(r["valid_from"]),
              None if r["valid_to"] is None else pd.Timestamp(r["valid_to"]), r["records"]) for r in got.collect()),
            key=repr,
        )
        exp = sorted(((k, s, pd.Timestamp(f), None if t is None else pd.Timestamp(t), n)
                      for k, s, f, t, n in expected_intervals(root)), key=repr)
        assert got_rows == exp


@pytest.mark.parametrize("chunks", [None, 3])
def test_transitions_match_brute_force(spark, data_dir, chunks):
    for root in roots(data_dir):
        h = _history_frame(root)
        h = h[h["status"].notna()]
        pairs = {}
        for _, g in h.groupby("_key", sort=False):
            s = list(g["status"])
            for a, b in zip(s, s[1:]):
                pairs[(a, b)] = pairs.get((a, b), 0) + 1
        got = current.status_transition_matrix(spark.read.parquet(f"{root}/raw_subscriptions.parquet"), chunks=chunks)
        rows = {(r["from_status"], r["to_status"]): (r["transitions"], r["probability"]) for r in got.collect()}
        assert {k: v[0] for k, v in rows.items()} == pairs
        for (a, b), (_, p) in rows.items():
            total = sum(n for (x, _), n in pairs.items() if x == a)
            assert math.isclose(p, pairs[(a, b)] / total)
        for a in {k[0] for k in rows}:
            assert math.isclose(sum(v[1] for k, v in rows.items() if k[0] == a), 1.0)


def test_steady_state_solves_the_chain(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    m = current.status_transition_matrix(spark.read.parquet(f"{root}/raw_subscriptions.parquet"))
    rows = m.collect()
    states = sorted({r["from_status"] for r in rows})
    p = np.zeros((len(states), len(states)))
    for r in rows:
        if r["to_status"] in states:
            p[states.index(r["from_status"]), states.index(r["to_status"])] += r["transitions"]
    p = p / p.sum(axis=1, keepdims=True)
    pi = {r["status"]: r["probability"] for r in current.stationary_distribution(m).collect()}
    vec = np.array([pi[s] for s in states])
    assert math.isclose(vec.sum(), 1.0, rel_tol=1e-9)
    assert np.allclose(vec @ p, vec, rtol=1e-6, atol=1e-12)


def test_heavy_hitters_bounds(spark, data_dir):
    for root in [f"{data_dir}/sf0.01", *roots(data_dir)]:
        raw = raw_pandas(root)
        keys = raw["_key"].dropna()
        n = len(keys)
        counts = keys.value_counts()
        got = {r["uid"]: r["estimate"] for r in jobs.approx_heavy_hitter_uids(spark, root).collect()}
        for k, c in counts.items():
            if c >= 0.01 * n:
                assert k in got
            if c < 0.005 * n:
                assert k not in got
        for k, e in got.items():
            assert abs(e - counts[k]) <= 0.001 * n


def test_heavy_hitters_with_tiny_summaries(spark, data_dir):
    """Few counters force many merges and reductions; the bounds still hold."""
    root = f"{data_dir}/sf0.01"
    raw = raw_pandas(root)
    keys = raw["_key"].dropna()
    counts, n = keys.value_counts(), len(keys)
    df = spark.read.parquet(f"{root}/raw_subscriptions.parquet").repartition(16)
    got = {r["uid"]: r["estimate"] for r in approx.approx_heavy_hitter_uids(df, k=200).collect()}
    for k, c in counts.items():
        if c >= 0.01 * n:
            assert k in got
        if k in got:
            assert counts[k] - got[k] <= n / 201 + 1


def test_approx_distinct_within_ten_percent(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    raw = raw_pandas(root)
    rows = raw[raw["_key"].notna()]
    got = jobs.approx_distinct_subscribers(spark, root).collect()
    by_plan = rows.groupby(rows["plan"].fillna("<no plan>"))["_key"].nunique()
    day = rows["_event"].dt.date
    by_day = rows[day.notna()].groupby(day[day.notna()])["_key"].nunique()
    assert len(got) == len(by_plan) + len(by_day)
    for r in got:
        exact = by_plan[r["plan"] if r["plan"] is not None else "<no plan>"] if r["grain"] == "plan" else by_day[r["day"]]
        assert abs(r["estimate"] - exact) <= 0.1 * exact


def test_tenure_quantiles_rank_error(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    t = current.tenures(spark.read.parquet(f"{root}/raw_subscriptions.parquet")).toPandas()
    got = jobs.approx_tenure_quantiles(spark, root).collect()
    for r in got:
        vals = t[t["plan"].isna()]["tenure_days"] if r["plan"] is None else t[t["plan"] == r["plan"]]["tenure_days"]
        n = len(vals)
        assert r["subscriptions"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in set(vals)
            assert (vals < v).sum() <= (q + 0.01) * n
            assert (vals <= v).sum() >= (q - 0.01) * n


def test_identity_clusters_match_union_find(spark, data_dir):
    import unicodedata

    for root in roots(data_dir):
        raw = raw_pandas(root)
        rows = raw[raw["_key"].notna()]
        parent = {}

        def find(x):
            while parent.setdefault(x, x) != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x

        owner = {}
        for key, name, birth in rows[["_key", "user_name", "birth_date"]].itertuples(index=False, name=None):
            find(key)
            if name is None or birth is None:
                continue
            n = " ".join(unicodedata.normalize("NFC", name).split(" ")).strip(" ")
            while "  " in n:
                n = n.replace("  ", " ")
            n = n.lower()
            if not n:
                continue
            pk = (n, birth)
            if pk in owner:
                a, b = find(owner[pk]), find(key)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[pk] = key
        clusters = {}
        for k in parent:
            clusters.setdefault(find(k), []).append(k)
        expected = {k: (min(members), len(members)) for members in clusters.values() for k in members}
        got = {r["uid"]: (r["cluster_id"], r["cluster_size"])
               for r in identity.subscriber_identity_clusters(spark.read.parquet(f"{root}/raw_subscriptions.parquet")).collect()}
        assert got == expected


def created_time(v):
    import re
    from datetime import datetime

    if isinstance(v, str) and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?", v):
        try:
            return pd.Timestamp(datetime.fromisoformat(v))
        except ValueError:
            return pd.NaT
    return pd.NaT


def test_signup_cohorts_match_brute_force(spark, data_dir):
    for root in roots(data_dir):
        raw = raw_pandas(root)
        rows = raw[raw["_key"].notna()].copy()
        rows["_created"] = rows["createdAt"].map(created_time)
        got = {(r["cohort_month"], r["months_since"]): (r["cohort_size"], r["active"])
               for r in jobs.signup_cohorts(spark, root).collect()}
        first = rows.groupby("_key")["_created"].min().dropna()
        cohort = first.map(lambda t: pd.Timestamp(t.year, t.month, 1).date())
        sizes = cohort.value_counts()
        act = rows[rows["_event"].notna()][["_key", "_event"]].copy()
        act["m"] = act["_event"].map(lambda t: (t.year, t.month))
        act = act.drop_duplicates(["_key", "m"])
        exp = {}
        for key, m in act[["_key", "m"]].itertuples(index=False, name=None):
            if key not in cohort.index:
                continue
            cm = cohort[key]
            since = (m[0] - cm.year) * 12 + m[1] - cm.month
            if since >= 0:
                exp[(cm, since)] = exp.get((cm, since), 0) + 1
        assert got == {k: (sizes[k[0]], v) for k, v in exp.items()}
