"""Topic reports and run-log audits against brute-force Python versions."""

from __future__ import annotations

import json
import os
from datetime import datetime, timedelta

import pandas as pd

from sublake import jobs
from sublake.operators import runlog
from sublake.schemas import RAW_FIELDS

LOWER = {f.lower() for f in RAW_FIELDS}


def roots(data_dir):
    out = [f"{data_dir}/sf0.001", f"{data_dir}/sf0.01"]
    if os.path.isdir(f"{data_dir}/odd"):
        out.append(f"{data_dir}/odd")
    return out


def _load(text):
    """A parsed object, or None unless the text is exactly one JSON object."""
    try:
        v = json.loads(text, parse_int=lambda s: ("int", s), parse_float=lambda s: ("float", s))
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def _field(v):
    if v is None:
        return None
    if isinstance(v, tuple):
        return v[1]
    if isinstance(v, str):
        return v
    return "<other>"


def _id(v):
    if isinstance(v, tuple) and v[0] == "int" and -(2**63) <= int(v[1]) < 2**63:
        return int(v[1])
    return None


def expected_parse(root):
    topic = pd.read_parquet(f"{root}/topic_messages.parquet")
    out = {}
    for p, o, value in topic[["partition", "offset", "value"]].itertuples(index=False, name=None):
        text = bytes(value).decode("utf-8")
        if not text.strip(" \t\r\n"):
            continue
        obj = _load(text) or {}
        out[(p, o)] = tuple(_id(obj.get(f)) if f == "id" else _field(obj.get(f)) for f in RAW_FIELDS)
    return out


def test_parse_raw_json_matches_python_json(spark, data_dir):
    for root in roots(data_dir):
        exp = expected_parse(root)
        got = {(r["partition"], r["offset"]): tuple(r[f] for f in RAW_FIELDS)
               for r in jobs.parse_raw_json(spark, root).collect()}
        assert set(got) == set(exp)
        for k, e in exp.items():
            g = tuple("<other>" if (x is not None and y == "<other>") else x for x, y in zip(got[k], e))
            assert g == e, k


def test_json_line_diagnostics_matches_python(spark, data_dir):
    for root in roots(data_dir):
        topic = pd.read_parquet(f"{root}/topic_messages.parquet")
        exp = {}
        for p, o, value in topic[["partition", "offset", "value"]].itertuples(index=False, name=None):
            text = bytes(value).decode("utf-8")
            if not text.strip(" \t\r\n"):
                exp[(p, o)] = (("empty",), ())
                continue
            obj = _load(text)
            if obj is None:
                exp[(p, o)] = (("not_json",), ())
                continue
            extra = sorted({k for k in obj if k not in RAW_FIELDS})
            findings = []
            if any(k.lower() in LOWER for k in extra):
                findings.append("case_key")
            if any(k.lower() not in LOWER for k in extra):
                findings.append("unknown_key")
            if "id" in obj and obj["id"] is not None and _id(obj["id"]) is None:
                findings.append("mistyped_id")
            if findings:
                exp[(p, o)] = (tuple(findings), tuple(extra))
        got = {(r["partition"], r["offset"]): (tuple(r["findings"]), tuple(r["extra_keys"]))
               for r in jobs.json_line_diagnostics(spark, root).collect()}
        assert got == exp


def test_message_lag_profile(spark, data_dir):
    for root in roots(data_dir):
        topic = pd.read_parquet(f"{root}/topic_messages.parquet")
        rows = {}
        for ts, value in topic[["timestamp", "value"]].itertuples(index=False, name=None):
            text = bytes(value).decode("utf-8")
            if not text.strip(" \t\r\n"):
                continue
            obj = _load(text) or {}
            up = _field(obj.get("updatedAt"))
            lag = None
            if isinstance(up, str) and len(up) == 13 and up.isascii() and up.isdigit():
                lag = int((pd.Timestamp(ts) - pd.Timestamp(0)) // pd.Timedelta(milliseconds=1)) - int(up)
            rows.setdefault(pd.Timestamp(ts).date(), []).append(lag)
        got = {r["day"]: r for r in jobs.message_lag_profile(spark, root).collect()}
        assert set(got) == set(rows)
        for day, lags in rows.items():
            have = [x for x in lags if x is not None]
            r = got[day]
            assert r["messages"] == len(lags) and r["with_lag"] == len(have)
            if have:
                assert r["min_lag_ms"] == min(have) and r["max_lag_ms"] == max(have)
                assert abs(r["avg_lag_ms"] - sum(have) / len(have)) < 1e-6 * max(1, abs(r["avg_lag_ms"]))


def _runs(root):
    log = pd.read_parquet(f"{root}/run_log.parquet").drop_duplicates()
    return log.sort_values(["table_path", "run_id"])


def test_run_health_report(spark, data_dir):
    for root in roots(data_dir):
        raw_log = pd.read_parquet(f"{root}/run_log.parquet")
        log = _runs(root)
        got = {r["table_path"]: r for r in jobs.run_health_report(spark, root).collect()}
        for path, g in log.groupby("table_path"):
            r = got[path]
            ids = sorted(set(g["run_id"]))
            assert r["logged_runs"] == len(ids)
            assert r["missing_runs"] == (ids[-1] - ids[0] + 1) - len(ids)
            assert r["repeated_rows"] == (raw_log["table_path"] == path).sum() - len(ids)
            commits = list(g["committed_at"])
            assert r["backward_commits"] == sum(1 for a, b in zip(commits, commits[1:]) if b < a)
            assert r["empty_runs"] == (g["num_rows"] == 0).sum()
            assert r["unknown_rows"] == g["num_rows"].isna().sum()
            assert pd.Timestamp(r["last_commit"]) == g.iloc[-1]["committed_at"]


def test_schema_change_log(spark, data_dir):
    for root in roots(data_dir):
        log = _runs(root)
        exp = set()
        for path, g in log.groupby("table_path"):
            prev = None
            for run_id, committed, sj in g[["run_id", "committed_at", "schema_json"]].itertuples(index=False, name=None):
                now = {f["name"]: json.dumps(f["type"], separators=(",", ":")) if not isinstance(f["type"], str)
                       else f["type"] for f in json.loads(sj)["fields"]}
                if prev is None:
                    exp.add((path, run_id, tuple(sorted(now)), (), ()))
                else:
                    added = tuple(sorted(set(now) - set(prev)))
                    removed = tuple(sorted(set(prev) - set(now)))
                    retyped = tuple(sorted(k for k in now if k in prev and now[k] != prev[k]))
                    if added or removed or retyped:
                        exp.add((path, run_id, added, removed, retyped))
                prev = now
        got = {(r["table_path"], r["run_id"], tuple(r["added"]), tuple(r["removed"]), tuple(r["retyped"]))
               for r in jobs.schema_change_log(spark, root).collect()}
        assert got == exp


def test_gold_retention(spark, data_dir):
    for root in roots(data_dir):
        log = _runs(root)
        for as_of, hours in ((datetime(2018, 12, 26), 168), (datetime(2018, 12, 18, 12), 24)):
            exp = set()
            gold = log[log["table_path"].str.contains("/gold/") & (log["committed_at"] <= as_of)]
            for path, g in gold.groupby("table_path"):
                rows = list(g[["run_id", "committed_at"]].itertuples(index=False, name=None))
                for (run_id, _), (_, nxt) in zip(rows, rows[1:]):
                    if nxt < as_of - timedelta(hours=hours):
                        exp.add((path, run_id, pd.Timestamp(nxt)))
            from sublake.functions.times import utc

            t = utc(as_of.year, as_of.month, as_of.day, as_of.hour)
            got = {(r["table_path"], r["run_id"], pd.Timestamp(r["superseded_at"]))
                   for r in runlog.expired_runs(spark.read.parquet(f"{root}/run_log.parquet"), t, hours).collect()}
            assert got == exp
