"""The range-chunked ordered scan equals a plain per-key scan."""

from __future__ import annotations

import random

import pandas as pd
import pytest

from sublake.operators.sequence import scan_by_key


@pytest.mark.parametrize("chunks", [1, 7, 32])
def test_scan_matches_pandas_with_a_hot_key(spark, chunks):
    rng = random.Random(11)
    rows = []
    # One key holds most rows; a few keys have one or two; each key has one NULL sort value.
    for key, n in (("hot", 600), ("a", 1), ("b", 2), ("c", 15)):
        values = rng.sample(range(100_000), n)
        for i, v in enumerate(values):
            rows.append((key, None if i == 0 else v, rng.randint(0, 9)))
    df = spark.createDataFrame(rows, "k string, t long, x long")
    got = scan_by_key(df, "k", ["t"], prev_cols=("x",), next_cols=("t",), running_sums=("x",), chunks=chunks)
    out = {(r["k"], r["t"]): r for r in got.collect()}
    assert len(out) == len(rows)
    pdf = pd.DataFrame(rows, columns=["k", "t", "x"])
    pdf["_null"] = pdf["t"].notna()
    pdf = pdf.sort_values(["k", "_null", "t"], kind="mergesort")
    for key, g in pdf.groupby("k", sort=False):
        ts = [None if pd.isna(v) else int(v) for v in g["t"]]
        xs = list(g["x"])
        total = 0
        for i, (t, x) in enumerate(zip(ts, xs)):
            total += x
            r = out[(key, t)]
            assert (r["_prev"] is None) == (i == 0)
            if i > 0:
                assert r["_prev"]["x"] == xs[i - 1]
            if i + 1 < len(ts):
                assert r["_next"]["t"] == ts[i + 1]
            else:
                assert r["_next"] is None
            assert r["_run_x"] == total
