"""Mined negatives against scoring every row, on made-up vectors with copies, zeros and odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sublake.llm import hard_negatives as hn

VECTORS = "vec_id long, label int, embedding array<double>, rank string"


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 12))
    made = [(centres[i % 6] + rng.normal(scale=0.15, size=12)) * rng.choice([0.05, 1, 1, 3]) for i in range(400)]
    made += [made[10]] * 60 + [np.zeros(12)] * 5 + [-v for v in made[:20]]
    out = [(i * 5, int(rng.integers(0, 4)), v.tolist(), "") for i, v in enumerate(made)]
    odd = [(None, 1, [1.0] * 12, ""), (9001, None, [1.0] * 12, ""), (9000, 1, None, ""), (9010, 1, [None] * 12, ""), (9020, 1, [float("inf")] * 12, ""), (9030, 1, [float("nan")], ""), (9040, 2, [2.0], ""), (9050, 3, [], "")]
    return out + odd


def scored(rows, every, k, n, low, high):
    """Every anchor's negatives, from the scores of all rows."""
    good = [(i, lab, v) for i, lab, v, _ in rows if None not in (i, lab, v) and all(x is not None and np.isfinite(x) for x in v)]
    ids, labels = np.array([g[0] for g in good]), np.array([g[1] for g in good])
    x = np.floor(256 * np.array([[*v, *[0.0] * (12 - len(v))] for _, _, v in good])).astype(np.int64)
    out = set()
    for a in np.flatnonzero(ids % every == 0):
        s = x @ x[a]
        order = np.lexsort((ids, -s))
        for p in [j for j in order if labels[j] == labels[a] and j != a][:k]:
            fit = [j for j in order if labels[j] != labels[a] and low * s[p] <= 100 * s[j] <= high * s[p]][:n]
            out |= {(int(ids[a]), int(ids[p]), r, int(ids[j]), int(s[p]), int(s[j])) for r, j in enumerate(fit, 1)}
    return out


@pytest.mark.parametrize("small_parts", [False, True])
def test_mined_rows_equal_scoring_everything(spark, rows, monkeypatch, small_parts):
    if small_parts:
        monkeypatch.setattr(hn, "SHARD_ROWS", 150)
        monkeypatch.setattr(hn, "ANCHORS_TOGETHER", 20)
    vectors = spark.createDataFrame(rows, VECTORS).repartition(4)
    mined = hn.mine_hard_negatives(vectors, F.col("id") % 20 == 0, 3, 4, 30, 90).collect()
    want = scored(rows, 20, 3, 4, 30, 90)
    assert len(mined) == len(want) and {tuple(r) for r in mined} == want
    assert hn.mine_hard_negatives(vectors.limit(0), F.col("id") % 20 == 0).count() == 0


def test_ranges_rule_out_rows_but_none_that_count(rows):
    good = [v for _, _, v, _ in rows[:400]]
    x = np.floor(256 * np.array(good))
    lengths = np.sqrt((x * x).sum(axis=1))
    longest = np.argsort(-lengths)[:250]
    bucket = hn.Bucket(x[longest], np.arange(250), np.zeros(250), lengths[longest])
    needed = np.sort(x @ x.T, axis=1)[:, -5]
    whole, left = bucket.feasible(x, lengths, needed)
    assert len(left) > 50
    for a, found in left:
        assert set(np.flatnonzero(bucket.vectors @ x[a] >= needed[a])) <= set(found.tolist())
    for a in set(range(400)) - set(whole.tolist()) - {a for a, _ in left}:
        assert (bucket.vectors @ x[a] < needed[a]).all()
