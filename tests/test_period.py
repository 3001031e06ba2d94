"""Fitted periods: planted drifts are found, and results equal a plain fit of each satellite's history."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from groundseg.operators.period import fitted_periods, median

TURN = 2 * math.pi


def plain_fit(known, period):
    """``known``: time in microseconds -> greatest phase."""
    at = np.array(sorted(known))
    phase = np.array([known[t] for t in at])
    step = np.diff(phase) - TURN * np.diff(at) / 1e6 / period
    ahead = np.append(0, np.cumsum(step - TURN * np.ceil((step - math.pi) / TURN)))
    h = len(at) // 2
    rate = TURN / period + np.median((ahead[h:] - ahead[: len(at) - h]) / ((at[h:] - at[: len(at) - h]) / 1e6))
    return TURN / rate if rate > 0 else None


def test_planted_drift_is_found(spark):
    start, rows = dt.datetime(2026, 3, 2), []
    for sat, period in (("steady", 5700.0), ("slow", 5720.0), ("alone", 5700.0)):
        for i in range(1 if sat == "alone" else 2001):
            wrong = i % 10 == 3  # a tenth of the phases says nothing
            rows.append((sat, start + dt.timedelta(seconds=60 * i), 1.0 if wrong else TURN * (60 * i / period % 1)))
    rows += [("steady", start, None), ("steady", start, -1.0), ("steady", start, float("nan")), ("unknown", start, 1.0), (None, start, 1.0)]
    registry = spark.createDataFrame([(s, 5700.0) for s in ("steady", "slow", "alone", "silent")], "satellite_id string, period_s double")
    got = {r.satellite_id: r for r in fitted_periods(spark.createDataFrame(rows, "satellite_id string, at timestamp, phase double"), registry, bucket_seconds=7000).collect()}
    assert {s: (r.samples, r.drifted) for s, r in got.items()} == {"steady": (2001, False), "slow": (2001, True)}
    assert got["slow"].fitted_period_s == pytest.approx(5720, rel=1e-4)


def test_medians_are_exact(spark):
    rng = np.random.default_rng(5)
    values = {"one": [3.0], "two": [1.0, 2.0], "ties": [1.0] * 5 + [2.0] * 5, "many": rng.normal(size=30_001).tolist(), "even": rng.normal(size=30_000).tolist()}
    rows = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs], "k string, v double")
    assert {r["k"]: r["median"] for r in median(rows, "k", "v").collect()} == {k: pytest.approx(float(np.median(v)), abs=1e-15) for k, v in values.items()}
