"""Ground track and orbit zones against worked examples."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

# phase, latitude, longitude, zone (worked out for 53 degrees inclination)
GOLDEN = [
    (0.0, 0.0, 0.0, "downlink"),
    (0.05, 2.2876, 1.725, "downlink"),
    (1.0, 42.2238, 43.1454, "neither"),
    (2.5, 28.5523, 155.7928, "eclipse"),
    (4.0, -37.1864, -145.1314, "eclipse"),
    (6.2, -3.8048, -2.8726, "downlink"),
]


def test_downlink_forecast_matches_stepping(spark):
    import datetime as dt

    from groundseg.operators.orbit import downlink_windows

    t0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    # Made-up latest positions: one inside a window, one just before, one with no phase.
    latest = spark.createDataFrame(
        [("A", t0, 6.25), ("B", t0, 3.0), ("C", t0, None)], "satellite_id string, timestamp_utc timestamp, phase_rad double"
    )
    registry = spark.createDataFrame([("A", 5760.0), ("B", 6000.0), ("C", 5000.0)], "satellite_id string, period_s double")
    t0_us = int(t0.timestamp() * 1_000_000)
    got = (
        downlink_windows(latest, registry, horizon_h=6)
        .select("satellite_id", "n", F.unix_micros("start_ts").alias("s"), F.unix_micros("end_ts").alias("e"))
        .orderBy("satellite_id", "n")
        .collect()
    )
    for sat, phi0, period in (("A", 6.25, 5760.0), ("B", 3.0, 6000.0)):
        windows, inside, start = [], False, None
        step = 0.01
        for i in range(int(6 * 3600 / step) + int(period / step)):
            t = i * step
            p = (phi0 + 2 * math.pi * t / period) % (2 * math.pi)
            now = p < 0.1 or p > 2 * math.pi - 0.1
            if now and not inside:
                start = t
            if inside and not now:
                windows.append((start, t))
            inside = now
        windows = [w for w in windows if w[0] <= 6 * 3600]
        mine = [r for r in got if r.satellite_id == sat]
        assert [r.n for r in mine] == list(range(1, len(windows) + 1))
        for r, (s, e) in zip(mine, windows):
            assert (r.s - t0_us) / 1e6 == pytest.approx(s, abs=0.02)
            assert (r.e - t0_us) / 1e6 == pytest.approx(e, abs=0.02)
    assert not [r for r in got if r.satellite_id == "C"]
