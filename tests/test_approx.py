"""Approximate aggregates stay within their stated error of the exact answers."""

from __future__ import annotations

import datetime as dt


from groundseg.operators import telemetry
from tests.bronze_rows import bronze, record


def test_distinct_satellites_within_error(spark):
    # Made-up fleet: 3,000 satellites on one day, 40 on the next.
    rows = [record(f"S{i}", 0, "NOMINAL") for i in range(3000)] + [record(f"S{i}", 86400, "NOMINAL") for i in range(40)]
    got = {r.day: r.satellites for r in telemetry.approx_distinct_satellites(bronze(spark, rows)).collect()}
    assert abs(got[dt.date(2026, 3, 2)] - 3000) <= 0.15 * 3000
    assert abs(got[dt.date(2026, 3, 3)] - 40) <= 0.15 * 40


def test_cpu_quantiles_rank_within_one_percent(spark):
    temps = [float(i % 997) for i in range(5000)] + [float("nan")]
    rows = [record("S", i, "NOMINAL", cpu=t) for i, t in enumerate(temps)] + [record("S", 9999, None, cpu=1.0)]
    got = telemetry.approx_cpu_quantiles(bronze(spark, rows)).collect()
    assert [r.state for r in got] == ["NOMINAL"]
    values = sorted(t for t in temps if t == t)
    n = len(values)
    for q, v in ((0.05, got[0].p05), (0.5, got[0].p50), (0.95, got[0].p95)):
        lo = values[max(0, int((q - 0.01) * n))]
        hi = values[min(n - 1, int((q + 0.01) * n))]
        assert lo <= v <= hi and v in values
