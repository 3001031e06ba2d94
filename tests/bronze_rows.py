"""Building small bronze tables for tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from groundseg.schemas import BRONZE

T0 = dt.datetime(2026, 3, 2, 0, 0, tzinfo=dt.timezone.utc)


def packet(apid, seq=0, raw=None):
    return (apid, seq, "TM", 0, 0, raw)


def record(sat, second, state, phase=1.0, battery=28.0, solar=150.0, load=90.0, cpu=38.0, bt=22.0, st=-5.0,
           packets=None, alt=550.0):
    return (
        sat, f"Name-{sat}", T0 + dt.timedelta(seconds=second), state,
        (alt, 0.0, 0.0, 7.59, phase), (battery, solar, load), (cpu, bt, st), packets,
    )


def bronze(spark, rows):
    return spark.createDataFrame(rows, BRONZE)
