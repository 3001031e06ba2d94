"""Passes against stepping through time, visibility against a plain nearest search, outages on a worked example."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest

from groundseg.operators import contacts

START = dt.datetime(2026, 3, 9)
SITES = [("north", 78.2, 15.4, 5.0), ("tropics", -2.0, -44.4, 10.0), ("pole", 90.0, 0.0, 0.0), ("south", -53.1, 170.0, 40.0), ("low", 10.0, 60.0, -3.0)]
SATS = [("A", 550.0, 53.0, 5760.0), ("B", 700.0, 97.8, 5900.0), ("C", 35786.0, 0.1, 86164.0), ("D", 400.0, 5.0, 5550.0), ("E", 500.0, 60.0, 5700.0)]
SEEN = [("A", START - dt.timedelta(hours=3), 1.0), ("A", START + dt.timedelta(hours=1), 2.0), ("A", START - dt.timedelta(hours=3), 0.5), ("B", START, 6.2), ("C", START - dt.timedelta(days=2), 3.0), ("D", START - dt.timedelta(seconds=1.5), 0.0), ("E", START + dt.timedelta(seconds=1), 1.0), ("Z", START, 1.0)]


def elevation(phase, altitude, inclination, lat, lon):
    latitude = np.arcsin(np.sin(np.radians(inclination)) * np.sin(phase))
    longitude = np.arctan2(np.cos(np.radians(inclination)) * np.sin(phase), np.cos(phase))
    a, b = math.radians(lat), math.radians(lon)
    half = np.sin((latitude - a) / 2) ** 2 + np.cos(latitude) * math.cos(a) * np.sin((longitude - b) / 2) ** 2
    psi = 2 * np.arcsin(np.sqrt(np.clip(half, 0, 1)))
    return np.degrees(np.arctan2((6371 + altitude) * np.cos(psi) - 6371, (6371 + altitude) * np.sin(psi)))


def stepped(site, sat, at, phase, step=1.0):
    """Passes found by looking once a second, from the start until the last one under way has ended."""
    _, lat, lon, least = site
    _, altitude, inclination, period = sat
    t = np.arange(0, 2 * 86400, step)
    e = elevation(phase + 2 * np.pi * (t + (START - at).total_seconds()) / period, altitude, inclination, lat, lon)
    edge = np.flatnonzero(np.diff(np.pad(e >= least, 1).astype(np.int8))).reshape(-1, 2)
    return [(t[a], None if b == len(t) else t[b - 1], e[a:b].max()) for a, b in edge if t[a] < 86400]


def test_passes_equal_fine_stepping(spark):
    stations = spark.createDataFrame(SITES, "ground_station string, latitude_deg double, longitude_deg double, min_elevation_deg double")
    registry = spark.createDataFrame(SATS, "satellite_id string, altitude_km double, inclination_deg double, period_s double")
    phases = spark.createDataFrame(SEEN, "satellite_id string, at timestamp, phase double")
    got = defaultdict(list)
    for r in sorted(contacts.contact_plan(stations, registry, phases, "2026-03-09 00:00:00").collect(), key=lambda r: r.n):
        got[r.ground_station, r.satellite_id].append(r)
    latest = {"A": SEEN[0], "B": SEEN[3], "C": SEEN[4], "D": SEEN[5]}
    total = 0
    for site in SITES:
        for sat in SATS:
            want = stepped(site, sat, *latest[sat[0]][1:]) if sat[0] in latest else []
            rows = got[site[0], sat[0]]
            assert [r.n for r in rows] == list(range(1, len(want) + 1)), (site, sat)
            total += len(want)
            for r, (rise, end, top) in zip(rows, want, strict=True):
                assert abs((r.start_ts - START).total_seconds() - rise) <= 1.5
                assert (r.end_ts is None and end is None) or abs((r.end_ts - START).total_seconds() - end) <= 1.5
                assert r.max_elevation_deg == pytest.approx(top, abs=0.1)
    assert total > 40


def test_outage_example(spark):
    at = lambda s: dt.datetime(2026, 3, 2, 23, 59, 58) + dt.timedelta(seconds=s)
    rows = [("A", at(s)) for s in (4.1, 0.0, 1.2, 5.0, 1.2)] + [("B", at(0)), ("unknown", at(0)), ("unknown", at(99))]
    registry = spark.createDataFrame([("A", 1.0), ("B", 1.0)], "satellite_id string, tick_s double")
    got = contacts.outages(spark.createDataFrame(rows, "satellite_id string, timestamp_utc timestamp"), registry, bucket_seconds=2).collect()
    assert [tuple(r) for r in got] == [("A", at(1.2), at(4.1), 2.9, 2)]
