"""Packet jobs agree with a plain-Python reading of the frame layout on the test tables."""

from __future__ import annotations

import struct
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from groundseg.plans import telemetry
from tests.compare import _norm

EPOCH_US = 946_728_000_000_000


def header(b):
    if b is None:
        return None
    n = len(b)
    w0 = struct.unpack(">H", b[0:2])[0] if n >= 2 else None
    w1 = struct.unpack(">H", b[2:4])[0] if n >= 4 else None
    return {
        "version": None if w0 is None else w0 >> 13,
        "sec": None if w0 is None else (w0 >> 11) & 1,
        "apid": None if w0 is None else w0 & 0x7FF,
        "seq": None if w1 is None else w1 & 0x3FFF,
        "len": struct.unpack(">H", b[4:6])[0] if n >= 6 else None,
        "day": struct.unpack(">H", b[6:8])[0] if n >= 8 else None,
        "ms": struct.unpack(">I", b[8:12])[0] if n >= 12 else None,
        "data": b[12:] if n >= 12 else None,
    }


def reason(b):
    if b is None:
        return "null"
    if len(b) == 0:
        return "empty"
    if len(b) < 12:
        return "short"
    h = header(b)
    if h["len"] + 7 != len(b):
        return "length_mismatch"
    if h["version"] != 0:
        return "bad_version"
    if h["sec"] != 1:
        return "no_secondary_header"
    if h["ms"] >= 86_400_000:
        return "bad_ms"
    return None


def utf8(b):
    try:
        return b.decode("utf-8")
    except UnicodeDecodeError:
        return None


def fetch(folder, sql):
    return duckdb.execute(sql.replace("TABLE", "read_parquet(?)"), [folder]).fetchall()


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def _distinct_bronze(folder):
    sql = "SELECT DISTINCT * FROM TABLE"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    return con.execute(sql.replace("TABLE", "read_parquet(?)"), [f"{folder}/telemetry_bronze.parquet"]).fetchall()


def test_bronze_packet_reports(spark, folder):
    rows = _distinct_bronze(folder)
    targets, sats = Counter(), defaultdict(set)
    science, reconcile = Counter(), Counter()
    for sid, _name, ts, state, _o, _p, _t, pkts in rows:
        us = int(ts.timestamp()) * 1_000_000 + ts.microsecond
        pkts = pkts or []
        for p in pkts:
            raw = p["raw_data"]
            if p["apid"] == 101 and raw is not None:
                text = utf8(bytes(raw)[12:])
                if text is not None and not text.startswith("DOWNLINK:"):
                    targets[text] += 1
                    sats[text].add(sid)
            if p["apid"] == 102 and raw is not None and len(raw) == 16:
                h = header(bytes(raw))
                t = EPOCH_US + h["day"] * 86_400_000_000 + h["ms"] * 1000
                science[(sid, us, p["sequence_count"], t, _norm(struct.unpack(">f", bytes(raw)[12:16])[0]))] += 1
        if state == "DOWNLINK_PASS":
            hk = next((p for p in pkts if p["apid"] == 100), None)
            dl = next((p for p in pkts if p["apid"] == 101), None)
            hk_data = bytes(hk["raw_data"])[12:] if hk and hk["raw_data"] is not None else None
            hk_count = struct.unpack(">H", hk_data)[0] if hk_data is not None and len(hk_data) == 2 else None
            text = utf8(bytes(dl["raw_data"])[12:]) if dl and dl["raw_data"] is not None else None
            ok_text = text is not None and text.startswith("DOWNLINK:") and text[9:].isdigit() and text[9:].isascii()
            dl_count = int(text[9:]) if ok_text else None
            ok = None if hk_count is None or dl_count is None else hk_count == dl_count
            reconcile[(sid, us, hk_count, dl_count, ok)] += 1
    got_t = {r.target: (r.captures, r.satellites) for r in telemetry.observation_target_counts(spark, folder).collect()}
    assert got_t == {k: (v, len(sats[k])) for k, v in targets.items()}
    got_s = Counter(
        (r.satellite_id, r.us, r.sequence_count, r.pt, _norm(r.reading))
        for r in telemetry.science_readings(spark, folder)
        .select("*", F.unix_micros("timestamp_utc").alias("us"), F.unix_micros("packet_time").alias("pt")).collect()
    )
    assert got_s == science
    got_r = Counter(
        (r.satellite_id, r.us, r.hk_count, r.downlink_count, r.ok)
        for r in telemetry.downlink_image_reconcile(spark, folder)
        .select("*", F.unix_micros("timestamp_utc").alias("us")).collect()
    )
    assert got_r == reconcile
