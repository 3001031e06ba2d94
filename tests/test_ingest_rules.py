"""The ingest agrees, message by message, with a plain-Python reading of its rules.

The plain reading below parses each message with the standard library
(raw_decode, so text after a complete object is ignored) and applies the rules
for ids, event times, measurements and packet bytes directly.
"""

from __future__ import annotations

import base64
import binascii
import datetime as dt
import json
import math
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from groundseg.operators import ingest
from groundseg.sources.files import read_messages

ISO = re.compile(r"(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?", re.ASCII)
MEASURES = {
    "orbital": ["altitude_km", "latitude_deg", "longitude_deg", "velocity_km_s", "phase_rad"],
    "power": ["battery_v", "solar_w", "consumption_w"],
    "thermal": ["cpu_temp_c", "battery_temp_c", "structure_temp_c"],
}


def event_micros(text):
    m = ISO.fullmatch(text)
    if not m:
        return None
    base, frac, zone = m.groups()
    try:
        t = dt.datetime.fromisoformat(base).replace(tzinfo=dt.timezone.utc)
    except ValueError:
        return None
    us = int((frac[1:] + "000000")[:6]) if frac else 0
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        t -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return int(t.timestamp()) * 1_000_000 + us


def measurement(obj, struct, name, text):
    s = obj.get(struct)
    if not isinstance(s, dict):
        return "absent"
    v = s.get(name)
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    v = float(v)
    if math.isinf(v) and re.search(f'"{name}"' + r"\s*:\s*-?[0-9]", text):
        return None
    return v


def strict_b64(text):
    if text is None or not re.fullmatch(r"[A-Za-z0-9+/]*={0,2}", text):
        return None
    body = text.rstrip("=")
    pad = len(text) - len(body)
    if len(body) % 4 == 1 or (pad and (len(body) + pad) % 4):
        return None
    try:
        return base64.b64decode(body + "=" * (-len(body) % 4))
    except binascii.Error:
        return None


def expected(value):
    if value is None or len(value) == 0:
        return "null_value", None
    try:
        text = value.decode("utf-8")
        obj, _ = json.JSONDecoder().raw_decode(text.lstrip())
    except ValueError:
        return "not_json_object", None
    if not isinstance(obj, dict):
        return "not_json_object", None
    sid = obj.get("satellite_id")
    if isinstance(sid, (int, float)) and not isinstance(sid, bool):
        sid = str(sid)
    if sid is None:
        return "missing_id", None
    ts = obj.get("timestamp_utc")
    if ts is None:
        return "missing_time", None
    us = event_micros(ts) if isinstance(ts, str) else None
    if us is None:
        return "bad_time", None
    packets = obj.get("payload_packets")
    raw = None if not isinstance(packets, list) else [
        strict_b64(p.get("raw_b64")) if isinstance(p, dict) and isinstance(p.get("raw_b64"), str) else None
        for p in packets
    ]
    measures = {(s, n): measurement(obj, s, n, text) for s, names in MEASURES.items() for n in names}
    return None, (sid, us, measures, raw)


def _same_number(a, b):
    if a is None or b is None:
        return a is None and b is None
    return (math.isnan(a) and math.isnan(b)) or a == b


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_matches_plain_reading(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    sql = 'SELECT "partition", "offset", value FROM read_parquet(?)'
    rows = duckdb.execute(sql, [f"{folder}/telemetry_messages.parquet"]).fetchall()
    want = {(p, o): expected(v) for p, o, v in rows}
    raw = read_messages(spark, folder)
    reasons = {(r.partition, r.offset): r.reason for r in ingest.quarantine(raw).collect()}
    kept = {
        (r.partition, r.offset): r
        for r in ingest.to_bronze(raw, keep_routing=True).withColumn("us", F.unix_micros("timestamp_utc")).collect()
    }
    for k, (reason, exp) in want.items():
        if reason is not None:
            assert reasons.get(k) == reason and k not in kept, k
            continue
        r = kept[k]
        sid, us, measures, raw_bytes = exp
        assert (r.satellite_id, r.us) == (sid, us), k
        for (s, n), v in measures.items():
            got = None if r[s] is None else r[s][n]
            assert _same_number(got, None if v == "absent" else v), (k, s, n, got, v)
        if raw_bytes is None:
            assert r.payload_packets is None or all(p.raw_data is None for p in r.payload_packets), k
        else:
            assert [None if p.raw_data is None else bytes(p.raw_data) for p in r.payload_packets] == raw_bytes, k


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_event_keys_keep_what_ingest_keeps(spark, data_root, scale):
    raw = read_messages(spark, f"{data_root}/{scale}")
    keys = ingest.event_keys(raw).transform(ingest.filter_required)
    full = ingest.to_bronze(raw, keep_routing=True)
    cols = ["partition", "offset", "satellite_id", "timestamp_utc"]
    a = sorted(tuple(r) for r in keys.select(*cols).collect())
    b = sorted(tuple(r) for r in full.select(*cols).collect())
    assert a == b


def test_fields_of_another_type_are_null(spark):
    values = ["true", "[1]", '{"a":1}', "42", '"true"', '"5"', '"[x"']
    rows = [(f'{{"satellite_id": {v}, "state": {v}, "timestamp_utc": "2026-04-01T12:00:00Z"}}'.encode(), i) for i, v in enumerate(values)]
    raw = spark.createDataFrame(rows, "value binary, offset long").selectExpr("value", "'t' as topic", "0 as partition", "offset", "timestamp'2026-04-01' as timestamp", "value as key")
    got = {r["offset"]: (r["satellite_id"], r["state"]) for r in ingest.parse_envelope(raw).collect()}
    assert got == {0: (None, None), 1: (None, None), 2: (None, None), 3: ("42", None), 4: ("true", "true"), 5: ("5", "5"), 6: ("[x", "[x")}
    assert {r["offset"] for r in ingest.quarantine(raw).collect()} == {0, 1, 2}


def test_numbers_and_packets_keep_their_json_type(spark):
    """Quoted numbers, overflow and wrongly typed packet fields are null, whatever else the message holds."""
    power = ['"NaN"', "NaN", '"Infinity"', "Infinity", "-Infinity", "1e999", "1" * 400, '"5"', "5", "1e100"]
    want = [None, "nan", None, math.inf, -math.inf, None, None, None, 5.0, 1e100]
    values = [f'{{"other": {{"battery_v": 5, "x": 1e999}}, "power": {{"battery_v": {v}, "solar_w": 1.5}}}}' for v in power]
    packets = '{"payload_packets": [{"apid": 1, "packet_type": 5, "raw_b64": 1234}, null, {"packet_type": "5", "raw_b64": "1234"}, {"packet_type": [1], "raw_b64": true}, {"packet_type": "TM", "raw_b64": {"a": 1}}]}'
    rows = [(v.encode(), i) for i, v in enumerate([*values, packets])]
    raw = spark.createDataFrame(rows, "value binary, offset long").selectExpr("value", "'t' as topic", "0 as partition", "offset", "timestamp'2026-04-01' as timestamp", "value as key")
    got = {r["offset"]: r for r in ingest.parse_envelope(raw).collect()}
    found = [got[i].power.battery_v for i in range(len(power))]
    assert ["nan" if v is not None and math.isnan(v) else v for v in found] == want
    assert all(got[i].power.solar_w == 1.5 for i in range(len(power)))
    assert [(p.apid, p.packet_type, p.raw_b64) for p in got[len(power)].payload_packets] == [(1, None, None), (None, None, None), (None, "5", "1234"), (None, None, None), (None, "TM", None)]
