"""The ingest chain on hand-made messages, including malformed ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from groundseg.operators import ingest

UTC = dt.timezone.utc

# Messages made up for the test: valid records and the kinds of damage a log carries.
GOOD = ('{"satellite_id": "SAT-1", "satellite_name": "Test bird", "timestamp_utc": "2026-04-01T12:00:00+00:00", '
        '"state": "NOMINAL", "orbital": {"altitude_km": 701.5, "latitude_deg": -8.25, "longitude_deg": 120.75, '
        '"velocity_km_s": 7.5, "phase_rad": 0.5}, "power": {"battery_v": 26.5, "solar_w": 88.0, '
        '"consumption_w": 61.25}, "thermal": {"cpu_temp_c": 19.0, "battery_temp_c": 11.5, "structure_temp_c": -17.75}, '
        '"payload_packets": [{"apid": 100, "sequence_count": 777, "packet_type": "TM", "cds_day": 11511, "cds_ms": 54245000, '
        '"raw_b64": "CGTDCQAFLPcDO7aI"}, null]}')
MESSAGES = [
    (0, GOOD),
    (1, '{"satellite_id": "SAT-1", "timestamp_utc": "2026-04-01T19:00:00+07:00"} trailing text'),
    (2, '{"satellite_id": 42, "timestamp_utc": "2026-04-01T12:00:00Z", "orbital": {"altitude_km": "high", '
        '"latitude_deg": 1e400, "longitude_deg": Infinity, "phase_rad": NaN}}'),
    (3, '{"satellite_id": "SAT-1", "timestamp_utc": "2026-04-01T12:00:00.1234567"}'),
    (4, '{"satellite_id": "SAT-1", "timesta'),
    (5, None),
    (6, ""),
    (7, "[1, 2]"),
    (8, '{"Satellite_ID": "SAT-1", "timestamp_utc": "2026-04-01T12:00:00Z"}'),
    (9, '{"satellite_id": "SAT-1"}'),
    (10, '{"satellite_id": "SAT-1", "timestamp_utc": null}'),
    (11, '{"satellite_id": "SAT-1", "timestamp_utc": "12:00:00"}'),
    (12, '{"satellite_id": "SAT-1", "timestamp_utc": "2026"}'),
    (13, '{"satellite_id": "SAT-1", "timestamp_utc": "2026-02-30T12:00:00Z"}'),
    (14, '{"satellite_id": "", "timestamp_utc": "2026-04-01T12:00:00-05:00", '
         '"payload_packets": [{"apid": 99999999999, "raw_b64": "YQ="}, {"apid": 1, "raw_b64": "YQ"}]}'),
    (15, "null"),
]


@pytest.fixture(scope="module")
def raw(spark):
    rows = [(b"k", v.encode() if v is not None else None, "t", 0, o, dt.datetime(2026, 4, 1, 12, 1, tzinfo=UTC), 0)
            for o, v in MESSAGES]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, "
                                       "timestamp timestamp, timestampType int")


def test_kept_rows(raw):
    rows = {r.offset: r for r in ingest.to_bronze(raw, keep_routing=True).collect()}
    assert sorted(rows) == [0, 1, 2, 3, 14]
    assert rows[0].payload_packets[0].raw_data == bytes.fromhex("0864c30900052cf7033bb688")
    assert rows[0].payload_packets[1] is not None and rows[0].payload_packets[1].apid is None
    assert rows[2].satellite_id == "42"
    o = rows[2].orbital
    assert o.altitude_km is None and o.latitude_deg is None and o.longitude_deg == float("inf")
    assert o.phase_rad != o.phase_rad
    assert rows[14].satellite_id == ""
    p = rows[14].payload_packets
    assert p[0].apid is None and p[0].raw_data is None and p[1].raw_data == b"a"


def test_event_time_is_utc_instant(raw):
    rows = {r.offset: r for r in ingest.to_bronze(raw, keep_routing=True)
            .select("offset", F.unix_micros("timestamp_utc").alias("us")).collect()}
    noon = int(dt.datetime(2026, 4, 1, 12, tzinfo=UTC).timestamp() * 1_000_000)
    assert rows[0].us == noon and rows[1].us == noon and rows[2].us == noon
    assert rows[3].us == noon + 123456
    assert rows[14].us == noon + 5 * 3600 * 1_000_000


def test_quarantine_reasons(raw):
    got = {r.offset: r.reason for r in ingest.quarantine(raw).collect()}
    assert got == {4: "not_json_object", 5: "null_value", 6: "null_value", 7: "not_json_object",
                   8: "missing_id", 9: "missing_time", 10: "missing_time", 11: "bad_time", 12: "bad_time",
                   13: "bad_time", 15: "not_json_object"}


def test_parse_keeps_every_message(raw):
    parsed = ingest.parse_envelope(raw)
    assert parsed.count() == len(MESSAGES)
    assert parsed.columns[-4:] == ["topic", "partition", "offset", "kafka_timestamp"]


def test_ingest_has_no_shuffle_and_one_parse(raw):
    plan = ingest.to_bronze(raw)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert plan.count("from_json(StructField(satellite_id,StringType,true), StructField(satellite_name") == 1
