"""Recovered telemetry and reported fields against plain readings of the messages."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from groundseg.operators import ingest, recovery
from groundseg.schemas import BRONZE_COLUMNS, BRONZE_DDL
from groundseg.sources import loads
from groundseg.sources.files import read_messages
from tests.compare import same_rows, spark_rows


def log(spark, messages):
    rows = [(k, v if isinstance(v, bytes) else json.dumps(v).encode(), i) for i, (k, v) in enumerate(messages)]
    return spark.createDataFrame(rows, "key binary, value binary, offset long").selectExpr("key", "value", "'t' topic", "0 partition", "offset", "timestamp'2026-04-01' + make_dt_interval(0, 0, int(offset)) timestamp")


def test_gaps_are_filled_from_key_and_packets(spark):
    packets = [{"cds_day": None, "cds_ms": 5}, {"cds_day": 1, "cds_ms": 1500}, {"cds_day": 2, "cds_ms": 0}]
    at, packet_at = "2026-04-01T12:00:00Z", dt.datetime(2000, 1, 2, 12, 0, 1, 500000)
    stated = dt.datetime(2026, 4, 1, 12)
    raw = log(spark, [
        (b"K", {"timestamp_utc": at}),
        (b"K", {"satellite_id": "S", "payload_packets": packets}),
        (b"K", {"satellite_id": "S", "timestamp_utc": "junk", "payload_packets": packets}),
        (b"K", {"payload_packets": packets, "state": "NOMINAL"}),
        (None, {"timestamp_utc": at}),
        (b"\xff", {"timestamp_utc": at}),
        (b"K", {"satellite_id": "S", "payload_packets": packets[:1]}),
        (b"K", b"not json"),
        (b"K", {"satellite_id": "S", "timestamp_utc": at}),
        (b"K", {"satellite_id": "S", "payload_packets": [{"cds_day": 2**31 - 1, "cds_ms": 0}, packets[1]]}),
    ])
    got = recovery.completed(ingest.quarantine(raw)).collect()
    assert sorted((r["offset"], r.id_filled, r.time_filled, r.satellite_id, r.timestamp_utc) for r in got) == [
        (0, True, False, "K", stated), (1, False, True, "S", packet_at), (2, False, True, "S", packet_at), (3, True, True, "K", packet_at)
    ]


@pytest.mark.parametrize("stops_at", [0, 1, 2])
def test_stopped_recovery_is_completed_once(spark, data_root, monkeypatch, stops_at):
    dropped = ingest.quarantine(read_messages(spark, f"{data_root}/odd"))
    want = recovery.completed(dropped)
    quarantine, ledger, bronze = (f"recovery.{t}_{stops_at}" for t in ("quarantine", "ledger", "bronze"))
    for table, ddl, time_col in ((quarantine, recovery.QUARANTINE_DDL, "kafka_timestamp"), (ledger, recovery.RECOVERED_DDL, "timestamp_utc"), (bronze, BRONZE_DDL, "timestamp_utc")):
        loads.create_table(spark, table, ddl, time_col)
    loads.append(dropped, quarantine)
    real, calls = loads._record, []

    def stops(*args):
        calls.append(args)
        if len(calls) == stops_at + 1:
            raise RuntimeError("stopped before a step was recorded")
        real(*args)

    with monkeypatch.context() as m:
        m.setattr(loads, "_record", stops)
        with pytest.raises(RuntimeError):
            recovery.recover(spark, quarantine, ledger, bronze)
    loads.compact(spark, quarantine)
    for _ in range(2):
        recovery.recover(spark, quarantine, ledger, bronze)
    ok, message = same_rows(spark_rows(loads.scan(spark, bronze)), spark_rows(want.select(BRONZE_COLUMNS)))
    assert ok, message
    positions = lambda d: {(r.partition, r.offset) for r in d.select("partition", "offset").collect()}
    assert positions(loads.scan(spark, quarantine)) == positions(dropped) - positions(want)
    assert loads.scan(spark, quarantine).count() + want.count() == dropped.count()
