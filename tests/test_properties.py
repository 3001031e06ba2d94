"""Round-trip properties over generated rows: packets and wire JSON come back unchanged."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from groundseg.operators import ingest, packets, wire
from groundseg.schemas import BRONZE
from tests.compare import same_rows, spark_rows

UTC = dt.timezone.utc
EPOCH = dt.datetime(2000, 1, 1, 12, tzinfo=UTC)
times = st.datetimes(min_value=dt.datetime(2000, 1, 2), max_value=dt.datetime(2170, 1, 1)).map(
    lambda t: t.replace(tzinfo=UTC)
)
SLOW = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck), database=None, phases=[Phase.generate])


@SLOW
@given(st.lists(st.tuples(st.integers(-5000, 5000), st.integers(-40000, 40000), times,
                          st.one_of(st.none(), st.binary(max_size=40))), min_size=1, max_size=30))
def test_decode_undoes_encode(spark, reqs):
    rows = [(i, a, s, t, u) for i, (a, s, t, u) in enumerate(reqs)]
    df = spark.createDataFrame(rows, "request_id long, apid int, sequence_count int, timestamp timestamp, user_data binary")
    enc = packets.encode_packets(df)
    h = packets.header_fields("raw_data")
    got = enc.select("request_id", "raw_data", *[h[k].alias(k) for k in ("apid", "sequence_count", "cds_day", "cds_ms", "user_data")],
                     packets.reject_reason("raw_data").alias("why")).collect()
    for r in got:
        i, a, s, t, u = rows[r.request_id]
        if r.raw_data is None:
            continue
        ms = (t - EPOCH) // dt.timedelta(milliseconds=1)
        assert r.why is None
        assert (r.apid, r.sequence_count) == (a & 0x7FF, s & 0x3FFF)
        assert (r.cds_day, r.cds_ms) == (ms // 86_400_000, ms % 86_400_000)
        assert bytes(r.user_data) == (u or b"")


measure = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True, width=64))
text = st.one_of(st.none(), st.text(max_size=12))
# Stored packets are never null elements: the ingest turns a null element into a struct of nulls.
packet = st.tuples(st.one_of(st.none(), st.integers(0, 2047)), st.integers(0, 16383), st.just("TM"),
                   st.integers(0, 65535), st.integers(0, 86_399_999), st.one_of(st.none(), st.binary(max_size=20)))
record = st.tuples(
    st.text(min_size=0, max_size=10), text, times, text,
    st.one_of(st.none(), st.tuples(measure, measure, measure, measure, measure)),
    st.one_of(st.none(), st.tuples(measure, measure, measure)),
    st.one_of(st.none(), st.tuples(measure, measure, measure)),
    st.one_of(st.none(), st.lists(packet, max_size=3)),
)


@SLOW
@given(st.lists(record, min_size=1, max_size=25))
def test_wire_json_round_trip(spark, recs):
    bronze = spark.createDataFrame(recs, BRONZE)
    msgs = bronze.select(
        wire.wire_json(bronze).cast("binary").alias("value"), F.lit("t").alias("topic"), F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"),
    )
    back = ingest.to_bronze(msgs)
    ok, msg = same_rows(spark_rows(back), spark_rows(bronze))
    assert ok, msg
