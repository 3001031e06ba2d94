"""Schemas of the message envelope, the wire JSON, the bronze table and weather.

Every field is nullable: only the ingest filter enforces required fields.  The
wire and bronze forms differ in two places: ``timestamp_utc`` is ISO-8601 text
on the wire and a timestamp in the table, and each packet's base64
``raw_b64`` text becomes binary ``raw_data``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _doubles(*names: str) -> StructType:
    return StructType([StructField(n, DoubleType()) for n in names])


ORBITAL = _doubles("altitude_km", "latitude_deg", "longitude_deg", "velocity_km_s", "phase_rad")
POWER = _doubles("battery_v", "solar_w", "consumption_w")
THERMAL = _doubles("cpu_temp_c", "battery_temp_c", "structure_temp_c")

#: Names of the three measurement structs and their fields, in schema order.
MEASUREMENT_STRUCTS = {
    "orbital": [f.name for f in ORBITAL.fields],
    "power": [f.name for f in POWER.fields],
    "thermal": [f.name for f in THERMAL.fields],
}

_PACKET_HEAD = [
    StructField("apid", IntegerType()),
    StructField("sequence_count", IntegerType()),
    StructField("packet_type", StringType()),
    StructField("cds_day", IntegerType()),
    StructField("cds_ms", IntegerType()),
]
PACKET_WIRE = StructType(_PACKET_HEAD + [StructField("raw_b64", StringType())])
PACKET_BRONZE = StructType(_PACKET_HEAD + [StructField("raw_data", BinaryType())])


def _telemetry(time_type, packet_type) -> StructType:
    return StructType(
        [
            StructField("satellite_id", StringType()),
            StructField("satellite_name", StringType()),
            StructField("timestamp_utc", time_type),
            StructField("state", StringType()),
            StructField("orbital", ORBITAL),
            StructField("power", POWER),
            StructField("thermal", THERMAL),
            StructField("payload_packets", ArrayType(packet_type)),
        ]
    )


#: One telemetry record as sent on the wire (JSON).
WIRE = _telemetry(StringType(), PACKET_WIRE)
#: One telemetry record as stored in the bronze table.
BRONZE = _telemetry(TimestampType(), PACKET_BRONZE)
BRONZE_COLUMNS = [f.name for f in BRONZE.fields]

#: Message-log envelope (the columns of Spark's Kafka source).
ENVELOPE = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)
#: Routing columns that parsing keeps next to the telemetry fields.
ROUTING_COLUMNS = ["topic", "partition", "offset", "kafka_timestamp"]

WEATHER = StructType(
    [
        StructField("datetime", TimestampType()),
        StructField("temp", DoubleType()),
        StructField("lat", DoubleType()),
        StructField("long", DoubleType()),
        StructField("cloud_coverage", StringType()),
        StructField("precip", DoubleType()),
        StructField("wind_speed", DoubleType()),
    ]
)

#: Column definitions for CREATE TABLE statements.
BRONZE_DDL = (
    "satellite_id STRING, satellite_name STRING, timestamp_utc TIMESTAMP, state STRING, "
    "orbital STRUCT<altitude_km: DOUBLE, latitude_deg: DOUBLE, longitude_deg: DOUBLE, "
    "velocity_km_s: DOUBLE, phase_rad: DOUBLE>, "
    "power STRUCT<battery_v: DOUBLE, solar_w: DOUBLE, consumption_w: DOUBLE>, "
    "thermal STRUCT<cpu_temp_c: DOUBLE, battery_temp_c: DOUBLE, structure_temp_c: DOUBLE>, "
    "payload_packets ARRAY<STRUCT<apid: INT, sequence_count: INT, packet_type: STRING, "
    "cds_day: INT, cds_ms: INT, raw_data: BINARY>>"
)
WEATHER_DDL = (
    "datetime TIMESTAMP, temp DOUBLE, lat DOUBLE, long DOUBLE, cloud_coverage STRING, "
    "precip DOUBLE, wind_speed DOUBLE"
)
