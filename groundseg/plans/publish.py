"""Publishing jobs: rows to wire JSON and keyed messages in the log envelope."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundseg.config import APP_EVENTS_TOPIC, TELEMETRY_TOPIC
from groundseg.operators import ingest, wire
from groundseg.schemas import BRONZE_COLUMNS
from groundseg.session import new_work_dir
from groundseg.sources.files import read_table
from groundseg.sources.message_log import next_offset, publish, read_log


def telemetry_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bronze row as wire JSON text."""
    return wire.to_wire(read_table(spark, data_dir, "telemetry_bronze"))


def wire_roundtrip_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise each bronze row and ingest the text again; ok when every field comes back equal.

    Row equality is null-safe on nested values, and Spark compares NaN equal to NaN.
    """
    bronze = read_table(spark, data_dir, "telemetry_bronze").filter(
        F.col("satellite_id").isNotNull() & F.col("timestamp_utc").isNotNull()
    )
    d = bronze.select(
        F.struct(*BRONZE_COLUMNS).alias("orig"),
        wire.wire_json(bronze).cast("binary").alias("value"),
        F.lit(None).cast("string").alias("topic"),
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset"),
        F.lit(None).cast("timestamp").alias("timestamp"),
    )
    back = ingest.parse_envelope(d, carry=["orig"]).transform(ingest.cast_event_time).transform(ingest.decode_packet_array)
    same = F.col("orig").eqNullSafe(F.struct(*BRONZE_COLUMNS))
    return back.select(F.col("orig.satellite_id").alias("satellite_id"), F.col("orig.timestamp_utc").alias("timestamp_utc"),
                       F.coalesce(same, F.lit(False)).alias("ok"))


def publish_app_events(
    spark: SparkSession, data_dir: str, topic: str = APP_EVENTS_TOPIC, log_dir: str | None = None
) -> DataFrame:
    """Each app event as a keyed UTF-8 JSON message, written to a log folder and read back."""
    events = read_table(spark, data_dir, "app_events")
    folder = log_dir or new_work_dir(spark, "log-" + topic)
    msgs = wire.envelope(events, F.col("key"), wire.app_event_json(events), topic, offset_base=next_offset(spark, folder))
    publish(msgs, folder)
    return read_log(spark, folder).select("key", "value", "topic", "partition", "offset")


def replay_bronze_to_messages(
    spark: SparkSession, data_dir: str, topic: str = TELEMETRY_TOPIC, log_dir: str | None = None
) -> DataFrame:
    """Bronze rows republished as wire JSON keyed by satellite id, written to a log folder."""
    bronze = read_table(spark, data_dir, "telemetry_bronze")
    folder = log_dir or new_work_dir(spark, "log-" + topic)
    msgs = wire.envelope(bronze, F.col("satellite_id"), wire.wire_json(bronze), topic, offset_base=next_offset(spark, folder))
    publish(msgs, folder)
    return read_log(spark, folder).select("key", "value", "topic", "partition", "offset")
