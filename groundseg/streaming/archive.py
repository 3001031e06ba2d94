"""Continuous archive of the packets in received frames, each packet once, with malformed frames set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from groundseg.functions.timefmt import utc_day
from groundseg.operators.packets import header_fields, reject_reason, rejected_frames, typed_payloads
from groundseg.sources import loads
from groundseg.streaming.ingest import start_table_stream

PACKET_COLUMNS = ["satellite_id", "apid", "sequence_count", "packet_time", "kind", "image_count", "target", "downlink_count", "reading"]
_PACKET_DDL = "satellite_id STRING, apid INT, sequence_count INT, packet_time TIMESTAMP, kind STRING, image_count INT, target STRING, downlink_count BIGINT, reading DOUBLE, frame_sha256 BINARY"
_REJECTED_DDL = "frame_id BIGINT, satellite_id STRING, ground_station STRING, received_at TIMESTAMP, reason STRING"


def create_archive(spark: SparkSession, packets: str, rejected: str) -> None:
    """Create the table of packets, by the day they were made, and that of rejected frames, by the day they came."""
    loads.create_table(spark, packets, _PACKET_DDL, "packet_time")
    loads.create_table(spark, rejected, _REJECTED_DDL, "received_at")


def _archived(frames: DataFrame, packets: str, rejected: str, source: str, number: int) -> None:
    """Store one batch of frames under its number in both tables; a part that is stored already is left as it is.

    Frames of one satellite with equal bytes are copies, whenever and wherever
    they were heard.  Equal bytes carry the same packet time, so copies from
    earlier batches are looked up in the days of the batch's packets only.
    """
    spark = frames.sparkSession
    valid = frames.where(reject_reason("frame").isNull())
    head = header_fields("frame")
    found = typed_payloads(valid.select("satellite_id", *(head[n].alias(n) for n in ("apid", "sequence_count", "packet_time", "user_data")), F.unhex(F.sha2("frame", 256)).alias("frame_sha256")))
    found = found.select(*PACKET_COLUMNS, "frame_sha256")
    days = [r[0] for r in found.select(utc_day("packet_time")).distinct().collect()]
    same = ["satellite_id", "frame_sha256"]
    known = loads.scan(spark, packets, days).select(same)
    new = found.where("satellite_id IS NOT NULL").dropDuplicates(same).join(known, same, "left_anti").select(found.columns)
    loads.write_load(new.union(found.where("satellite_id IS NULL")), packets, source, number)
    loads.write_load(rejected_frames(frames), rejected, source, number)


def start_archive(
    spark: SparkSession, frames: DataFrame, packets: str, rejected: str, checkpoint_dir: str, source: str = "frames", trigger_interval_s: float | None = None
) -> StreamingQuery:
    """Start archiving a stream of received frames.

    Both tables store each micro-batch under its number, so a restart after a
    stop between the two writes completes the second one only.
    """
    write = lambda batch, table, name, number: _archived(batch, table, rejected, name, number)
    return start_table_stream(spark, frames, packets, checkpoint_dir, source, trigger_interval_s, write)
