"""Telemetry that ingest dropped for a missing id or time, completed from the message key and packet times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundseg.functions.binary import utf8_text
from groundseg.functions.timefmt import cds_to_timestamp
from groundseg.operators.ingest import cast_event_time, decode_packet_array, parse_envelope
from groundseg.schemas import BRONZE_COLUMNS, BRONZE_DDL
from groundseg.sources import loads

QUARANTINE_DDL = "partition INT, offset BIGINT, key BINARY, value BINARY, kafka_timestamp TIMESTAMP, reason STRING"
RECOVERED_COLUMNS = ["partition", "offset", "id_filled", "time_filled", *BRONZE_COLUMNS]
#: The ledger of recovered messages: bronze rows with the position of their message.
RECOVERED_DDL = f"partition INT, offset BIGINT, id_filled BOOLEAN, time_filled BOOLEAN, {BRONZE_DDL}"
_POSITION = ["partition", "offset"]


def completed(dropped: DataFrame) -> DataFrame:
    """Bronze rows, with their message's position, of the dropped messages whose gaps can be filled.

    A missing id is the key's text, a missing or invalid time that of the first
    packet that has one.  What a message states validly is kept.
    """
    raw = dropped.select("key", "value", "partition", "offset", F.col("kafka_timestamp").alias("timestamp"), F.lit(None).cast("string").alias("topic"))
    rows = parse_envelope(raw, carry=("key",)).transform(cast_event_time).transform(decode_packet_array)
    timed = F.filter("payload_packets", lambda p: p["cds_day"].isNotNull() & p["cds_ms"].isNotNull())
    # Days that no timestamp can hold fill nothing.
    packet = F.get(F.filter(F.slice(timed, 1, 1), lambda p: F.abs(p["cds_day"].cast("bigint")) < 100_000_000), F.lit(0))
    rows = rows.withColumns({"_id": utf8_text("key"), "_time": cds_to_timestamp(packet["cds_day"], packet["cds_ms"])})
    rows = rows.withColumns({"id_filled": F.col("satellite_id").isNull(), "time_filled": F.col("timestamp_utc").isNull()}).where("id_filled OR time_filled")
    rows = rows.withColumns({"satellite_id": F.coalesce("satellite_id", "_id"), "timestamp_utc": F.coalesce("timestamp_utc", "_time")})
    return rows.where("satellite_id IS NOT NULL AND timestamp_utc IS NOT NULL").select(RECOVERED_COLUMNS)


def recover(spark: SparkSession, quarantine: str, ledger: str, bronze: str) -> None:
    """Move what can be completed from the quarantine table into bronze, by way of a ledger of recovered messages.

    Each step adds only what the steps before it have and it lacks: messages not
    yet in the ledger, ledger loads not yet in bronze, and quarantine rows that
    are in the ledger go.  A run that stopped anywhere is completed by the next.
    """
    recovered = loads.scan(spark, ledger).select(_POSITION)
    loads.append(completed(loads.scan(spark, quarantine)).join(recovered, _POSITION, "left_anti").select(RECOVERED_COLUMNS), ledger, "recovery")
    last = loads.snapshot(spark, ledger)["recovery"][1]
    for number in range(loads.snapshot(spark, bronze).get("recovery", (-1, -1))[1] + 1, last + 1):
        loads.write_load(loads.scan(spark, ledger, loads={"recovery": (number - 1, number)}), bronze, "recovery", number)
    waiting = loads.snapshot(spark, quarantine)
    left = loads.scan(spark, quarantine, loads=waiting).join(loads.scan(spark, ledger).select(_POSITION), _POSITION, "left_anti")
    loads.replace(left, quarantine, waiting)
