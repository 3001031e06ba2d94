"""Serialising rows to wire JSON and to message-log envelopes (the inverse of ingest)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundseg.config import LOG_PARTITIONS
from groundseg.functions.binary import base64_plain
from groundseg.functions.timefmt import wire_time_text
from groundseg.schemas import MEASUREMENT_STRUCTS

_JSON_OPTS = {"ignoreNullFields": "false"}
_PACKET_FIELDS = ["apid", "sequence_count", "packet_type", "cds_day", "cds_ms"]


def json_scalar(c) -> Column:
    """JSON text of a single value (a quoted string, a number or null)."""
    c = F.col(c) if isinstance(c, str) else c
    text = F.to_json(F.array(c), _JSON_OPTS)
    return F.substr(text, F.lit(2), F.length(text) - 2)


def _json_numbers(c: Column) -> Column:
    """JSON of a struct of doubles with NaN and infinities written as bare numbers."""
    text = F.to_json(c, _JSON_OPTS)
    return F.coalesce(F.regexp_replace(text, r'"(NaN|Infinity|-Infinity)"', "$1"), F.lit("null"))


def wire_json(df: DataFrame) -> Column:
    """Wire JSON text of a bronze row.

    Keys come in schema order; the time is ``yyyy-MM-ddTHH:mm:ss[.ffffff]+00:00``;
    packet bytes become padded base64 ``raw_b64``; no packets is ``[]``; NaN and
    infinities are bare JSON numbers, as the ingest reads them.
    """
    packets = F.transform(
        "payload_packets",
        lambda p: F.struct(*[p[n].alias(n) for n in _PACKET_FIELDS], base64_plain(p["raw_data"]).alias("raw_b64")),
    )
    parts = [
        ("satellite_id", json_scalar("satellite_id")),
        ("satellite_name", json_scalar("satellite_name")),
        ("timestamp_utc", json_scalar(wire_time_text("timestamp_utc"))),
        ("state", json_scalar("state")),
    ]
    parts += [(s, _json_numbers(F.col(s))) for s in MEASUREMENT_STRUCTS]
    parts.append(("payload_packets", F.coalesce(F.to_json(packets, _JSON_OPTS), F.lit("null"))))
    pieces = [F.lit("{")]
    for i, (name, value) in enumerate(parts):
        pieces += [F.lit(("," if i else "") + f'"{name}":'), value]
    pieces.append(F.lit("}"))
    return F.concat(*pieces)


def to_wire(bronze: DataFrame) -> DataFrame:
    """Bronze rows with their wire JSON text."""
    return bronze.select("satellite_id", "timestamp_utc", wire_json(bronze).alias("json"))


def key_partition(key, partitions: int = LOG_PARTITIONS) -> Column:
    """Log partition of a message: a hash of its key bytes (null keys hash too)."""
    key = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int")


def envelope(df: DataFrame, key: Column, value: Column, topic: str, partitions: int = LOG_PARTITIONS,
             offset_base: int = 0) -> DataFrame:
    """Messages in the log envelope: key and value bytes, topic, partition by key, offset.

    Offsets are distinct within each partition (and across the whole output);
    ``offset_base`` keeps them distinct across separate publishes.
    """
    d = df.select(key.cast("binary").alias("key"), value.cast("binary").alias("value"))
    return d.select(
        "key",
        "value",
        F.lit(topic).alias("topic"),
        key_partition("key", partitions).alias("partition"),
        (F.lit(offset_base) + F.monotonically_increasing_id()).alias("offset"),
    )


def app_event_json(events: DataFrame) -> Column:
    """JSON object of an app event: user_id (number), event, status, data; nulls written as null."""
    return F.to_json(F.struct("user_id", "event", "status", "data"), _JSON_OPTS)
