"""From message-log envelope rows to typed bronze telemetry (batch or streaming).

The chain is parse -> cast event time -> decode packets -> keep required ->
drop routing columns.  Every step is a narrow projection or filter, so the whole
chain runs inside the scan's stage with no shuffle, on batch and streaming input
alike.  Bad records never fail the job: they become nulls and are either kept
(bad fields) or dropped and reported by :func:`quarantine` (bad records).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from groundseg.functions.binary import base64_strict
from groundseg.functions.timefmt import parse_iso_utc
from groundseg.schemas import BRONZE_COLUMNS, MEASUREMENT_STRUCTS, ROUTING_COLUMNS, WIRE

_WIRE_FIELDS = [f.name for f in WIRE.fields]
_PACKET_FIELDS = ["apid", "sequence_count", "packet_type", "cds_day", "cds_ms"]

# Number literals that may be too large for a double; smaller ones among them do no harm.
_LARGE_LITERAL = r"-?[0-9][0-9.]*[eE][+]?[0-9]{3,}|-?[0-9][0-9.]{200,}([eE][+-]?[0-9]+)?"

# How the reader writes JSON values other than text into text fields.
_NOT_TEXT = r'(?s)^(true|false|[\[{"].*|-?[0-9.]+([eE][-+]?[0-9]+)?)$'

# Just enough of the record to tell a JSON object from anything else.
_PROBE = StructType(
    [
        StructField("satellite_id", StringType()),
        StructField("timestamp_utc", StringType()),
        StructField("_corrupt_record", StringType()),
    ]
)


_WIRE_WITH_CORRUPT = StructType(list(WIRE.fields) + [StructField("_corrupt_record", StringType())])
_PERMISSIVE = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}


#: Values of text fields that may have been another JSON type: booleans, lists, objects, numbers.
_MAYBE_NOT_TEXT = r"^(true|false|\[.*|\{.*|-?[0-9].*)$"


def _text_field(name: str, value: Column, text: Column, numbers: bool = False) -> Column:
    """A text field's value, null if the JSON value was not text (or, with ``numbers``, a number).

    The reader turns other types into text.  Only where a value looks like one
    of them is the field parsed again, as each type that it must not be.
    """
    types = ["boolean", "array<string>", "map<string,string>", *([] if numbers else ["double"])]
    other = F.lit(False)
    for t in types:
        other = other | F.from_json(text, f"{name} {t}", _PERMISSIVE)[name].isNotNull()
    # A time begins with a digit too; a number has no further dash or colon.
    suspect = value.rlike("(?s)" + _MAYBE_NOT_TEXT) & ~value.rlike(r"^[0-9]+[-:]")
    return F.when(F.coalesce(suspect, F.lit(False)) & other, F.lit(None).cast("string")).otherwise(value)


def _value_text() -> Column:
    return F.col("value").cast("string")


def _is_json_object(text: Column, msg: Column) -> Column:
    """True when the text holds a complete JSON object (text after it is ignored).

    The reader flags both malformed text and wrongly typed fields as corrupt;
    only for flagged rows, a second parse whose fields accept any JSON value
    tells the two apart.  Truncated text keeps the fields read before the cut,
    so this check, not the fields, decides whether a message is an object.
    """
    probe = F.from_json(text, _PROBE, _PERMISSIVE)
    return F.when(msg.isNull(), F.lit(False)).when(msg["_corrupt_record"].isNull(), F.lit(True)).otherwise(
        probe.isNotNull() & probe["_corrupt_record"].isNull()
    )


def _all_variant(fields: list[str]) -> str:
    return ", ".join(f"{n} variant" for n in fields)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with a costly ``value`` worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _measurements(msg: Column, text: Column) -> Column:
    """The measurement structs, with only the infinities and NaNs that the message states as numbers.

    The reader makes numbers of quoted "NaN" and "Infinity" and infinities of
    literals too large for a double.  Rows with such a value are parsed again,
    with large literals blanked and fields that keep their JSON type.
    """
    odd = F.lit(False)
    for s, names in MEASUREMENT_STRUCTS.items():
        for n in names:
            odd = odd | F.coalesce(~(F.abs(msg[s][n]) < float("inf")), F.lit(False))
    schema = ", ".join(f"{s} struct<{_all_variant(names)}>" for s, names in MEASUREMENT_STRUCTS.items())
    again = F.from_json(F.regexp_replace(text, _LARGE_LITERAL, "null"), schema, _PERMISSIVE)

    def stated(typed: Column) -> Column:
        return F.struct(
            *[
                F.when(
                    msg[s].isNotNull(),
                    F.struct(*[F.when((F.abs(msg[s][n]) < float("inf")) | (F.schema_of_variant(typed[s][n]) == "DOUBLE"), msg[s][n]).alias(n) for n in names]),
                ).alias(s)
                for s, names in MEASUREMENT_STRUCTS.items()
            ]
        )

    plain = F.struct(*[msg[s].alias(s) for s in MEASUREMENT_STRUCTS])
    return F.when(odd, _once(again, stated)).otherwise(plain)


def _packets(msg: Column, text: Column) -> Column:
    """The packet array, with text fields null where the message has another type.

    The reader turns numbers and other types into text; packets whose text looks
    like one are parsed again, with fields that keep their JSON type.
    """
    packets, fields = msg["payload_packets"], ["packet_type", "raw_b64"]
    whole = lambda p, text_of: F.struct(*[(text_of(n) if n in fields else p[n]).alias(n) for n in [*_PACKET_FIELDS, "raw_b64"]])
    again = F.from_json(text, f"payload_packets array<struct<{_all_variant(fields)}>>", _PERMISSIVE)["payload_packets"]

    def checked(typed: Column) -> Column:
        return F.transform(packets, lambda p, i: whole(p, lambda n: F.when(F.schema_of_variant(F.get(typed, i)[n]) == "STRING", p[n])))

    odd = F.exists(packets, lambda p: F.coalesce(p["packet_type"].rlike(_NOT_TEXT) | p["raw_b64"].rlike(_NOT_TEXT), p["packet_type"].rlike(_NOT_TEXT), p["raw_b64"].rlike(_NOT_TEXT), F.lit(False)))
    return F.when(odd, _once(again, checked)).otherwise(F.transform(packets, lambda p: whole(p, lambda n: p[n])))


def _wire_fields(msg: Column, text: Column) -> Column:
    """The eight wire fields of a parsed message, each null where its JSON value has the wrong type."""
    texts = [_text_field(n, msg[n], text, numbers=n == "satellite_id").alias(n) for n in ("satellite_id", "satellite_name", "timestamp_utc", "state")]
    return _once(_measurements(msg, text), lambda m: F.struct(*texts, *[m[s].alias(s) for s in MEASUREMENT_STRUCTS], _packets(msg, text).alias("payload_packets")))


def parse_envelope(raw: DataFrame, carry: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Parse each message value into the eight wire fields, keeping the routing columns.

    The value is read as UTF-8 JSON: keys match exactly, unknown keys are
    ignored, a wrongly typed or overflowing field is null, text after a complete
    object is ignored, and anything that is not an object gives all fields null.
    ``timestamp_utc`` stays text.  ``carry`` names extra input columns passed
    through unchanged.

    The JSON is parsed once, in a projection; the clean-up of the parsed
    struct then runs inside a generator, which the optimizer neither merges
    into that projection nor lets later filters on parsed fields slip below,
    so no plan parses a message twice.
    """
    text = _value_text()
    parsed = raw.select(
        F.from_json(text, _WIRE_WITH_CORRUPT, _PERMISSIVE).alias("_msg"),
        F.col("value"),
        F.col("topic"),
        F.col("partition"),
        F.col("offset"),
        F.col("timestamp").alias("kafka_timestamp"),
        *[F.col(c) for c in carry],
    )
    msg = F.col("_msg")
    cleaned = F.when(_is_json_object(_value_text(), msg), _wire_fields(msg, _value_text()))
    row = F.struct(
        F.coalesce(cleaned, F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in WIRE.fields])).alias("m"),
        *[F.col(c) for c in ROUTING_COLUMNS],
        *[F.col(c) for c in carry],
    )
    return parsed.select(F.inline(F.array(row))).select(*carry, "m.*", *ROUTING_COLUMNS)


def cast_event_time(df: DataFrame) -> DataFrame:
    """Replace ISO-8601 ``timestamp_utc`` text with its UTC instant (null if invalid)."""
    return df.withColumn("timestamp_utc", parse_iso_utc("timestamp_utc"))


def decode_packet_array(df: DataFrame) -> DataFrame:
    """Replace base64 ``raw_b64`` with binary ``raw_data`` in every packet, keeping order."""
    return df.withColumn(
        "payload_packets",
        F.transform(
            "payload_packets",
            lambda p: F.struct(*[p[n].alias(n) for n in _PACKET_FIELDS], base64_strict(p["raw_b64"]).alias("raw_data")),
        ),
    )


def filter_required(df: DataFrame) -> DataFrame:
    """Keep records with both a satellite id and an event time (an empty id is kept)."""
    return df.filter(F.col("satellite_id").isNotNull() & F.col("timestamp_utc").isNotNull())


def drop_envelope(df: DataFrame) -> DataFrame:
    """Remove the routing columns so the rows match the bronze schema."""
    return df.drop(*ROUTING_COLUMNS)


def _materialized(df: DataFrame) -> DataFrame:
    """The same rows, produced by a generator so that later filters stay above it.

    Without it, a filter on a computed column is pushed below the projection
    that computes it and the expression is evaluated twice.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def to_bronze(raw: DataFrame, keep_routing: bool = False) -> DataFrame:
    """The whole ingest transform: envelope rows to bronze rows.

    With ``keep_routing`` the routing columns stay, for jobs that need the
    message position (upserts, latest-state tables).
    """
    typed = parse_envelope(raw).transform(cast_event_time).transform(decode_packet_array)
    d = _materialized(typed).transform(filter_required)
    return d.select(*BRONZE_COLUMNS, *ROUTING_COLUMNS) if keep_routing else d.transform(drop_envelope)


def _probe_rows(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Each message's id and event-time text, null unless the value is a complete JSON object."""
    probe = F.from_json(_value_text(), _PROBE, _PERMISSIVE)
    d = raw.select(
        probe.alias("_p"), _value_text().alias("_text"), *carry, F.col("topic"), F.col("partition"), F.col("offset"),
        F.col("timestamp").alias("kafka_timestamp"),
    )
    ok = F.col("_p").isNotNull() & F.col("_p._corrupt_record").isNull()
    row = F.struct(
        ok.alias("_object"),
        F.when(ok, _text_field("satellite_id", F.col("_p.satellite_id"), F.col("_text"), numbers=True)).alias("satellite_id"),
        F.when(ok, _text_field("timestamp_utc", F.col("_p.timestamp_utc"), F.col("_text"))).alias("_ts_text"),
        *[F.col(c) for c in carry],
        *[F.col(c) for c in ROUTING_COLUMNS],
    )
    return d.select(F.inline(F.array(row))).withColumn("timestamp_utc", parse_iso_utc("_ts_text"))


def json_objects(raw: DataFrame) -> DataFrame:
    """The messages whose value is a complete JSON object."""
    probe = F.from_json(_value_text(), _PROBE, _PERMISSIVE)
    return raw.filter(_once(probe, lambda p: p.isNotNull() & p["_corrupt_record"].isNull()))


def event_keys(raw: DataFrame) -> DataFrame:
    """Satellite id and typed event time of every message, with its routing columns.

    For jobs that need only who and when (counts per satellite and day, lateness),
    this parses each message against just those two fields, so the nested
    measurements and packets are never built.  Ids and times equal those of
    :func:`to_bronze`, and a message is kept by :func:`filter_required` here
    exactly when the full ingest keeps it: a message that is not a complete JSON
    object gives nulls.
    """
    return _probe_rows(raw).select("satellite_id", "timestamp_utc", *ROUTING_COLUMNS)


def quarantine(raw: DataFrame) -> DataFrame:
    """Messages that ingest drops, each with the first reason that applies.

    Reasons, in order: ``null_value`` (null or empty value), ``not_json_object``
    (including truncated text), ``missing_id``, ``missing_time`` (absent or JSON
    null) and ``bad_time`` (present but not a valid ISO-8601 time).  The rows
    are exactly those the ingest filter drops; only the id and time are parsed.
    """
    d = _probe_rows(raw, carry=("key", "value")).filter(
        F.col("satellite_id").isNull() | F.col("timestamp_utc").isNull()
    )
    reason = (
        F.when(F.col("value").isNull() | (F.length("value") == 0), F.lit("null_value"))
        .when(~F.col("_object"), F.lit("not_json_object"))
        .when(F.col("satellite_id").isNull(), F.lit("missing_id"))
        .when(F.col("_ts_text").isNull(), F.lit("missing_time"))
        .otherwise(F.lit("bad_time"))
    )
    return d.select("partition", "offset", "key", "value", "kafka_timestamp", reason.alias("reason"))
