"""CCSDS space packets: framing, header decoding, user-data typing and sequence checks.

A frame is big-endian: bytes 0-1 hold version (3 bits), type (1), secondary
header flag (1) and APID (11); bytes 2-3 sequence flags (2) and count (14);
bytes 4-5 the data length (total bytes - 7); bytes 6-7 the CCSDS day and bytes
8-11 the millisecond of day; user data follows.  All of it is done with
built-in binary, bit and string expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groundseg.config import (
    APID_HOUSEKEEPING,
    APID_MASK,
    APID_OBSERVATION,
    APID_SCIENCE,
    DOWNLINK_PREFIX,
    MAX_USER_DATA_BYTES,
    MS_PER_DAY,
    PACKET_HEADER_BYTES,
    SEQUENCE_MODULUS,
)
from groundseg.functions.binary import fixed_hex, float32_from_bits, tail_from, uint_at, utf8_text
from groundseg.functions.timefmt import cds_day, cds_ms, cds_to_timestamp, utc_day
from groundseg.operators import sequence

SEQ_MASK = SEQUENCE_MODULUS - 1
NO_APID = -(2**31)
DOWNLINK_PATTERN = r"^DOWNLINK:([0-9]+)\z"  # \z: the very end, not before a final line break


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --- framing ---------------------------------------------------------------


def frame_bytes(apid, sequence_count, day, ms, user_data) -> Column:
    """Packet bytes for the given fields; null when a field cannot be encoded.

    The APID and count are masked to 11 and 14 bits.  Null user data counts as
    empty.  The frame is null when the day is outside a u16, or the user data
    is longer than a u16 data-length field allows.
    """
    data = F.coalesce(_col(user_data), F.lit(bytearray()))
    word0 = F.lit(0x0800).bitwiseOR(_col(apid).bitwiseAND(APID_MASK))
    word1 = F.lit(0xC000).bitwiseOR(_col(sequence_count).bitwiseAND(SEQ_MASK))
    length = F.length(data) + F.lit(PACKET_HEADER_BYTES - 7)
    header = F.concat(
        fixed_hex(word0, 4), fixed_hex(word1, 4), fixed_hex(length, 4), fixed_hex(day, 4), fixed_hex(ms, 8)
    )
    ok = (
        _col(day).between(0, 65535)
        & _col(ms).between(0, 0xFFFFFFFF)
        & (F.length(data) <= MAX_USER_DATA_BYTES)
        & _col(apid).isNotNull()
        & _col(sequence_count).isNotNull()
    )
    return F.when(ok, F.concat(F.unhex(header), data))


def encode_packets(requests: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """Frame ``(apid, sequence_count, timestamp, user_data)`` rows as packets.

    Adds the descriptive fields (``packet_type`` 'TM', ``cds_day``, ``cds_ms``,
    unmasked APID and count kept as given), ``raw_data`` and upper-case ``raw_hex``.
    """
    day = cds_day(time_col).cast("int")
    ms = cds_ms(time_col)
    d = requests.withColumns({"cds_day": day, "cds_ms": ms, "packet_type": F.lit("TM")})
    d = d.withColumn("raw_data", frame_bytes("apid", "sequence_count", "cds_day", "cds_ms", "user_data"))
    return d.withColumn("raw_hex", F.upper(F.hex("raw_data")))


# --- decoding --------------------------------------------------------------


def header_fields(data) -> dict[str, Column]:
    """Header fields read from packet bytes; a field is null when its bytes are missing."""
    data = _col(data)
    w0 = uint_at(data, 0, 2)
    w1 = uint_at(data, 2, 2)
    day = uint_at(data, 6, 2)
    ms = uint_at(data, 8, 4)
    return {
        "version": F.shiftright(w0, 13).cast("int"),
        "packet_type_bit": F.shiftright(w0, 12).bitwiseAND(1).cast("int"),
        "sec_header": F.shiftright(w0, 11).bitwiseAND(1).cast("int"),
        "apid": w0.bitwiseAND(APID_MASK).cast("int"),
        "seq_flags": F.shiftright(w1, 14).cast("int"),
        "sequence_count": w1.bitwiseAND(SEQ_MASK).cast("int"),
        "data_length": uint_at(data, 4, 2).cast("int"),
        "cds_day": day.cast("int"),
        "cds_ms": ms,
        "packet_time": cds_to_timestamp(day, ms),
        "user_data": F.when(F.length(data) >= PACKET_HEADER_BYTES, tail_from(data, PACKET_HEADER_BYTES)),
    }


def reject_reason(data) -> Column:
    """Why packet bytes cannot be decoded, or null when they are a valid packet."""
    data = _col(data)
    h = header_fields(data)
    return (
        F.when(data.isNull(), F.lit("null"))
        .when(F.length(data) == 0, F.lit("empty"))
        .when(F.length(data) < PACKET_HEADER_BYTES, F.lit("short"))
        .when(h["data_length"] + 7 != F.length(data), F.lit("length_mismatch"))
        .when(h["version"] != 0, F.lit("bad_version"))
        .when(h["sec_header"] != 1, F.lit("no_secondary_header"))
        .when(h["cds_ms"] >= MS_PER_DAY, F.lit("bad_ms"))
    )


def decode_frames(frames: DataFrame, frame_col: str = "frame") -> DataFrame:
    """One row per frame with its header fields, user data, packet time and ``valid`` flag."""
    h = header_fields(frame_col)
    return frames.select(
        "frame_id",
        *[h[n].alias(n) for n in h],
        reject_reason(frame_col).isNull().alias("valid"),
    )


def quarantine_frames(frames: DataFrame, frame_col: str = "frame") -> DataFrame:
    """Frames that cannot be decoded, with the first failing check as the reason."""
    return rejected_frames(frames, frame_col).select("frame_id", "satellite_id", "ground_station", "reason")


def rejected_frames(frames: DataFrame, frame_col: str = "frame") -> DataFrame:
    """The same with all columns of the frames."""
    return frames.withColumn("reason", reject_reason(frame_col)).filter(F.col("reason").isNotNull())


# --- user data ---------------------------------------------------------------


def u16_exact(data) -> Column:
    """User data as a u16 when it is exactly 2 bytes, else null."""
    data = _col(data)
    return F.when(F.length(data) == 2, uint_at(data, 0, 2)).cast("int")


def float32_exact(data) -> Column:
    """User data as a big-endian float32 when it is exactly 4 bytes, else null."""
    data = _col(data)
    return F.when(F.length(data) == 4, float32_from_bits(uint_at(data, 0, 4)))


def downlink_count(text) -> Column:
    """The number in 'DOWNLINK:<digits>' text, else null."""
    text = _col(text)
    return F.when(text.rlike(DOWNLINK_PATTERN), F.regexp_extract(text, DOWNLINK_PATTERN, 1).try_cast("bigint"))


def is_observation(apid, data) -> Column:
    """An observation capture: APID 101 whose user data is UTF-8 not starting with 'DOWNLINK:'."""
    text = utf8_text(data)
    return (_col(apid) == APID_OBSERVATION) & text.isNotNull() & ~text.startswith(DOWNLINK_PREFIX)


def typed_payloads(packets: DataFrame, apid_col: str = "apid", data_col: str = "user_data") -> DataFrame:
    """Type the user data by APID: image count, target, downlink count or science reading."""
    apid = F.col(apid_col)
    data = F.col(data_col)
    text = utf8_text(data)
    is_downlink = (apid == APID_OBSERVATION) & F.coalesce(text.rlike(DOWNLINK_PATTERN), F.lit(False))
    kind = (
        F.when(apid == APID_HOUSEKEEPING, F.lit("housekeeping"))
        .when(is_downlink, F.lit("downlink"))
        .when(apid == APID_OBSERVATION, F.lit("observation"))
        .when(apid == APID_SCIENCE, F.lit("science"))
        .otherwise(F.lit("unknown"))
    )
    return packets.withColumns(
        {
            "kind": kind,
            "image_count": F.when(apid == APID_HOUSEKEEPING, u16_exact(data)),
            "target": F.when((apid == APID_OBSERVATION) & ~is_downlink, text),
            "downlink_count": F.when(is_downlink, downlink_count(text)),
            "reading": F.when(apid == APID_SCIENCE, float32_exact(data)),
        }
    )


# --- bronze packets ------------------------------------------------------------


def explode_packets(bronze: DataFrame) -> DataFrame:
    """One row per packet element of each bronze row, with its zero-based position."""
    return bronze.select(
        "satellite_id", "timestamp_utc", F.posexplode("payload_packets").alias("pos", "p")
    ).select("satellite_id", "timestamp_utc", F.col("pos").cast("int").alias("pos"), "p.*")


def packet_table(bronze: DataFrame) -> DataFrame:
    """Bronze packets with header fields read from their bytes and agreement flags."""
    d = explode_packets(bronze)
    h = header_fields("raw_data")
    d = d.withColumns(
        {
            "hdr_apid": h["apid"],
            "hdr_sequence_count": h["sequence_count"],
            "hdr_cds_day": h["cds_day"],
            "hdr_cds_ms": h["cds_ms"],
            "length_ok": h["data_length"] + 7 == F.length("raw_data"),
        }
    )
    agree = (
        (F.col("hdr_apid") == F.col("apid").bitwiseAND(APID_MASK))
        & (F.col("hdr_sequence_count") == F.col("sequence_count").bitwiseAND(SEQ_MASK))
        & (F.col("hdr_cds_day") == F.col("cds_day"))
        & (F.col("hdr_cds_ms") == F.col("cds_ms"))
    )
    return d.withColumn("fields_agree", F.when(F.col("raw_data").isNotNull(), agree)).select(
        "satellite_id", "timestamp_utc", "pos", "apid", "sequence_count", "cds_day", "cds_ms",
        "hdr_apid", "hdr_sequence_count", "hdr_cds_day", "hdr_cds_ms", "length_ok", "fields_agree",
    )


def sequence_step(current, previous) -> Column:
    """Counter step modulo 16384: 1 is normal, 0 a repeat, k > 1 means k - 1 lost."""
    return F.pmod(_col(current) - _col(previous), F.lit(SEQUENCE_MODULUS))


def sequence_gaps(bronze: DataFrame, bucket_seconds: float = sequence.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Lost and repeated packets per satellite and APID, across the 14-bit wrap.

    Exact duplicate bronze rows count once.  Packets are ordered by record
    time, then position, then count.  Each packet after the first is compared
    with the previous one; a step other than 1 is reported as a repeat (0) or a
    gap of ``step - 1`` missing packets.  The rows are shuffled once, clustered
    by (satellite, time bucket); the per-APID windows and the carry join reuse
    that clustering.
    """
    rows = sequence.distinct_by_bucket(bronze, "satellite_id", "timestamp_utc", bucket_seconds)
    # The outer form keeps the optimizer from pushing an array-size filter below the
    # shuffle, so this scan reuses the same shuffled rows as the record audits.
    p = rows.select(
        "satellite_id", "timestamp_utc", sequence.BUCKET, F.posexplode_outer("payload_packets").alias("pos", "p")
    )
    p = p.filter(F.col("p.sequence_count").isNotNull()).select(
        "satellite_id",
        # A packet without an APID forms its own group; a sentinel keeps the scan's keys non-null.
        F.coalesce(F.col("p.apid"), F.lit(NO_APID)).alias("_apid"),
        F.col("p.apid").alias("apid"),
        "timestamp_utc",
        F.col("pos").cast("int").alias("pos"),
        F.col("p.sequence_count").alias("sequence_count"),
        sequence.BUCKET,
    )
    keys = ["satellite_id", "_apid"]
    order = ["timestamp_utc", "pos", "sequence_count"]
    n = sequence.neighbours(p, keys, order, prev=["sequence_count"], bucket_seconds=bucket_seconds,
                            cluster=["satellite_id"])
    step = sequence_step("sequence_count", "prev_sequence_count")
    n = n.filter(F.col("has_prev")).withColumn("step", step).filter(F.col("step") != 1)
    return n.select(
        "satellite_id",
        "apid",
        "timestamp_utc",
        F.col("prev_sequence_count").alias("prev_sequence"),
        "sequence_count",
        F.when(F.col("step") == 0, F.lit("repeat")).otherwise(F.lit("gap")).alias("kind"),
        F.when(F.col("step") == 0, F.lit(0)).otherwise(F.col("step") - 1).cast("int").alias("missing"),
    )


# --- ground-station frames --------------------------------------------------------


def station_name(col) -> Column:
    return F.lower(F.trim(_col(col)))


def dedup_stations(frames: DataFrame) -> DataFrame:
    """Collapse frames heard by several ground stations into one row per packet.

    Frames are the same packet when satellite id and bytes are equal; frames
    without an id never match.  The surviving id is the earliest received
    (then the smallest id).  Grouping is on the frame bytes, so the partial
    aggregate removes station copies before the shuffle.
    """
    d = frames.filter(F.col("frame").isNotNull() & (F.length("frame") > 0))
    solo = F.when(F.col("satellite_id").isNull(), F.col("frame_id"))
    g = d.groupBy(F.col("satellite_id"), F.col("frame"), solo.alias("_solo")).agg(
        F.min(F.struct("received_at", "frame_id")).alias("_first"),
        F.array_sort(F.collect_set(station_name("ground_station"))).alias("stations"),
        F.count(F.lit(1)).alias("copies"),
    )
    return g.select(
        F.col("_first.frame_id").alias("frame_id"),
        "satellite_id",
        "frame",
        F.col("_first.received_at").alias("first_received"),
        "stations",
        "copies",
    )


def frame_gap_counts(frames: DataFrame, bucket_seconds: float = sequence.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Packets, gaps, lost and repeated packets per satellite and APID after station de-duplication.

    Copies of a packet have the same bytes, hence the same packet time and
    time bucket, so the frames are shuffled once by (satellite, bucket): the
    station de-duplication and the per-APID ordered scan both run inside that
    clustering.
    """
    h = header_fields("frame")
    d = frames.filter(F.col("satellite_id").isNotNull()).withColumn("_reason", reject_reason("frame"))
    d = d.filter(F.col("_reason").isNull()).select(
        "satellite_id", "frame", "received_at", "frame_id",
        h["apid"].alias("apid"), h["sequence_count"].alias("sequence_count"), h["packet_time"].alias("packet_time"),
    )
    d = sequence.with_bucket(d, "packet_time", bucket_seconds).repartition("satellite_id", sequence.BUCKET)
    first = d.groupBy("satellite_id", "frame", sequence.BUCKET).agg(
        F.min(F.struct("received_at", "frame_id", "apid", "sequence_count", "packet_time")).alias("f")
    ).select("satellite_id", sequence.BUCKET, "f.*")
    keys = ["satellite_id", "apid"]
    order = ["packet_time", "received_at", "frame_id"]
    n = sequence.neighbours(first, keys, order, prev=["sequence_count"], bucket_seconds=bucket_seconds,
                            cluster=["satellite_id"])
    step = F.when(F.col("has_prev"), sequence_step("sequence_count", "prev_sequence_count"))
    n = n.withColumn("step", step)
    return n.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("packets"),
        F.count(F.when(F.col("step") > 1, 1)).alias("gaps"),
        F.coalesce(F.sum(F.when(F.col("step") > 1, F.col("step") - 1)), F.lit(0)).cast("bigint").alias("missing"),
        F.count(F.when(F.col("step") == 0, 1)).alias("repeats"),
    )


def station_reception(frames: DataFrame) -> DataFrame:
    """Per ground station and UTC day: frames received, how many decode, and how many other stations also heard.

    A frame is shared when another station received the same bytes of the same
    satellite.  Frames without bytes or satellite are in groups of their own,
    so they neither match nor gather in one task.
    """
    usable = F.col("satellite_id").isNotNull() & F.col("frame").isNotNull() & (F.length("frame") > 0)
    same = Window.partitionBy("satellite_id", "frame", F.when(~usable, F.col("frame_id")))
    shared = F.min(station_name("ground_station")).over(same) != F.max(station_name("ground_station")).over(same)
    d = frames.select(
        station_name("ground_station").alias("station"),
        utc_day("received_at").alias("day"),
        reject_reason("frame").isNull().alias("valid"),
        (usable & shared).alias("shared"),
    )
    return d.groupBy("station", "day").agg(
        F.count(F.lit(1)).alias("frames"),
        F.count(F.when(F.col("valid"), 1)).alias("valid_frames"),
        F.count(F.when(~F.col("valid"), 1)).alias("rejected_frames"),
        F.count(F.when(F.col("shared"), 1)).alias("shared_frames"),
    )


def reception_latency(frames: DataFrame) -> DataFrame:
    """Per ground station and UTC day of reception: how long valid packets took to reach the ground.

    Latency is the reception time minus the packet's own CCSDS time, in seconds.
    """
    h = header_fields("frame")
    d = frames.filter(reject_reason("frame").isNull()).select(
        station_name("ground_station").alias("station"),
        utc_day("received_at").alias("day"),
        ((F.unix_micros("received_at") - F.unix_micros(h["packet_time"])) / F.lit(1_000_000.0)).alias("latency_s"),
    )
    return d.groupBy("station", "day").agg(
        F.count(F.lit(1)).alias("frames"),
        F.min("latency_s").alias("min_latency_s"),
        F.avg("latency_s").alias("avg_latency_s"),
        F.max("latency_s").alias("max_latency_s"),
    )
