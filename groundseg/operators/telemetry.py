"""Fleet analytics over bronze telemetry: daily summaries, latest status, state runs.

Jobs that count "exact duplicate rows once" remove duplicates with one shuffle
of whole rows (spread evenly, since the rows differ) and then aggregate with
partial, map-side aggregation, so even a satellite that sends a third of all
rows only ever sends a handful of partial rows per task to its reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundseg.config import APID_HOUSEKEEPING, APID_OBSERVATION, APID_SCIENCE, DOWNLINK_PASS, ECLIPSE, NOMINAL, SAFE_MODE
from groundseg.functions.binary import float32_from_bits, tail_from, uint_at, utf8_text
from groundseg.functions.timefmt import cds_to_timestamp, utc_day
from groundseg.operators import packets as pk
from groundseg.operators import sequence
from groundseg.schemas import MEASUREMENT_STRUCTS

ORDER = ["timestamp_utc", "state", "phase"]


def number(c) -> Column:
    """The value unless it is NaN."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def seconds_between(later, earlier) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def packet_count(apid: int | None = None) -> Column:
    """Packets in the record (with the given APID), null arrays counting 0."""
    arr = F.col("payload_packets")
    if apid is not None:
        arr = F.filter(arr, lambda p: p["apid"] == apid)
    return F.when(F.col("payload_packets").isNull(), F.lit(0)).otherwise(F.size(arr))


def with_phase(bronze: DataFrame) -> DataFrame:
    return bronze.withColumn("phase", F.col("orbital.phase_rad"))


def ordered_distinct(bronze: DataFrame, bucket_seconds: float = sequence.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Distinct bronze rows with ``phase``, clustered by satellite and time bucket."""
    return with_phase(sequence.distinct_by_bucket(bronze, "satellite_id", "timestamp_utc", bucket_seconds))


def satellite_day_summary(bronze: DataFrame) -> DataFrame:
    """Per satellite and UTC day: record and state counts, battery and CPU statistics, packets."""
    d = bronze.dropDuplicates()
    battery = number("power.battery_v")
    state = F.col("state")
    return d.groupBy("satellite_id", utc_day("timestamp_utc").alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(state == NOMINAL, 1)).alias("nominal"),
        F.count(F.when(state == ECLIPSE, 1)).alias("eclipse"),
        F.count(F.when(state == SAFE_MODE, 1)).alias("safe_mode"),
        F.count(F.when(state == DOWNLINK_PASS, 1)).alias("downlink"),
        F.min(battery).alias("min_battery_v"),
        F.max(battery).alias("max_battery_v"),
        F.avg(battery).alias("avg_battery_v"),
        F.max(number("thermal.cpu_temp_c")).alias("max_cpu_temp_c"),
        F.sum(packet_count()).cast("bigint").alias("packets"),
    )


def latest_status(bronze: DataFrame) -> DataFrame:
    """Each satellite's latest record: greatest time, then state, then phase (nulls lowest)."""
    rank = F.struct("timestamp_utc", "state", F.col("orbital.phase_rad"))
    row = F.struct(
        "timestamp_utc", "state",
        F.col("power.battery_v").alias("battery_v"),
        F.col("thermal.cpu_temp_c").alias("cpu_temp_c"),
        F.col("orbital.phase_rad").alias("phase_rad"),
    )
    return bronze.groupBy("satellite_id").agg(F.max_by(row, rank).alias("r")).select("satellite_id", "r.*")


def state_dwell(ordered: DataFrame, bucket_seconds: float = sequence.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Per satellite and state: records, seconds spent (time to the next row) and runs."""
    d = ordered.select("satellite_id", *ORDER, sequence.BUCKET)
    n = sequence.neighbours(d, "satellite_id", ORDER, prev=["state"], nxt=["timestamp_utc"], bucket_seconds=bucket_seconds)
    dwell = F.when(F.col("has_next"), seconds_between(F.col("next_timestamp_utc"), F.col("timestamp_utc"))).otherwise(0.0)
    starts = ~F.col("has_prev") | ~F.col("state").eqNullSafe(F.col("prev_state"))
    return (
        n.filter(F.col("state").isNotNull())
        .groupBy("satellite_id", "state")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.sum(dwell).cast("double").alias("dwell_s"),
            F.count(F.when(starts, 1)).alias("runs"),
        )
    )


def state_runs(
    ordered: DataFrame, state: str, extra: dict[str, Column] | None = None,
    bucket_seconds: float = sequence.DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Maximal blocks of consecutive rows in ``state`` for each satellite.

    Returns satellite_id, start_ts, end_ts, records, complete (rows of other
    states exist before and after), next_state (state of the row after the block)
    plus the ``extra`` aggregates.  The rows of a block have the same latest row
    of another state before them, so a block may span any number of time buckets
    and tasks.
    """
    d = ordered.select("satellite_id", *ORDER, F.col("power.battery_v").alias("battery_v"), sequence.BUCKET)
    mine = F.col("state").eqNullSafe(F.lit(state))
    n = sequence.neighbours(d, "satellite_id", ORDER, nxt=["state"], bucket_seconds=bucket_seconds,
                            counts_at={"_other": (~mine, "seq_idx")})
    okey = F.struct(*ORDER)
    aggs = [
        F.min("timestamp_utc").alias("start_ts"),
        F.max("timestamp_utc").alias("end_ts"),
        F.count(F.lit(1)).alias("records"),
        F.max_by(F.col("has_next"), okey).alias("_before_other"),
        F.max_by(F.col("next_state"), okey).alias("next_state"),
    ]
    aggs += [e.alias(k) for k, e in (extra or {}).items()]
    g = n.filter(mine).groupBy("satellite_id", "_other").agg(*aggs)
    return g.select(
        "satellite_id",
        "start_ts",
        "end_ts",
        "records",
        (F.col("_other").isNotNull() & F.col("_before_other")).alias("complete"),
        F.when(F.col("_before_other"), F.col("next_state")).alias("next_state"),
        *list((extra or {}).keys()),
    )


def safe_mode_episodes(ordered: DataFrame, recovery_ticks: int = 30, **kw) -> DataFrame:
    """Safe-mode episodes with start, end, length, recovery state and a length check."""
    runs = state_runs(ordered, SAFE_MODE, **kw)
    return runs.select(
        "satellite_id", "start_ts", "end_ts", "records", "complete",
        F.col("next_state").alias("recovered_to"),
        F.when(F.col("complete"), F.col("records") == recovery_ticks).alias("length_ok"),
    )


def eclipse_intervals(ordered: DataFrame, **kw) -> DataFrame:
    """Eclipse passages with duration and the lowest valid battery voltage in each."""
    runs = state_runs(ordered, ECLIPSE, extra={"min_battery_v": F.min(number("battery_v"))}, **kw)
    return runs.select(
        "satellite_id", "start_ts", "end_ts",
        seconds_between(F.col("end_ts"), F.col("start_ts")).alias("duration_s"),
        "records", "min_battery_v",
    )


def energy_balance(ordered: DataFrame, bucket_seconds: float = sequence.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Daily watt-hours of solar input and load per satellite, integrated to the next sample."""
    d = ordered.select(
        "satellite_id", *ORDER,
        F.col("power.solar_w").alias("solar_w"), F.col("power.consumption_w").alias("consumption_w"),
        sequence.BUCKET,
    )
    n = sequence.neighbours(d, "satellite_id", ORDER, nxt=["timestamp_utc"], bucket_seconds=bucket_seconds)
    dwell = F.when(F.col("has_next"), seconds_between(F.col("next_timestamp_utc"), F.col("timestamp_utc"))).otherwise(0.0)
    solar = F.coalesce(number("solar_w"), F.lit(0.0)) * dwell / 3600.0
    load = F.coalesce(number("consumption_w"), F.lit(0.0)) * dwell / 3600.0
    g = n.groupBy("satellite_id", utc_day("timestamp_utc").alias("day")).agg(
        F.sum(solar).alias("solar_wh"), F.sum(load).alias("load_wh")
    )
    return g.withColumn("net_wh", F.col("solar_wh") - F.col("load_wh"))


def user_data(raw) -> Column:
    """User data of packet bytes: everything after the 12-byte header."""
    return tail_from(raw, 12)


def observation_packets(bronze_distinct: DataFrame) -> DataFrame:
    """Observation captures (APID 101, UTF-8 text not starting with 'DOWNLINK:') with their row."""
    p = bronze_distinct.select(
        "satellite_id", "timestamp_utc", F.col("orbital.phase_rad").alias("phase"),
        F.explode("payload_packets").alias("p"),
    )
    ud = user_data(F.col("p.raw_data"))
    return p.filter(pk.is_observation(F.col("p.apid"), ud)).select(
        "satellite_id", "timestamp_utc", "phase", utf8_text(ud).alias("target")
    )


def observation_targets(bronze_distinct: DataFrame) -> DataFrame:
    """Captures and distinct satellites per observation target text."""
    return observation_packets(bronze_distinct).groupBy("target").agg(
        F.count(F.lit(1)).alias("captures"), F.countDistinct("satellite_id").alias("satellites")
    )


def downlink_reconcile(bronze_distinct: DataFrame) -> DataFrame:
    """Per downlink-pass record: housekeeping image count against the downlink report."""
    d = bronze_distinct.filter(F.col("state") == DOWNLINK_PASS)
    hk = F.get(F.filter("payload_packets", lambda p: p["apid"] == APID_HOUSEKEEPING), 0)
    dl = F.get(F.filter("payload_packets", lambda p: p["apid"] == APID_OBSERVATION), 0)
    hk_count = pk.u16_exact(user_data(hk["raw_data"]))
    dl_count = pk.downlink_count(utf8_text(user_data(dl["raw_data"])))
    d = d.select("satellite_id", "timestamp_utc", hk_count.alias("hk_count"), dl_count.alias("downlink_count"))
    return d.withColumn("ok", F.col("hk_count").cast("bigint") == F.col("downlink_count"))


def science_readings(bronze_distinct: DataFrame) -> DataFrame:
    """Science instrument readings (APID 102 packets of exactly 16 bytes) as a time series."""
    p = bronze_distinct.select("satellite_id", "timestamp_utc", F.explode("payload_packets").alias("p"))
    raw = F.col("p.raw_data")
    p = p.filter((F.col("p.apid") == APID_SCIENCE) & raw.isNotNull() & (F.length(raw) == 16))
    return p.select(
        "satellite_id",
        "timestamp_utc",
        F.col("p.sequence_count").alias("sequence_count"),
        cds_to_timestamp(uint_at(raw, 6, 2), uint_at(raw, 8, 4)).alias("packet_time"),
        float32_from_bits(uint_at(raw, 12, 4)).alias("reading"),
    )


def flatten(bronze: DataFrame) -> DataFrame:
    """One column per measurement; ``packets`` is the array length (0 for none)."""
    measures = [F.col(f"{s}.{n}").alias(n) for s, names in MEASUREMENT_STRUCTS.items() for n in names]
    return bronze.select(
        "satellite_id", "satellite_name", "timestamp_utc", "state", *measures,
        packet_count().cast("int").alias("packets"),
    )


def approx_distinct_satellites(bronze: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct satellites per UTC day."""
    return bronze.groupBy(utc_day("timestamp_utc").alias("day")).agg(
        F.approx_count_distinct("satellite_id", rsd).alias("satellites")
    )


def approx_cpu_quantiles(bronze: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile CPU temperature per state."""
    cpu = F.col("thermal.cpu_temp_c")
    d = bronze.filter(F.col("state").isNotNull() & cpu.isNotNull() & ~F.isnan(cpu))
    q = F.percentile_approx(cpu, [0.05, 0.5, 0.95], accuracy)
    return d.groupBy("state").agg(q.alias("q")).select(
        "state", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95")
    )


def registry_issues(observed: DataFrame, registry: DataFrame, source: str) -> DataFrame:
    """Ids missing from the registry or names that disagree with it, with occurrence counts.

    The observations are reduced to one row per (id, name) before the join, so
    the join sees at most one row per distinct name of each satellite.
    """
    seen = observed.groupBy("satellite_id", "satellite_name").agg(F.count(F.lit(1)).alias("rows"))
    reg = registry.select(F.col("satellite_id").alias("_rid"), F.col("satellite_name").alias("_rname"))
    j = seen.join(reg, seen["satellite_id"] == reg["_rid"], "left")
    issue = (
        F.when(F.col("_rid").isNull(), F.lit("unknown_id"))
        .when(~F.col("satellite_name").eqNullSafe(F.col("_rname")), F.lit("name_mismatch"))
    )
    return j.select(F.lit(source).alias("source"), "satellite_id", "satellite_name", issue.alias("issue"), "rows").filter(
        F.col("issue").isNotNull()
    )
