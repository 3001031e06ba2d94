"""When ground stations can hear satellites: coming passes, and whether received frames fit them."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundseg.config import TWO_PI
from groundseg.functions import orbit as geo
from groundseg.operators import sequence
from groundseg.operators.packets import station_name

#: Width of the latitude bands in which satellites meet stations.
BAND_DEG = 10


def phase_history(*telemetry: DataFrame) -> DataFrame:
    """``satellite_id``, ``at`` and the finite ``phase`` of all telemetry tables."""
    rows = None
    for t in telemetry:
        part = t.select("satellite_id", F.col("timestamp_utc").alias("at"), F.col("orbital.phase_rad").alias("phase"))
        rows = part if rows is None else rows.union(part)
    return rows.where(F.abs("phase") < float("inf"))


def _seconds(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / 1e6


def _moment(start: Column, seconds: Column) -> Column:
    """``start`` plus some seconds, rounded to the whole second."""
    return F.timestamp_seconds(F.round(F.unix_micros(start) / 1e6 + seconds).cast("bigint"))


def contact_plan(stations: DataFrame, registry: DataFrame, phases: DataFrame, start: str, hours: float = 24.0) -> DataFrame:
    """Each satellite's passes over each station in the ``hours`` from ``start`` (a UTC time) on.

    A satellite's place follows from its latest phase up to ``start`` and its
    registered orbit.  The cosine of its angle to a station is a cosine of the
    phase too, highest where the orbit comes nearest, so the times at which it
    rises and sets are exact and need no search.  A pass under way at ``start``
    begins there; one that never ends has no ``end_ts``.  Satellites meet the
    stations of the latitude bands that they can see, so polar stations are not
    tried for equatorial orbits.
    """
    begin = F.to_timestamp(F.lit(f"{start}+00:00"))
    latest = phases.where(F.col("at") <= begin).groupBy("satellite_id").agg(F.max(F.struct("at", "phase")).alias("seen"))
    lowest = stations.agg(F.min("min_elevation_deg")).first()[0] or 0.0
    sats = registry.where("period_s > 0").join(latest, "satellite_id").select("satellite_id", "altitude_km", "inclination_deg", "period_s", "seen.*")
    # An orbit reaches as far north and south as its inclination, and is seen a little further.
    tilt = F.degrees(F.asin(F.abs(F.sin(F.radians("inclination_deg")))))
    edge = F.least(tilt + F.degrees(geo.reach_rad(F.col("altitude_km"), lowest)) + 0.001, F.lit(90.0))
    band = lambda degrees: F.floor(degrees / BAND_DEG).cast("int")
    sats = sats.withColumn("band", F.explode(F.sequence(band(-edge), band(edge))))
    pairs = stations.withColumn("band", band(F.col("latitude_deg"))).join(sats, "band")

    i, lat, lon = (F.radians(c) for c in ("inclination_deg", "latitude_deg", "longitude_deg"))
    along = F.cos(lat) * F.cos(lon)
    across = F.cos(lat) * F.sin(lon) * F.cos(i) + F.sin(lat) * F.sin(i)
    pairs = pairs.withColumn("nearest", F.atan2(across, along))
    limit = F.cos(geo.reach_rad(F.col("altitude_km"), F.col("min_elevation_deg"))) / F.sqrt(along * along + across * across)
    pairs = pairs.withColumn("limit", limit).where("limit <= 1")
    half = F.acos(F.greatest("limit", F.lit(-1.0))) * F.col("period_s") / TWO_PI
    top = (F.col("nearest") - F.col("phase")) * F.col("period_s") / TWO_PI - _seconds(begin, F.col("at"))
    pairs = pairs.withColumns({"half": half, "top": top, "always": F.col("limit") <= -1})

    # Highest points, in seconds from the start: top + k * period.  Those whose pass overlaps the planned time count.
    first = F.floor((-F.col("half") - F.col("top")) / F.col("period_s")) + 1
    last = F.ceil((hours * 3600 + F.col("half") - F.col("top")) / F.col("period_s")) - 1
    turns = F.when(F.col("always"), F.array(first)).when(last >= first, F.sequence(first, last))
    passes = pairs.select("*", F.posexplode(turns).alias("i", "turn")).withColumn("top", F.col("top") + F.col("turn") * F.col("period_s"))
    rise, end = F.greatest(F.col("top") - F.col("half"), F.lit(0.0)), F.col("top") + F.col("half")
    highest = F.when(F.col("always") | (F.col("top") >= 0), F.col("nearest")).otherwise(F.col("nearest") - F.col("top") * TWO_PI / F.col("period_s"))
    return passes.select(
        "ground_station",
        "satellite_id",
        (F.col("i") + 1).alias("n"),
        _moment(begin, rise).alias("start_ts"),
        F.when(~F.col("always"), _moment(begin, end)).alias("end_ts"),
        geo.elevation_deg(highest, F.col("inclination_deg"), F.col("altitude_km"), F.col("latitude_deg"), F.col("longitude_deg")).alias("max_elevation_deg"),
    )


def reception_visibility(frames: DataFrame, stations: DataFrame, registry: DataFrame, phases: DataFrame, bucket_seconds: float = sequence.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Where each frame's satellite stood over the station that heard it, and whether it could be heard.

    The phase comes from the satellite's telemetry nearest in time, the earlier
    one of two that are equally near.  Frames and telemetry are put in order
    together per satellite and time bucket, so a busy satellite is spread over
    many tasks.  Frames of unknown stations or satellites, or without telemetry,
    have neither elevation nor verdict.
    """
    seen = phases.groupBy("satellite_id", "at").agg(F.max("phase").alias("phase"))
    seen = seen.select("satellite_id", "at", F.struct("at", "phase").alias("seen"), F.lit(None).cast("bigint").alias("frame_id"), F.lit(None).cast("string").alias("ground_station"))
    heard = frames.select("satellite_id", F.col("received_at").alias("at"), F.lit(None).cast(seen.schema["seen"].dataType).alias("seen"), "frame_id", "ground_station")
    rows = sequence.nearest_values(heard.unionByName(seen).withColumn("_heard", F.col("frame_id").isNotNull()), "satellite_id", ["at", "_heard"], "seen", bucket_seconds)
    before, after = F.col("before"), F.col("after")
    earlier = after.isNull() | (_seconds(F.col("at"), before["at"]) <= _seconds(after["at"], F.col("at")))
    rows = rows.where("_heard").withColumn("seen", F.when(before.isNotNull() & earlier, before).otherwise(after)).select("frame_id", "satellite_id", "ground_station", "at", "seen")
    # Frames without a satellite or a time have no place in the order.
    rows = rows.union(heard.where("satellite_id IS NULL OR at IS NULL").select(rows.columns))

    sites = stations.withColumnRenamed("ground_station", "site")
    orbits = registry.select(F.col("satellite_id").alias("sat"), "altitude_km", "inclination_deg", "period_s")
    rows = rows.join(sites, station_name("ground_station") == F.col("site"), "left").join(orbits, F.col("satellite_id") == F.col("sat"), "left")
    phase = F.col("seen.phase") + TWO_PI * _seconds(F.col("at"), F.col("seen.at")) / F.col("period_s")
    elevation = geo.elevation_deg(phase, F.col("inclination_deg"), F.col("altitude_km"), F.col("latitude_deg"), F.col("longitude_deg"))
    rows = rows.withColumn("elevation_deg", elevation)
    return rows.select("frame_id", "ground_station", "satellite_id", "elevation_deg", (F.col("elevation_deg") >= F.col("min_elevation_deg")).alias("visible"))


def outages(bronze: DataFrame, registry: DataFrame, bucket_seconds: float = sequence.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Every silence in which at least one record of a satellite is missing at its registered tick."""
    times = sequence.distinct_by_bucket(bronze.select("satellite_id", "timestamp_utc"), "satellite_id", "timestamp_utc", bucket_seconds)
    steps = sequence.neighbours(times, "satellite_id", ["timestamp_utc"], nxt=["timestamp_utc"], bucket_seconds=bucket_seconds)
    silent = _seconds(F.col("next_timestamp_utc"), F.col("timestamp_utc"))
    steps = steps.where("has_next").select("satellite_id", F.col("timestamp_utc").alias("last_seen"), F.col("next_timestamp_utc").alias("next_seen"), silent.alias("silent_s"))
    missing = F.floor(F.col("silent_s") / F.col("tick_s") + 0.5) - 1
    steps = steps.join(registry.where("tick_s > 0").select("satellite_id", "tick_s"), "satellite_id")
    return steps.withColumn("missing", missing).where("missing >= 1").drop("tick_s")
