"""Ground track, orbit zones and downlink-window forecasts."""

from __future__ import annotations



from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundseg.config import (
    DEFAULT_INCLINATION_DEG,
    DEFAULT_PERIOD_S,
    DOWNLINK_HALF_WIDTH_RAD,
    TWO_PI,
)
from groundseg.functions import orbit as geo


def ground_track(
    bronze: DataFrame,
    inclination_deg=DEFAULT_INCLINATION_DEG,
    period_s=DEFAULT_PERIOD_S,
    dt_s=1.0,
) -> DataFrame:
    """Latitude, longitude, orbital speed and the phase ``dt_s`` ahead for every row.

    The parameters may be numbers or columns (per-satellite values).
    """
    phase = F.col("orbital.phase_rad")
    keep = [c for c in ("_known",) if c in bronze.columns]
    return bronze.select(
        "satellite_id",
        "timestamp_utc",
        *keep,
        geo.latitude_deg(phase, inclination_deg).alias("lat"),
        geo.longitude_deg(phase, inclination_deg).alias("lon"),
        geo.orbital_speed_km_s(F.col("orbital.altitude_km")).alias("speed"),
        geo.advance_phase(phase, dt_s, period_s).alias("next_phase"),
    )


def ground_track_registry(bronze: DataFrame, registry: DataFrame) -> DataFrame:
    """Ground track with each satellite's own inclination, period and tick from the registry.

    The registry has one row per satellite; Catalyst broadcasts it only when
    its measured size is under the broadcast threshold, else it shuffles.
    """
    reg = registry.select(
        F.col("satellite_id").alias("_rid"),
        F.col("inclination_deg").alias("_inc"),
        F.col("period_s").alias("_period"),
        F.col("tick_s").alias("_tick"),
    )
    j = bronze.join(reg, bronze["satellite_id"] == reg["_rid"], "left")
    track = ground_track(j.withColumn("_known", F.col("_rid").isNotNull()), F.col("_inc"), F.col("_period"), F.col("_tick"))
    return track.withColumn("speed", F.when(F.col("_known"), F.col("speed"))).drop("_known")


def orbit_zones(bronze: DataFrame) -> DataFrame:
    """Eclipse-arc and downlink-window flags from the stored phase."""
    phase = F.col("orbital.phase_rad")
    return bronze.select(
        "satellite_id",
        "timestamp_utc",
        geo.in_eclipse_arc(phase).alias("in_eclipse"),
        geo.in_downlink_window(phase).alias("in_downlink"),
    )


def downlink_windows(latest: DataFrame, registry: DataFrame, horizon_h: float = 24.0) -> DataFrame:
    """Next downlink windows per satellite from its latest phase and registered period.

    The unwrapped phase crosses a multiple of 2*pi once per orbit; the window
    is the interval where it lies within 0.1 rad of it.  Each satellite yields
    at most horizon / period + 2 windows, generated with ``sequence`` and
    ``posexplode`` on the executors.
    """
    reg = registry.select(F.col("satellite_id").alias("_rid"), F.col("period_s").alias("period_s"))
    d = latest.filter(F.col("phase_rad").isNotNull()).join(reg, F.col("satellite_id") == F.col("_rid"), "inner")
    phi0 = F.pmod(F.col("phase_rad"), F.lit(TWO_PI))
    w = DOWNLINK_HALF_WIDTH_RAD
    horizon_s = float(horizon_h) * 3600.0
    first_m = F.floor((phi0 - w) / F.lit(TWO_PI)) + 1
    count = F.floor(F.lit(horizon_s) / F.col("period_s")) + 2
    d = d.filter(~F.isnan(F.col("phase_rad")) & (F.col("period_s") > 0)).select(
        "satellite_id", "timestamp_utc", "period_s", phi0.alias("phi0"),
        F.posexplode(F.sequence(first_m.cast("bigint"), (first_m + count).cast("bigint"))).alias("i", "m"),
    )
    to_s = F.col("period_s") / F.lit(TWO_PI)
    start_s = (F.col("m") * F.lit(TWO_PI) - w - F.col("phi0")) * to_s
    end_s = (F.col("m") * F.lit(TWO_PI) + w - F.col("phi0")) * to_s
    t0 = F.unix_micros("timestamp_utc")
    d = d.select(
        "satellite_id",
        (F.col("i") + 1).cast("int").alias("n"),
        F.timestamp_micros(t0 + F.round(F.greatest(start_s, F.lit(0.0)) * 1e6).cast("bigint")).alias("start_ts"),
        F.timestamp_micros(t0 + F.round(end_s * 1e6).cast("bigint")).alias("end_ts"),
        start_s.alias("_start_s"),
    )
    return d.filter(F.col("_start_s") <= horizon_s).drop("_start_s")



