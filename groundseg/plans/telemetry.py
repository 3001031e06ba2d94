"""Fleet analytics jobs over the bronze telemetry table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundseg.operators import ingest, orbit, telemetry
from groundseg.session import ordered_bucket_seconds
from groundseg.sources.files import read_messages, read_table


def _bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "telemetry_bronze")


def _ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    return telemetry.ordered_distinct(_bronze(spark, data_dir), ordered_bucket_seconds(spark))


def satellite_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily per-satellite counts by state, battery and CPU statistics and packets."""
    return telemetry.satellite_day_summary(_bronze(spark, data_dir))


def latest_fleet_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest record of every satellite."""
    return telemetry.latest_status(_bronze(spark, data_dir))


def state_dwell_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, seconds and runs per satellite and state."""
    return telemetry.state_dwell(_ordered(spark, data_dir), bucket_seconds=ordered_bucket_seconds(spark))


def safe_mode_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each safe-mode episode with its length check and the state it recovered to."""
    return telemetry.safe_mode_episodes(_ordered(spark, data_dir), bucket_seconds=ordered_bucket_seconds(spark))


def eclipse_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each eclipse passage with its duration and lowest battery voltage."""
    return telemetry.eclipse_intervals(_ordered(spark, data_dir), bucket_seconds=ordered_bucket_seconds(spark))


def energy_balance_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily solar, load and net energy per satellite."""
    return telemetry.energy_balance(_ordered(spark, data_dir), bucket_seconds=ordered_bucket_seconds(spark))


def observation_target_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captures and satellites per earth-observation target."""
    return telemetry.observation_targets(_bronze(spark, data_dir).dropDuplicates())


def observation_coverage_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captures and distinct targets per 10-degree cell of the ground track.

    Rows without a usable phase (null or NaN) have no position and are skipped.
    """
    obs = telemetry.observation_packets(_bronze(spark, data_dir).dropDuplicates())
    obs = obs.filter(F.col("phase").isNotNull() & ~F.isnan("phase"))
    lat = orbit.geo.latitude_deg(F.col("phase"))
    lon = orbit.geo.longitude_deg(F.col("phase"))
    cells = obs.select(
        (F.floor(lat / 10) * 10).cast("int").alias("lat_cell"),
        (F.floor(lon / 10) * 10).cast("int").alias("lon_cell"),
        "target",
    ).filter(F.col("lat_cell").isNotNull() & F.col("lon_cell").isNotNull())
    return cells.groupBy("lat_cell", "lon_cell").agg(
        F.count(F.lit(1)).alias("captures"), F.countDistinct("target").alias("targets")
    )


def downlink_image_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Housekeeping image count against the downlink report of each downlink-pass record."""
    return telemetry.downlink_reconcile(_bronze(spark, data_dir).dropDuplicates())


def science_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The science instrument time series decoded from bronze packets."""
    return telemetry.science_readings(_bronze(spark, data_dir).dropDuplicates())


def approx_distinct_satellites_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct active satellites per UTC day."""
    return telemetry.approx_distinct_satellites(_bronze(spark, data_dir))


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate CPU temperature percentiles per state."""
    return telemetry.approx_cpu_quantiles(_bronze(spark, data_dir))


def registry_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Telemetry whose satellite is unknown to the registry or whose name disagrees with it."""
    registry = read_table(spark, data_dir, "satellite_registry")
    bronze = _bronze(spark, data_dir).dropDuplicates()
    msgs = ingest.to_bronze(read_messages(spark, data_dir))
    return telemetry.registry_issues(bronze, registry, "bronze").unionByName(
        telemetry.registry_issues(msgs, registry, "messages")
    )


def ground_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latitude, longitude, speed and next phase of every bronze row (53 degrees, 5760 s, 1 s)."""
    return orbit.ground_track(_bronze(spark, data_dir))


def ground_track_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ground track with each satellite's registered inclination, period and tick."""
    return orbit.ground_track_registry(_bronze(spark, data_dir), read_table(spark, data_dir, "satellite_registry"))


def orbit_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eclipse-arc and downlink-window flags of every bronze row."""
    return orbit.orbit_zones(_bronze(spark, data_dir))


def downlink_pass_forecast(spark: SparkSession, data_dir: str, horizon_h: float = 24.0) -> DataFrame:
    """Each satellite's downlink windows in the next day, from its latest phase and period."""
    latest = telemetry.latest_status(_bronze(spark, data_dir))
    return orbit.downlink_windows(latest, read_table(spark, data_dir, "satellite_registry"), horizon_h)


# Reference SQL (DuckDB) stating what the jobs above return, used to test them.

_DISTINCT_ORDERED = """
WITH d AS (SELECT DISTINCT * FROM telemetry_bronze),
o AS (
  SELECT satellite_id, timestamp_utc, state, orbital.phase_rad AS phase, power.battery_v AS battery_v,
         power.solar_w AS solar_w, power.consumption_w AS consumption_w,
         lag(state) OVER w AS prev_state, lead(state) OVER w AS next_state,
         lead(timestamp_utc) OVER w AS next_ts, row_number() OVER w AS idx,
         count(*) OVER (PARTITION BY satellite_id) AS n
  FROM d
  WINDOW w AS (PARTITION BY satellite_id ORDER BY timestamp_utc, state NULLS FIRST, orbital.phase_rad NULLS FIRST)
)
"""

SATELLITE_DAY_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM telemetry_bronze)
SELECT satellite_id, CAST(timezone('UTC', timestamp_utc) AS DATE) AS day,
       count(*) AS records,
       count(*) FILTER (WHERE state = 'NOMINAL') AS nominal,
       count(*) FILTER (WHERE state = 'ECLIPSE') AS eclipse,
       count(*) FILTER (WHERE state = 'SAFE_MODE') AS safe_mode,
       count(*) FILTER (WHERE state = 'DOWNLINK_PASS') AS downlink,
       min(power.battery_v) FILTER (WHERE NOT isnan(power.battery_v)) AS min_battery_v,
       max(power.battery_v) FILTER (WHERE NOT isnan(power.battery_v)) AS max_battery_v,
       avg(power.battery_v) FILTER (WHERE NOT isnan(power.battery_v)) AS avg_battery_v,
       max(thermal.cpu_temp_c) FILTER (WHERE NOT isnan(thermal.cpu_temp_c)) AS max_cpu_temp_c,
       CAST(sum(coalesce(len(payload_packets), 0)) AS BIGINT) AS packets
FROM d GROUP BY 1, 2
"""

LATEST_FLEET_STATUS_SQL = """
SELECT satellite_id, timestamp_utc, state, power.battery_v AS battery_v, thermal.cpu_temp_c AS cpu_temp_c,
       orbital.phase_rad AS phase_rad
FROM telemetry_bronze
QUALIFY row_number() OVER (PARTITION BY satellite_id
        ORDER BY timestamp_utc DESC, state DESC NULLS LAST, orbital.phase_rad DESC NULLS LAST) = 1
"""

STATE_DWELL_SUMMARY_SQL = _DISTINCT_ORDERED + """
SELECT satellite_id, state, count(*) AS records,
       CAST(sum(CASE WHEN next_ts IS NULL THEN 0.0 ELSE (epoch_us(next_ts) - epoch_us(timestamp_utc)) / 1e6 END) AS DOUBLE) AS dwell_s,
       count(*) FILTER (WHERE idx = 1 OR prev_state IS DISTINCT FROM state) AS runs
FROM o WHERE state IS NOT NULL GROUP BY 1, 2
"""

_RUNS = """
, r AS (
  SELECT *, sum(CASE WHEN state = '{state}' AND (idx = 1 OR prev_state IS DISTINCT FROM state) THEN 1 ELSE 0 END)
            OVER (PARTITION BY satellite_id ORDER BY idx) AS run
  FROM o
), g AS (
  SELECT satellite_id, run, min(timestamp_utc) AS start_ts, max(timestamp_utc) AS end_ts, count(*) AS records,
         min(idx) AS first_idx, max(idx) AS last_idx, max(n) AS n, arg_max_null(next_state, idx) AS next_state,
         min(battery_v) FILTER (WHERE NOT isnan(battery_v)) AS min_battery_v
  FROM r WHERE state = '{state}' GROUP BY 1, 2
)
"""

SAFE_MODE_EPISODES_SQL = _DISTINCT_ORDERED + _RUNS.format(state="SAFE_MODE") + """
SELECT satellite_id, start_ts, end_ts, records, first_idx > 1 AND last_idx < n AS complete,
       CASE WHEN last_idx < n THEN next_state END AS recovered_to,
       CASE WHEN first_idx > 1 AND last_idx < n THEN records = 30 END AS length_ok
FROM g
"""

ECLIPSE_INTERVALS_SQL = _DISTINCT_ORDERED + _RUNS.format(state="ECLIPSE") + """
SELECT satellite_id, start_ts, end_ts, (epoch_us(end_ts) - epoch_us(start_ts)) / 1e6 AS duration_s,
       records, min_battery_v
FROM g
"""

ENERGY_BALANCE_DAILY_SQL = _DISTINCT_ORDERED + """
, e AS (
  SELECT satellite_id, CAST(timezone('UTC', timestamp_utc) AS DATE) AS day,
         CASE WHEN next_ts IS NULL THEN 0.0 ELSE (epoch_us(next_ts) - epoch_us(timestamp_utc)) / 1e6 END AS dwell,
         CASE WHEN solar_w IS NULL OR isnan(solar_w) THEN 0.0 ELSE solar_w END AS s,
         CASE WHEN consumption_w IS NULL OR isnan(consumption_w) THEN 0.0 ELSE consumption_w END AS c
  FROM o
)
SELECT satellite_id, day, sum(s * dwell / 3600.0) AS solar_wh, sum(c * dwell / 3600.0) AS load_wh,
       sum(s * dwell / 3600.0) - sum(c * dwell / 3600.0) AS net_wh
FROM e GROUP BY 1, 2
"""

_TRACK = """
SELECT b.satellite_id, b.timestamp_utc,
       round(degrees(asin(sin(radians({inc})) * sin(b.orbital.phase_rad))), 4) AS lat,
       round(degrees(atan2(cos(radians({inc})) * sin(b.orbital.phase_rad), cos(b.orbital.phase_rad))), 4) AS lon,
       CASE WHEN {known} THEN round(sqrt(398600.0 / (6371.0 + b.orbital.altitude_km)), 3) END AS speed,
       round(CASE WHEN b.orbital.phase_rad + 2 * pi() * {dt} / {period} >= 0
                  THEN fmod(b.orbital.phase_rad + 2 * pi() * {dt} / {period}, 2 * pi())
                  ELSE fmod(fmod(b.orbital.phase_rad + 2 * pi() * {dt} / {period}, 2 * pi()) + 2 * pi(), 2 * pi()) END, 6)
         AS next_phase
FROM telemetry_bronze b {join}
"""

GROUND_TRACK_SQL = _TRACK.format(inc="53.0", dt="1.0", period="5760.0", join="", known="true")

GROUND_TRACK_REGISTRY_SQL = _TRACK.format(
    inc="r.inclination_deg", dt="r.tick_s", period="r.period_s",
    join="LEFT JOIN satellite_registry r ON b.satellite_id = r.satellite_id", known="r.satellite_id IS NOT NULL",
)

ORBIT_ZONES_SQL = """
SELECT satellite_id, timestamp_utc,
       CASE WHEN orbital.phase_rad IS NULL THEN NULL
            ELSE NOT isnan(orbital.phase_rad) AND orbital.phase_rad BETWEEN 0.64 * pi() AND 1.36 * pi() END AS in_eclipse,
       CASE WHEN orbital.phase_rad IS NULL THEN NULL
            ELSE NOT isnan(orbital.phase_rad) AND (orbital.phase_rad < 0.1 OR orbital.phase_rad > 2 * pi() - 0.1) END
         AS in_downlink
FROM telemetry_bronze
"""

