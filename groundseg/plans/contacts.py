"""Jobs on orbits, and on contacts between satellites and ground stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from groundseg.operators import contacts, period
from groundseg.plans.ingest import ingest_rows
from groundseg.session import ordered_bucket_seconds
from groundseg.sources.files import read_table


def _phases(spark: SparkSession, data_dir: str) -> DataFrame:
    return contacts.phase_history(read_table(spark, data_dir, "telemetry_bronze"), ingest_rows(spark, data_dir))


def ground_contact_plan(spark: SparkSession, data_dir: str, start: str = "2026-03-09 00:00:00") -> DataFrame:
    """Passes of every satellite over every ground station in the 24 hours after the recorded week."""
    stations, registry = (read_table(spark, data_dir, t) for t in ("ground_stations", "satellite_registry"))
    return contacts.contact_plan(stations, registry, _phases(spark, data_dir), start)


def reception_visibility_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each received frame's satellite stood high enough over the station that reports it."""
    frames, stations, registry = (read_table(spark, data_dir, t) for t in ("downlink_frames", "ground_stations", "satellite_registry"))
    return contacts.reception_visibility(frames, stations, registry, _phases(spark, data_dir), ordered_bucket_seconds(spark))


def telemetry_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches in which a satellite's telemetry fell silent, with the records missing at its tick."""
    return contacts.outages(read_table(spark, data_dir, "telemetry_bronze"), read_table(spark, data_dir, "satellite_registry"), ordered_bucket_seconds(spark))


def orbit_period_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every satellite's actual orbital period, and whether it has drifted from the registered one."""
    return period.fitted_periods(_phases(spark, data_dir), read_table(spark, data_dir, "satellite_registry"), bucket_seconds=ordered_bucket_seconds(spark))


#: Reference SQL (DuckDB) of the outages.
TELEMETRY_OUTAGES_SQL = """
WITH steps AS (
  SELECT satellite_id, timestamp_utc AS last_seen, lead(timestamp_utc) OVER (PARTITION BY satellite_id ORDER BY timestamp_utc) AS next_seen
  FROM (SELECT DISTINCT satellite_id, timestamp_utc FROM telemetry_bronze)
), silent AS (
  SELECT satellite_id, last_seen, next_seen, (epoch_us(next_seen) - epoch_us(last_seen)) / 1e6 AS silent_s, tick_s
  FROM steps JOIN satellite_registry USING (satellite_id) WHERE next_seen IS NOT NULL
)
SELECT satellite_id, last_seen, next_seen, silent_s, CAST(floor(silent_s / tick_s + 0.5) AS BIGINT) - 1 AS missing
FROM silent WHERE floor(silent_s / tick_s + 0.5) >= 2
"""
