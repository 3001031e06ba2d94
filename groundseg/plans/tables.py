"""Table jobs: namespaces, day-partitioned tables, typed appends, scans, merges.

Each job creates its tables under fresh names (a run token after the given
name) so that running a job twice in one session starts from an empty table;
library functions take any table name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundseg.functions.timefmt import utc_day
from groundseg.operators import ingest, telemetry
from groundseg.schemas import BRONZE_DDL, WEATHER_DDL
from groundseg.session import new_work_dir, run_token
from groundseg.sources import catalog
from groundseg.sources.files import read_messages, read_table

SILVER_DDL = (
    "satellite_id STRING, satellite_name STRING, timestamp_utc TIMESTAMP, state STRING, "
    "altitude_km DOUBLE, latitude_deg DOUBLE, longitude_deg DOUBLE, velocity_km_s DOUBLE, phase_rad DOUBLE, "
    "battery_v DOUBLE, solar_w DOUBLE, consumption_w DOUBLE, cpu_temp_c DOUBLE, battery_temp_c DOUBLE, "
    "structure_temp_c DOUBLE, packets INT"
)


def _fresh(name: str) -> str:
    return f"{name}_{run_token()}"


def create_weather_table(spark: SparkSession, table: str = "climate.weather") -> str:
    """Create the climate namespace and the day-partitioned weather table if absent."""
    catalog.create_day_partitioned_table(spark, table, WEATHER_DDL, "datetime")
    return table


def create_bronze_table(spark: SparkSession, table: str = "bronze.telemetry") -> str:
    """Create the bronze namespace and the nested telemetry table, partitioned by day, if absent."""
    catalog.create_day_partitioned_table(spark, table, BRONZE_DDL, "timestamp_utc")
    return table


def weather_table_load(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Create the weather table, append every weather row typed by its schema, read it back."""
    name = create_weather_table(spark, table or _fresh("climate.weather"))
    catalog.append(spark, read_table(spark, data_dir, "weather"), name)
    return catalog.scan(spark, name)


def weather_table_scan(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """The batch job reading the whole weather table by name (loaded first when given no table)."""
    if table is None:
        table = create_weather_table(spark, _fresh("climate.weather"))
        catalog.append(spark, read_table(spark, data_dir, "weather"), table)
    return spark.sql(f"SELECT * FROM {table}").drop(catalog.day_column("datetime"))


def typed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather rows typed with the schema looked up from the weather table."""
    name = create_weather_table(spark, _fresh("climate.weather"))
    return catalog.typed(read_table(spark, data_dir, "weather"), catalog.table_schema(spark, name))


def table_append_repeat(spark: SparkSession, data_dir: str, appends: int = 2) -> DataFrame:
    """The whole weather table appended ``appends`` times to an empty table, then scanned."""
    name = create_weather_table(spark, _fresh("climate.weather"))
    rows = read_table(spark, data_dir, "weather")
    for _ in range(appends):
        catalog.append(spark, rows, name)
    return catalog.scan(spark, name)


def create_partitioned_table(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Create the bronze table, load it, create it again, which keeps its rows, and describe its columns."""
    name = load_bronze(spark, data_dir, table)
    create_bronze_table(spark, name)
    return catalog.describe_columns(spark, name)


def load_bronze(spark: SparkSession, data_dir: str, table: str | None = None) -> str:
    """A day-partitioned bronze table holding the given bronze rows."""
    name = create_bronze_table(spark, table or _fresh("bronze.telemetry"))
    catalog.append(spark, read_table(spark, data_dir, "telemetry_bronze"), name)
    return name


def bronze_day_range_scan(
    spark: SparkSession, data_dir: str, first_day: str = "2026-03-03", last_day: str = "2026-03-05"
) -> DataFrame:
    """Bronze rows of the given UTC days, reading only those day partitions."""
    return catalog.scan_days(spark, load_bronze(spark, data_dir), first_day, last_day)


def batch_backfill_bronze(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Rebuild the bronze table from the whole log in one batch, replacing its rows."""
    name = create_bronze_table(spark, table or _fresh("bronze.telemetry"))
    catalog.overwrite(spark, ingest.to_bronze(read_messages(spark, data_dir)), name)
    return catalog.scan(spark, name)


def bronze_merge_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the ingested log into bronze by (satellite_id, timestamp_utc); messages win."""
    name = load_bronze(spark, data_dir)
    updates = ingest.to_bronze(read_messages(spark, data_dir), keep_routing=True)
    catalog.upsert(
        spark, name, updates, ["satellite_id", "timestamp_utc"], ["partition", "offset"],
        staging_dir=new_work_dir(spark, "merge-staging"),
    )
    return catalog.scan(spark, name)


def silver_flat_telemetry(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """A flat, de-duplicated silver table with one column per measurement."""
    name = table or _fresh("silver.telemetry")
    catalog.create_day_partitioned_table(spark, name, SILVER_DDL, "timestamp_utc")
    bronze = read_table(spark, data_dir, "telemetry_bronze").filter(F.col("satellite_id") != "")
    catalog.append(spark, telemetry.flatten(bronze.dropDuplicates()), name)
    return catalog.scan(spark, name)


def weather_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily observations, temperature statistics and precipitation per station position."""
    w = read_table(spark, data_dir, "weather").filter(F.col("datetime").isNotNull())
    return w.groupBy(utc_day("datetime").alias("day"), "lat", "long").agg(
        F.count(F.lit(1)).alias("observations"),
        F.avg("temp").alias("avg_temp"),
        F.min("temp").alias("min_temp"),
        F.max("temp").alias("max_temp"),
        F.sum("precip").alias("total_precip"),
    )


# Reference SQL (DuckDB) stating what the jobs above return, used to test them.

WEATHER_ROWS_SQL = "SELECT datetime, temp, lat, long, cloud_coverage, precip, wind_speed FROM weather"

WEATHER_ROWS_TWICE_SQL = WEATHER_ROWS_SQL + " UNION ALL " + WEATHER_ROWS_SQL

WEATHER_DAILY_STATS_SQL = """
SELECT CAST(timezone('UTC', datetime) AS DATE) AS day, lat, long, count(*) AS observations,
       avg(temp) AS avg_temp, min(temp) AS min_temp, max(temp) AS max_temp, sum(precip) AS total_precip
FROM weather WHERE datetime IS NOT NULL GROUP BY 1, 2, 3
"""

SILVER_FLAT_TELEMETRY_SQL = """
SELECT satellite_id, satellite_name, timestamp_utc, state,
       orbital.altitude_km AS altitude_km, orbital.latitude_deg AS latitude_deg, orbital.longitude_deg AS longitude_deg,
       orbital.velocity_km_s AS velocity_km_s, orbital.phase_rad AS phase_rad,
       power.battery_v AS battery_v, power.solar_w AS solar_w, power.consumption_w AS consumption_w,
       thermal.cpu_temp_c AS cpu_temp_c, thermal.battery_temp_c AS battery_temp_c,
       thermal.structure_temp_c AS structure_temp_c, CAST(coalesce(len(payload_packets), 0) AS INTEGER) AS packets
FROM (SELECT DISTINCT * FROM telemetry_bronze) WHERE satellite_id <> ''
"""

BRONZE_DAY_RANGE_SCAN_SQL = """
SELECT * FROM telemetry_bronze
WHERE CAST(timezone('UTC', timestamp_utc) AS DATE) BETWEEN DATE '2026-03-03' AND DATE '2026-03-05'
"""
