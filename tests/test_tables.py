"""Day-partitioned catalog tables: typing, appends, pruning, merges and compaction."""

from __future__ import annotations


import pytest
from pyspark.sql import functions as F

from groundseg.plans import tables
from groundseg.schemas import WEATHER
from groundseg.session import new_work_dir, run_token
from groundseg.sources import catalog
from groundseg.sources.files import read_table
from tests.bronze_rows import bronze, record
from tests.compare import same_rows, spark_rows


def test_typed_rows_fail_on_values_that_do_not_fit(spark):
    name = tables.create_weather_table(spark, f"climate.weather_{run_token()}")
    bad = spark.createDataFrame([("2026-01-01 00:00:00", "warm", "1", "2", "x", "0", "0")],
                                "datetime string, temp string, lat string, long string, cloud_coverage string, "
                                "precip string, wind_speed string")
    with pytest.raises(Exception):
        catalog.typed(bad, catalog.table_schema(spark, name)).collect()
    good = bad.withColumn("temp", F.lit("71.5"))
    row = catalog.typed(good, catalog.table_schema(spark, name)).first()
    assert row.temp == 71.5 and catalog.table_schema(spark, name) == WEATHER


def test_create_twice_keeps_rows_and_null_days(spark, sf001):
    name = tables.create_weather_table(spark, f"climate.weather_{run_token()}")
    rows = read_table(spark, sf001, "weather").unionByName(
        spark.createDataFrame([(None, 1.0, 2.0, 3.0, "fog", 0.0, 0.0)], WEATHER))
    catalog.append(spark, rows, name)
    tables.create_weather_table(spark, name)
    assert catalog.scan(spark, name).count() == rows.count()
    assert catalog.scan(spark, name).filter(F.col("datetime").isNull()).count() == 1


def test_day_range_scan_prunes_partitions(spark):
    name = tables.create_bronze_table(spark, f"bronze.telemetry_{run_token()}")
    rows = [record("S", day * 86400 + 5, "NOMINAL") for day in range(5)]
    catalog.append(spark, bronze(spark, rows), name)
    got = catalog.scan_days(spark, name, "2026-03-03", "2026-03-04")
    assert sorted(r.timestamp_utc.day for r in got.collect()) == [3, 4]
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(timestamp_utc_day" in plan


def test_merge_prefers_messages_and_latest_offset(spark):
    name = tables.create_bronze_table(spark, f"bronze.telemetry_{run_token()}")
    existing = [record("S", 1, "NOMINAL", battery=1.0), record("S", 1, "NOMINAL", battery=1.0),
                record("S", 2, "NOMINAL", battery=2.0), record("", 3, "NOMINAL", battery=3.0),
                record("S", 86400 * 3, "NOMINAL", battery=9.0)]
    catalog.append(spark, bronze(spark, existing), name)
    upd = bronze(spark, [record("S", 2, "ECLIPSE", battery=20.0), record("S", 2, "SAFE_MODE", battery=21.0),
                         record("S", 4, "NOMINAL", battery=4.0)])
    upd = upd.withColumn("partition", F.lit(0)).withColumn("offset", F.monotonically_increasing_id())
    catalog.upsert(spark, name, upd, ["satellite_id", "timestamp_utc"], ["partition", "offset"],
                   new_work_dir(spark, "merge-test"))
    got = {(r.satellite_id, r.timestamp_utc.second, r.timestamp_utc.day): r for r in catalog.scan(spark, name).collect()}
    assert len(got) == 5 and catalog.scan(spark, name).count() == 5
    assert got[("S", 2, 2)].state == "SAFE_MODE"
    assert got[("", 3, 2)].power.battery_v == 3.0 and got[("S", 0, 5)].power.battery_v == 9.0


def test_compaction_keeps_rows_and_reduces_files(spark, sf001):
    name = tables.create_bronze_table(spark, f"bronze.telemetry_{run_token()}")
    src = read_table(spark, sf001, "telemetry_bronze")
    for part in src.randomSplit([1.0] * 6, seed=1):
        catalog.append(spark, part, name)
    before = spark_rows(catalog.scan(spark, name))
    files_before = len(spark.table(name).inputFiles())
    catalog.compact(spark, name)
    after = spark_rows(catalog.scan(spark, name))
    ok, msg = same_rows(before, after)
    assert ok, msg
    assert len(spark.table(name).inputFiles()) < files_before


def test_append_twice_doubles(spark, sf0001):
    got = tables.table_append_repeat(spark, sf0001, appends=3)
    assert got.count() == 3 * read_table(spark, sf0001, "weather").count()


def test_describe_bronze_columns(spark, sf0001):
    rows = tables.create_partitioned_table(spark, sf0001).collect()
    assert [r.col_name for r in rows][:3] == ["satellite_id", "satellite_name", "timestamp_utc"]
    assert [r.col_name for r in rows if r.is_partition_source] == ["timestamp_utc"]


def test_creating_again_keeps_rows(spark, sf0001):
    name = f"bronze.kept_{run_token()}"
    tables.create_partitioned_table(spark, sf0001, name)
    assert catalog.scan(spark, name).count() == read_table(spark, sf0001, "telemetry_bronze").count()


def test_merge_leaves_no_repeated_key_on_any_day(spark, sf0001):
    name = tables.load_bronze(spark, sf0001)
    keys = ["satellite_id", "timestamp_utc"]
    one = catalog.scan(spark, name).limit(1).withColumn("partition", F.lit(0))
    catalog.upsert(spark, name, one, keys, ["partition"], staging_dir=new_work_dir(spark, "merge-test"))
    rows = catalog.scan(spark, name)
    assert rows.count() == rows.select(*keys).distinct().count() == read_table(spark, sf0001, "telemetry_bronze").select(*keys).distinct().count()


def test_compaction_writes_days_side_by_side(spark, sf0001, monkeypatch):
    from pyspark.sql import DataFrameWriter

    name, setting, seen = tables.load_bronze(spark, sf0001), "spark.sql.maxConcurrentOutputFileWriters", []
    before, write = spark.conf.get(setting), DataFrameWriter.parquet

    def spy(self, *args, **options):
        seen.append(int(spark.conf.get(setting)))
        return write(self, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy)
    catalog.compact(spark, name)
    # With no file open beside another, Spark sorts all rows of a task by day before it writes them.
    assert seen == [catalog.OPEN_DAYS] and spark.conf.get(setting) == before
