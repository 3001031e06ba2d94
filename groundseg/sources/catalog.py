"""Catalog tables partitioned by the UTC day of a timestamp, stored as zstd Parquet.

The session catalog cannot partition by ``days(ts)`` itself, so each table
carries a date column ``<ts>_day`` derived from the timestamp; it is the
partition column on disk and is hidden from scans.  Day-range scans filter on
it, so only the requested partitions are listed and read.  Table folders live
under the session's shared work folder, never in a machine-local warehouse.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from groundseg.functions.timefmt import utc_day
from groundseg.session import work_root

PARTITION_SOURCE_PROPERTY = "groundseg.partition_source"
TARGET_FILE_BYTES = 256 * 1024 * 1024
#: Days that one task of a compaction writes side by side; if it has more, it sorts the rest.
OPEN_DAYS = 32


def day_column(time_col: str) -> str:
    return f"{time_col}_day"


def warehouse(spark: SparkSession) -> str:
    """The shared folder of all table folders."""
    return f"{work_root(spark)}/warehouse"


def _location(spark: SparkSession, *parts: str) -> str:
    return "/".join([warehouse(spark), *parts])


def folder_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of what a folder holds; none if it does not exist."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []


def create_namespace(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a namespace (database) if it does not exist, under the shared work folder."""
    loc = location or _location(spark, f"{name}.db")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{loc}'")


def create_day_partitioned_table(
    spark: SparkSession, table: str, columns_ddl: str, time_col: str, location: str | None = None
) -> None:
    """Create ``table`` if absent, partitioned by the UTC day of ``time_col``, zstd Parquet files."""
    ns, _, name = table.rpartition(".")
    if ns:
        create_namespace(spark, ns)
    loc = location or _location(spark, f"{ns or 'default'}.db", f"{name}-{uuid.uuid4().hex[:8]}")
    day = day_column(time_col)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({columns_ddl}, {day} DATE) USING parquet "
        f"PARTITIONED BY ({day}) LOCATION '{loc}' OPTIONS (compression 'zstd') "
        f"TBLPROPERTIES ('{PARTITION_SOURCE_PROPERTY}' = '{time_col}')"
    )


def partition_source(spark: SparkSession, table: str) -> str:
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    return props[PARTITION_SOURCE_PROPERTY]


def table_schema(spark: SparkSession, table: str) -> StructType:
    """The table's columns as users see them (without the hidden day column)."""
    hidden = day_column(partition_source(spark, table))
    return StructType([f for f in spark.table(table).schema.fields if f.name != hidden])


def typed(df: DataFrame, schema: StructType) -> DataFrame:
    """Rows typed with a table schema: its column names, order and types.

    Each column is cast under ANSI rules, so a value that does not fit its type
    fails the job instead of silently becoming null.
    """
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def append(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Append rows, typed by the table schema, into their day partitions.

    Each append is one write job whose files become visible at job commit.
    """
    src = partition_source(spark, table)
    rows = typed(df, table_schema(spark, table))
    rows.withColumn(day_column(src), utc_day(src)).write.insertInto(table)


def overwrite(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Replace every row of the table with ``df``."""
    src = partition_source(spark, table)
    rows = typed(df, table_schema(spark, table))
    rows.withColumn(day_column(src), utc_day(src)).write.insertInto(table, overwrite=True)


def scan(spark: SparkSession, table: str) -> DataFrame:
    """Every row of the table, by name, without the hidden day column."""
    return spark.table(table).drop(day_column(partition_source(spark, table)))


def scan_days(spark: SparkSession, table: str, first_day: str, last_day: str) -> DataFrame:
    """Rows whose timestamp falls on ``first_day`` .. ``last_day`` (UTC, inclusive).

    The predicate on the day column prunes partitions; the timestamp predicate
    keeps the result exact even for rows stored under another day.
    """
    src = partition_source(spark, table)
    day = F.col(day_column(src))
    first, last = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    d = spark.table(table).where(day.between(first, last)).where(utc_day(src).between(first, last))
    return d.drop(day_column(src))


def describe_columns(spark: SparkSession, table: str) -> DataFrame:
    """One row per user column: name, type and whether the day partitioning derives from it."""
    src = partition_source(spark, table)
    rows = [(f.name, f.dataType.simpleString(), f.name == src) for f in table_schema(spark, table).fields]
    return spark.createDataFrame(rows, "col_name string, data_type string, is_partition_source boolean")


def _folder_bytes(spark: SparkSession, location: str) -> int:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(path).getLength())


def table_location(spark: SparkSession, table: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    return next(r["data_type"] for r in rows if r["col_name"] == "Location")


def compact(spark: SparkSession, table: str, target_file_bytes: int = TARGET_FILE_BYTES) -> str:
    """Rewrite each day partition into fewer, larger files and switch to them atomically.

    Rows are range-partitioned by (day, satellite, time) into about
    size / target_file_bytes tasks, so a large day is written by many tasks and
    no task gets more than one file's worth of rows.  A task writes the few days
    of its range side by side as their rows arrive: sorting them by day first
    would take many times the size of the file in memory.  The new files go to a
    fresh folder; then each partition is pointed at its new folder with one
    catalog update, so readers of a partition see its old files or its new
    ones, never a mix.  The null-day partition, if any, is left as it is.
    Returns the new folder.
    """
    src = partition_source(spark, table)
    day = day_column(src)
    old = table_location(spark, table)
    n = max(1, -(-_folder_bytes(spark, old) // int(target_file_bytes)))
    new = f"{old.rstrip('/')}-compacted-{uuid.uuid4().hex[:8]}"
    rows = spark.table(table).where(F.col(day).isNotNull())
    order = [c for c in ("satellite_id", src) if c in rows.columns]
    previous = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", OPEN_DAYS)
    try:
        rows.repartitionByRange(n, day, *order).write.partitionBy(day).option("compression", "zstd").parquet(new)
    finally:
        spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", previous)
    days = [r[0] for r in rows.select(day).distinct().collect()]
    for d in sorted(days):
        spark.sql(f"ALTER TABLE {table} PARTITION ({day} = DATE'{d.isoformat()}') SET LOCATION '{new}/{day}={d.isoformat()}'")
    spark.catalog.refreshTable(table)
    return new


def upsert(
    spark: SparkSession, table: str, updates: DataFrame, keys: list[str], rank: list[str], staging_dir: str
) -> None:
    """Merge ``updates`` into ``table`` so each key appears once.

    For each key the winner is an update row over an existing row, and among
    updates the one with the greatest ``rank`` columns.  Only days that hold
    updates, or a key that is there twice, are rewritten (copy-on-write); to
    find those, the keys of the other days are read.  The updates, which may be
    costly to make, and the merged days are staged under ``staging_dir``; then
    the days are swapped in with a dynamic-partition overwrite.
    """
    src = partition_source(spark, table)
    day = day_column(src)
    cols = [f.name for f in table_schema(spark, table).fields]
    upd = updates.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in table_schema(spark, table).fields],
        F.lit(1).alias("_prio"),
        *[F.col(c).alias(f"_r{i}") for i, c in enumerate(rank)],
    )
    upd.write.mode("errorifexists").option("compression", "zstd").parquet(f"{staging_dir}/updates")
    upd = spark.read.schema(upd.schema).parquet(f"{staging_dir}/updates")
    every = spark.table(table).select(*keys, day).union(upd.select(*keys, utc_day(src).alias(day)))
    twice = every.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.collect_set(day).alias("_days")).where(F.col("_n") > 1)
    touched = twice.select(F.explode("_days").alias(day)).union(upd.select(utc_day(src).alias(day))).distinct()
    old = spark.table(table).join(touched, day, "left_semi").select(*cols).withColumns(
        {"_prio": F.lit(0), **{f"_r{i}": F.lit(None).cast(updates.schema[c].dataType) for i, c in enumerate(rank)}}
    )
    order = F.struct("_prio", *[f"_r{i}" for i in range(len(rank))])
    merged = (
        old.unionByName(upd)
        .groupBy(*keys)
        .agg(F.max_by(F.struct(*[c for c in cols if c not in keys]), order).alias("_v"))
        .select(*keys, "_v.*")
        .select(*cols)
    )
    merged.withColumn(day, utc_day(src)).write.mode("errorifexists").option("compression", "zstd").parquet(f"{staging_dir}/merged")
    staged = spark.read.parquet(f"{staging_dir}/merged").select(*cols, day)
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        staged.write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
