"""Named tables that several writers feed at once: streams, batch loads, repairs and compaction.

Each write is a load: files in a folder of their own, listed in the catalog under
the name of its source and a number.  Table properties say up to which number the
loads of each source count, and up to which they have been replaced by a merged
one.  One property update therefore shows a whole load, or swaps many loads for
one, and a load that stopped half-way is never seen.  A writer that repeats a
number it has already stored, as a restarted stream does, adds nothing.

Writers may take turns in any order, but only one may finish at a time: the
catalog replaces a table's properties as a whole.  Replaced files stay on disk for
readers that still use them.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from groundseg.functions.timefmt import utc_day
from groundseg.sources import catalog

SOURCE, NUMBER = "load_source", "load_number"
#: The source of loads that replace others.
MERGED = "merged"
_UPTO, _AFTER, _FORMAT = "groundseg.loads.upto.", "groundseg.loads.after.", "groundseg.loads.format"

#: For each source the numbers that count: those after the first, up to the second.
Snapshot = dict[str, tuple[int, int]]


def create_table(spark: SparkSession, table: str, columns_ddl: str, time_col: str, file_format: str = "parquet", location: str | None = None) -> None:
    """Create ``table`` if absent, partitioned by the UTC day of ``time_col``, for any number of writers."""
    namespace, _, name = table.rpartition(".")
    if namespace:
        catalog.create_namespace(spark, namespace)
    location = location or f"{catalog.warehouse(spark)}/{namespace or 'default'}.db/{name}-{uuid.uuid4().hex[:8]}"
    day = catalog.day_column(time_col)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({columns_ddl}, {day} DATE, {SOURCE} STRING, {NUMBER} BIGINT) USING {file_format} "
        f"PARTITIONED BY ({day}, {SOURCE}, {NUMBER}) LOCATION '{location}' "
        f"TBLPROPERTIES ('{catalog.PARTITION_SOURCE_PROPERTY}' = '{time_col}', '{_FORMAT}' = '{file_format}')"
    )


def _properties(spark: SparkSession, table: str) -> dict[str, str]:
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}


def snapshot(spark: SparkSession, table: str) -> Snapshot:
    """Which loads of the table count now."""
    found = _properties(spark, table)
    return {k[len(_UPTO) :]: (int(found.get(_AFTER + k[len(_UPTO) :], -1)), int(v)) for k, v in found.items() if k.startswith(_UPTO)}


def _counts(loads: Snapshot) -> Column:
    found = F.lit(False)
    for source, (after, upto) in loads.items():
        found = found | ((F.col(SOURCE) == source) & (F.col(NUMBER) > after) & (F.col(NUMBER) <= upto))
    return found


def _columns(spark: SparkSession, table: str) -> StructType:
    hidden = {catalog.day_column(catalog.partition_source(spark, table)), SOURCE, NUMBER}
    return StructType([f for f in spark.table(table).schema.fields if f.name not in hidden])


def scan(spark: SparkSession, table: str, days: Collection[date] | None = None, loads: Snapshot | None = None) -> DataFrame:
    """The table's rows as of now, or of an earlier ``snapshot``; with ``days`` only these are listed and read.

    A scan keeps its rows even if the table is written or compacted before it runs.
    """
    day = F.col(catalog.day_column(catalog.partition_source(spark, table)))
    rows = spark.table(table).where(_counts(snapshot(spark, table) if loads is None else loads))
    if days is not None:
        rows = rows.where(day.isin(list(days)))
    return rows.select(_columns(spark, table).names)


def _partition(values: dict[str, str]) -> str:
    return "PARTITION (" + ", ".join(f"{k} = {v}" for k, v in values.items()) + ")"


def _stored(rows: DataFrame, table: str, source: str, number: int) -> None:
    """Write a load's files and list them in the catalog, in place of those of an attempt that did not finish."""
    spark = rows.sparkSession
    time_col = catalog.partition_source(spark, table)
    day = catalog.day_column(time_col)
    folder = f"{catalog.table_location(spark, table).rstrip('/')}/{source}-{number}-{uuid.uuid4().hex[:8]}"
    typed = catalog.typed(rows, _columns(spark, table)).withColumn(day, utc_day(time_col))
    typed.write.format(_properties(spark, table)[_FORMAT]).partitionBy(day).option("compression", "zstd").save(folder)

    load = {SOURCE: f"'{source}'", NUMBER: str(number)}
    for (old,) in spark.sql(f"SHOW PARTITIONS {table} {_partition(load)}").collect():
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {_partition({day: _day_value(old.split('/')[0])} | load)}")
    days = [n for n in catalog.folder_names(spark, folder) if n.startswith(f"{day}=")]
    if days:
        spark.sql(f"ALTER TABLE {table} ADD " + " ".join(f"{_partition({day: _day_value(n)} | load)} LOCATION '{folder}/{n}'" for n in days))


def _day_value(folder_name: str) -> str:
    text = folder_name.partition("=")[2]
    return f"DATE'{text}'" if re.fullmatch(r"[\d-]+", text) else "null"


def _record(spark: SparkSession, table: str, changes: dict[str, int]) -> None:
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES (" + ", ".join(f"'{k}' = '{v}'" for k, v in changes.items()) + ")")


def write_load(rows: DataFrame, table: str, source: str, number: int) -> bool:
    """Add ``rows`` as load ``number`` of ``source``; false, and nothing is written, if the table has that load already."""
    spark = rows.sparkSession
    if number <= snapshot(spark, table).get(source, (-1, -1))[1]:
        return False
    _stored(rows, table, source, number)
    _record(spark, table, {_UPTO + source: number})
    return True


def append(rows: DataFrame, table: str, source: str = "batch") -> None:
    """Add ``rows`` once more, whatever the table holds."""
    write_load(rows, table, source, snapshot(rows.sparkSession, table).get(source, (-1, -1))[1] + 1)


def replace(rows: DataFrame, table: str, loads: Snapshot) -> None:
    """Put ``rows`` in the place of all rows of ``loads``, which readers see change at one instant."""
    spark = rows.sparkSession
    number = snapshot(spark, table).get(MERGED, (-1, -1))[1] + 1
    _stored(rows, table, MERGED, number)
    _record(spark, table, {_UPTO + MERGED: number} | {_AFTER + source: upto for source, (_, upto) in loads.items()})


def compact(spark: SparkSession, table: str, everything: bool = False) -> None:
    """Merge the loads since the last compaction into one with few, large files; with ``everything`` older ones too.

    Days are spread over tasks by size, so a large day is written by many.
    """
    loads = {s: (after, upto) for s, (after, upto) in snapshot(spark, table).items() if upto > after and (everything or s != MERGED)}
    if loads:
        time_col = catalog.partition_source(spark, table)
        day = utc_day(time_col)
        rows = scan(spark, table, loads=loads).withColumn("_day", day).hint("rebalance", F.col("_day"))
        order = [c for c in ("_day", "satellite_id", time_col) if c in rows.columns]
        replace(rows.sortWithinPartitions(*order).drop("_day"), table, loads)


def forget_replaced(spark: SparkSession, table: str) -> None:
    """Take replaced loads off the catalog's list, once no reader from before the compaction is left."""
    day = catalog.day_column(catalog.partition_source(spark, table))
    for source, (after, _) in snapshot(spark, table).items():
        for (listed,) in spark.sql(f"SHOW PARTITIONS {table} {_partition({SOURCE: repr(source)})}").collect():
            values = dict(part.split("=", 1) for part in listed.split("/"))
            if int(values[NUMBER]) <= after:
                spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {_partition({day: _day_value('=' + values[day]), SOURCE: repr(source), NUMBER: values[NUMBER]})}")
