"""Reading the input tables of a data folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from groundseg.schemas import ENVELOPE


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``data_dir`` (Parquet; filters and columns are pushed to the scan)."""
    return spark.read.parquet(table_path(data_dir, name))


def read_messages(spark: SparkSession, data_dir: str, name: str = "telemetry_messages") -> DataFrame:
    """Read a message log saved in the envelope schema, as a batch."""
    return spark.read.schema(ENVELOPE).parquet(table_path(data_dir, name))
