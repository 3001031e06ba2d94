"""Comparing a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, DoubleType, FloatType, TimestampType

TABLES = [
    "telemetry_messages", "telemetry_bronze", "packet_requests", "downlink_frames", "weather",
    "app_events", "satellite_registry",
]


def _spark_flat(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, TimestampType):
            c = F.unix_micros(c)
        elif isinstance(f.dataType, DateType):
            c = c.cast("string")
        elif isinstance(f.dataType, BinaryType):
            c = F.upper(F.hex(c))
        cols.append(c.alias(f.name))
    return df.select(*cols)


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(r) for r in _spark_flat(df).collect()]


def duck_rows(data_dir: str, sql: str, columns: list[str], kinds: dict[str, str]) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    names = rel.columns
    exprs = []
    for n in names:
        k = kinds.get(n)
        q = f'"{n}"'
        if k == "ts":
            exprs.append(f"epoch_us({q}) AS {q}")
        elif k == "date":
            exprs.append(f"CAST({q} AS VARCHAR) AS {q}")
        elif k == "bin":
            exprs.append(f"upper(hex({q})) AS {q}")
        else:
            exprs.append(q)
    return con.sql(f"SELECT {', '.join(exprs)} FROM ({sql})").fetchall()


def _norm(v, digits=6):
    if isinstance(v, Row):
        v = v.asDict(recursive=False)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (bytes, bytearray)):
        return bytes(v).hex().upper()
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def same_rows(a: list[tuple], b: list[tuple], digits: int = 6) -> tuple[bool, str]:
    ca = Counter(tuple(_norm(v, digits) for v in r) for r in a)
    cb = Counter(tuple(_norm(v, digits) for v in r) for r in b)
    if ca == cb:
        return True, ""
    only_a = list((ca - cb).elements())[:5]
    only_b = list((cb - ca).elements())[:5]
    return False, f"{len(a)} vs {len(b)} rows; only spark: {only_a}; only duckdb: {only_b}"


def kinds_of(df: DataFrame) -> dict[str, str]:
    out = {}
    for f in df.schema.fields:
        if isinstance(f.dataType, TimestampType):
            out[f.name] = "ts"
        elif isinstance(f.dataType, DateType):
            out[f.name] = "date"
        elif isinstance(f.dataType, BinaryType):
            out[f.name] = "bin"
        elif isinstance(f.dataType, (DoubleType, FloatType)):
            out[f.name] = "num"
    return out


def check_against_sql(df: DataFrame, data_dir: str, sql: str, digits: int = 6) -> None:
    a = spark_rows(df)
    b = duck_rows(data_dir, sql, df.columns, kinds_of(df))
    ok, msg = same_rows(a, b, digits)
    assert ok, msg
