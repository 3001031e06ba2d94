"""Comparing two copies of a table by stored digests, so that only the days that differ are read.

A counted table keeps, for each day, the number of rows and the sum of their
hashes in a fixed number of parts.  Sums add up over loads and do not depend on
order or file layout, so two copies with equal digests hold equal rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groundseg.functions.timefmt import utc_day
from groundseg.sources import catalog, loads

#: Parts of a day that are told apart; rows of equal parts are not compared.
PARTS = 256


def _digests(table: str) -> str:
    return f"{table}_digests"


def create_counted_table(spark: SparkSession, table: str, columns_ddl: str, time_col: str) -> None:
    """Create a table, and beside it the one of its digests."""
    loads.create_table(spark, table, columns_ddl, time_col)
    loads.create_table(spark, _digests(table), "day TIMESTAMP, part INT, rows BIGINT, total DECIMAL(38,0)", "day")


def _hash(columns: list[str]) -> Column:
    """A row's hash; its JSON form tells fields apart that are null."""
    return F.xxhash64(F.to_json(F.struct(*columns)))


def append(rows: DataFrame, table: str) -> None:
    """Add rows and their digests, and those of earlier rows that a stopped run left without."""
    loads.append(rows, table)
    spark = rows.sparkSession
    done, last = (loads.snapshot(spark, t).get("batch", (-1, -1))[1] for t in (_digests(table), table))
    time_col, code = catalog.partition_source(spark, table), F.col("_hash")
    for number in range(done + 1, last + 1):
        stored = loads.scan(spark, table, loads={"batch": (number - 1, number)})
        hashed = stored.select(utc_day(time_col).cast("timestamp").alias("day"), _hash(stored.columns).alias("_hash"))
        sums = hashed.groupBy("day", F.pmod(code, F.lit(PARTS)).cast("int").alias("part")).agg(F.count("*").alias("rows"), F.sum(code.cast("decimal(20,0)")).alias("total"))
        loads.write_load(sums, _digests(table), "batch", number)


def differing_parts(spark: SparkSession, first: str, second: str) -> DataFrame:
    """``day`` and ``part`` wherever the digests of two counted tables differ."""
    sides = [loads.scan(spark, _digests(t)).select("day", "part", *(F.col(c).cast("decimal(38,0)") * sign for c in ("rows", "total"))).toDF("day", "part", "rows", "total") for t, sign in ((first, 1), (second, -1))]
    sums = sides[0].union(sides[1]).groupBy("day", "part").agg(F.sum("rows").alias("rows"), F.sum("total").alias("total"))
    return sums.where("rows <> 0 OR total <> 0").select(F.col("day").cast("date").alias("day"), "part")


def difference(spark: SparkSession, first: str, second: str) -> DataFrame:
    """Each distinct row that two counted tables hold a different number of times, with ``copies_first`` and ``copies_second``.

    Nulls equal nulls and NaN equals NaN.  Rows without a time are not compared.
    """
    parts = [tuple(r) for r in differing_parts(spark, first, second).where("day IS NOT NULL").collect()]  # up to PARTS a day
    days = sorted({day for day, _ in parts})
    time_col = catalog.partition_source(spark, first)
    wanted = F.broadcast(spark.createDataFrame(parts, "_day date, _part int"))

    def side(table: str, counts: tuple[int, int]) -> DataFrame:
        rows = loads.scan(spark, table, days)
        columns = rows.columns
        rows = rows.withColumns({"_day": utc_day(time_col), "_part": F.pmod(_hash(columns), F.lit(PARTS)).cast("int")})
        return rows.join(wanted, ["_day", "_part"], "left_semi").select(*columns, *(F.lit(n).cast("bigint").alias(c) for n, c in zip(counts, ("copies_first", "copies_second"), strict=True)))

    both = side(first, (1, 0)).unionByName(side(second, (0, 1)))
    keys = both.columns[:-2]
    sums = both.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in ("copies_first", "copies_second")))
    return sums.where("copies_first <> copies_second")
