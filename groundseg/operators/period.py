"""Orbital periods as telemetry shows them, and satellites that have drifted from their registered one."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groundseg.config import TWO_PI
from groundseg.operators import sequence


def _wrapped(angle: Column) -> Column:
    """The same angle above -pi and up to pi."""
    return angle - TWO_PI * F.ceil((angle - math.pi) / TWO_PI)


def median(rows: DataFrame, key: str, value: str) -> DataFrame:
    """The exact ``median`` of each key's values, without sorting all values of a key in one task.

    A sketch gives bounds around the middle, with a rank error a tenth of their
    distance from it.  What lies below is only counted; what lies between is
    counted by value and put in order.
    """
    bounds = rows.groupBy(key).agg(F.percentile_approx(value, [0.499, 0.501], 10_000).alias("bounds"), F.count(value).alias("n"))
    rows = rows.select(key, value).join(bounds, key)
    below = F.col(value) < F.col("bounds")[0]
    # All that is below the bounds counts as one value, which no median can be.
    near = rows.where(F.col(value) <= F.col("bounds")[1]).groupBy(key, "n", F.when(~below, F.col(value)).alias("at")).agg(F.count("*").alias("same"))
    near = near.withColumn("upto", F.sum("same").over(Window.partitionBy(key).orderBy(F.col("at").asc_nulls_first())))
    middle = [F.min(F.when(F.col("upto") >= rank, F.col("at"))) for rank in (F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1)]
    return near.groupBy(key).agg(((middle[0] + middle[1]) / 2).alias("median"))


def fitted_periods(phases: DataFrame, registry: DataFrame, tolerance: float = 0.001, bucket_seconds: float = sequence.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Each satellite's period fitted to its phases, and whether it is more than ``tolerance`` off the registered one.

    How far a satellite runs ahead of its registered orbit is summed from record
    to record, so whole turns are not lost in short gaps.  Each record of the first
    half is then compared with one half a history later; the median of these
    slopes ignores single wrong phases.  Satellites need two records at
    different times.  ``phases`` has ``satellite_id``, ``at`` and ``phase``.
    """
    orbits = registry.where("period_s > 0").select("satellite_id", "period_s")
    rows = phases.where(F.col("phase").between(0, TWO_PI)).groupBy("satellite_id", "at").agg(F.max("phase").alias("phase")).join(orbits, "satellite_id")
    rows = sequence.neighbours(rows, "satellite_id", ["at"], prev=["at", "phase"], bucket_seconds=bucket_seconds)
    seconds = lambda later, earlier: (F.unix_micros(later) - F.unix_micros(earlier)) / 1e6
    ahead = F.col("phase") - F.col("prev_phase") - TWO_PI * seconds("at", "prev_at") / F.col("period_s")
    rows = sequence.running_total(rows.withColumn("step", _wrapped(ahead)), "satellite_id", ["at"], "step", "ahead", bucket_seconds)
    samples = rows.groupBy("satellite_id", "period_s").agg(F.count("*").alias("samples")).where("samples >= 2")

    rows = rows.select("satellite_id", F.col("seq_idx").alias("i"), "at", "ahead")
    half = samples.select("satellite_id", F.floor(F.col("samples") / 2).alias("half"))
    later = rows.join(half, "satellite_id").where("i > half").select("satellite_id", (F.col("i") - F.col("half")).alias("i"), F.col("at").alias("later"), F.col("ahead").alias("later_ahead"))
    slopes = rows.join(later, ["satellite_id", "i"]).select("satellite_id", ((F.col("later_ahead") - F.col("ahead")) / seconds("later", "at")).alias("slope"))

    rate = TWO_PI / F.col("period_s") + F.col("median")
    fits = samples.join(median(slopes, "satellite_id", "slope"), "satellite_id").withColumn("fitted_period_s", F.when(rate > 0, TWO_PI / rate))
    off = F.abs(F.col("fitted_period_s") - F.col("period_s")) > tolerance * F.col("period_s")
    return fits.select("satellite_id", "samples", "period_s", "fitted_period_s", F.coalesce(off, F.lit(True)).alias("drifted"))
