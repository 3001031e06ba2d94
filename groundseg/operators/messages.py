"""Reports over the raw message log: lateness, resends and partition throughput."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundseg.functions.timefmt import utc_day, utc_minute
from groundseg.operators.ingest import event_keys

LATE_AFTER_S = 60.0


def _seconds_between(later, earlier):
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def late_arrivals(raw: DataFrame, late_after_s: float = LATE_AFTER_S) -> DataFrame:
    """Per log partition and event day: messages, late (> 60 s), early (< 0 s), max lag.

    Lag is broker time minus event time.  Messages without a valid event time
    are skipped.  Grouping is on a handful of keys, so the partial aggregates
    shrink every task's output to a few rows before the shuffle.
    """
    d = event_keys(raw).select("partition", "kafka_timestamp", F.col("timestamp_utc").alias("event_time"))
    d = d.filter(F.col("event_time").isNotNull()).withColumn(
        "lag_s", _seconds_between(F.col("kafka_timestamp"), F.col("event_time"))
    )
    return d.groupBy("partition", utc_day("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("lag_s") > late_after_s, 1)).alias("late"),
        F.count(F.when(F.col("lag_s") < 0, 1)).alias("early"),
        F.max("lag_s").alias("max_lag_s"),
    )


def resend_groups(raw: DataFrame) -> DataFrame:
    """Messages sent more than once: the same key and value bytes at several positions.

    Null keys group together.  Values are compared through their SHA-256
    digest and length, so the shuffle carries 40 bytes per message instead of
    the message itself; two different values sharing a digest is not a practical
    concern.  Keys (satellite ids) are compared as they are.
    """
    d = raw.filter(F.col("value").isNotNull()).select(
        "key", F.sha2(F.col("value"), 256).alias("_digest"), F.length("value").alias("_len"),
        "partition", "offset", "timestamp",
    )
    pos = F.struct("partition", "offset")
    g = d.groupBy("key", "_digest", "_len").agg(
        F.min(pos).alias("first"),
        F.count(F.lit(1)).alias("copies"),
        F.min("timestamp").alias("t0"),
        F.max("timestamp").alias("t1"),
    )
    return g.filter(F.col("copies") > 1).select(
        "key",
        F.col("first.partition").alias("first_partition"),
        F.col("first.offset").alias("first_offset"),
        "copies",
        _seconds_between(F.col("t1"), F.col("t0")).alias("span_s"),
    )


def partition_throughput(raw: DataFrame) -> DataFrame:
    """Messages, value bytes and null keys per log partition and broker-time minute."""
    return raw.groupBy("partition", utc_minute("timestamp").alias("minute")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.coalesce(F.sum(F.length("value")), F.lit(0)).cast("bigint").alias("value_bytes"),
        F.count(F.when(F.col("key").isNull(), 1)).alias("null_keys"),
    )
