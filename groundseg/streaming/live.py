"""Live streaming tables: per-minute state counts, latest status, de-duplicated ingest, replay.

Each job keeps its progress and state in a checkpoint, so a restart resumes
where it stopped.  Result tables that are rewritten as a whole each batch are
written to a new snapshot folder per batch; readers take the newest complete
snapshot, so they never see a half-written table, and a replayed batch simply
rewrites its own snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from groundseg.config import TELEMETRY_TOPIC
from groundseg.functions.timefmt import utc_day, utc_hour, utc_minute
from groundseg.operators.ingest import to_bronze
from groundseg.operators.wire import envelope, wire_json
from groundseg.schemas import BRONZE_COLUMNS
from groundseg.sources.catalog import folder_names
from groundseg.sources.message_log import next_offset
from groundseg.streaming.ingest import DAY_COLUMN, check_checkpoint

SNAPSHOT_PREFIX = "snapshot="


def _snapshot_writer(folder: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").option("compression", "zstd").parquet(f"{folder}/{SNAPSHOT_PREFIX}{batch_id:012d}")

    return write


def read_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The newest complete snapshot written by a snapshot-table stream."""
    done = sorted(
        n for n in folder_names(spark, folder)
        if n.startswith(SNAPSHOT_PREFIX) and "_SUCCESS" in folder_names(spark, f"{folder}/{n}")
    )
    if not done:
        raise FileNotFoundError(f"no complete snapshot in {folder}")
    return spark.read.parquet(f"{folder}/{done[-1]}")


def _trigger(w, trigger_interval_s):
    return w.trigger(processingTime=f"{trigger_interval_s} seconds") if trigger_interval_s else w.trigger(availableNow=True)


def start_minute_state_counts(
    log_stream: DataFrame, folder: str, checkpoint_dir: str, trigger_interval_s: float | None = None
) -> StreamingQuery:
    """Records per event-time minute and state, the whole table rewritten each batch.

    Complete output mode keeps every (minute, state) count in the state store,
    so a late record still updates its minute; the state holds one row per
    minute and state, which grows with time covered, not with records.
    """
    rows = to_bronze(log_stream)
    counts = rows.groupBy(utc_minute("timestamp_utc").alias("minute"), F.col("state")).agg(
        F.count(F.lit(1)).alias("records")
    )
    w = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint_dir).foreachBatch(
        _snapshot_writer(folder)
    )
    return _trigger(w, trigger_interval_s).start()


def start_latest_state(
    log_stream: DataFrame, folder: str, checkpoint_dir: str, trigger_interval_s: float | None = None
) -> StreamingQuery:
    """Each satellite's latest record, the status table rewritten each batch.

    The state store keeps one row per satellite: the record with the greatest
    event time, ties broken by the greatest (partition, offset).  A late
    message can only win if it is newer, so it never replaces a newer row.
    """
    rows = to_bronze(log_stream, keep_routing=True)
    rank = F.struct("timestamp_utc", "partition", "offset")
    row = F.struct(
        "timestamp_utc",
        "state",
        F.col("power.battery_v").alias("battery_v"),
        F.col("thermal.cpu_temp_c").alias("cpu_temp_c"),
        F.col("orbital.phase_rad").alias("phase_rad"),
    )
    latest = rows.groupBy("satellite_id").agg(F.max_by(row, rank).alias("r")).select("satellite_id", "r.*")
    w = latest.writeStream.outputMode("complete").option("checkpointLocation", checkpoint_dir).foreachBatch(
        _snapshot_writer(folder)
    )
    return _trigger(w, trigger_interval_s).start()


def start_dedup_ingest(
    spark: SparkSession,
    log_stream: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    remember_s: float = 3600.0,
    trigger_interval_s: float | None = None,
) -> StreamingQuery:
    """Ingest that drops resent and repeated records before they reach the table.

    Records are keyed by (satellite_id, timestamp_utc); of the copies of a key,
    the one from the smallest (partition, offset) is kept.  Each micro-batch is
    first reduced to one row per key, then checked against the keys seen in
    earlier batches within ``remember_s`` before its own broker time, however
    long a time the batch covers; records arriving days after their event time
    are still kept.
    The seen keys are a Parquet table next to the checkpoint, partitioned by
    broker hour, so each batch reads only the last hours of it.  Rows are brought
    together by day or hour before they are written, so a batch that covers a
    long time makes a few files for each, not one from every task.  A batch and
    its keys are written under its batch id with a dynamic overwrite, so a
    batch replayed after a failure replaces its own output and is not counted
    as already seen.
    """
    check_checkpoint(spark, table_dir, checkpoint_dir)
    seen_dir = f"{checkpoint_dir.rstrip('/')}/seen_keys"
    rows = to_bronze(log_stream, keep_routing=True)
    keys = ["satellite_id", "timestamp_utc"]
    values = [c for c in BRONZE_COLUMNS if c not in keys]

    def write(batch: DataFrame, batch_id: int) -> None:
        first = (
            batch.groupBy(*keys)
            .agg(
                F.min_by(F.struct(*values), F.struct("partition", "offset")).alias("_row"),
                F.min("kafka_timestamp").alias("seen_at"),
            )
            .select(*keys, "_row.*", "seen_at")
            .persist()
        )
        try:
            earliest = first.agg(F.min("seen_at")).first()[0]
            if earliest is None:
                return
            memory = F.expr(f"INTERVAL {int(remember_s)} SECONDS")
            cutoff = F.lit(earliest).cast("timestamp") - memory
            new = first
            if folder_names(spark, seen_dir):
                recent = (
                    spark.read.parquet(seen_dir)
                    .where(F.col("hour") >= utc_hour(cutoff))
                    .where((F.col("batch") != batch_id) & (F.col("seen_at") >= cutoff))
                )
                known = recent.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("seen_at").alias("_seen_at"))
                same = [F.col(k) == F.col(f"_{k}") for k in keys]
                new = first.join(known, [*same, F.col("_seen_at") >= F.col("seen_at") - memory], "left_anti")
            new = new.withColumn("batch", F.lit(batch_id)).persist()
            (
                new.select(*BRONZE_COLUMNS, utc_day("timestamp_utc").alias(DAY_COLUMN), "batch")
                .hint("rebalance", DAY_COLUMN)
                .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
                .partitionBy("batch", DAY_COLUMN).parquet(table_dir)
            )
            (
                new.select(*keys, "seen_at", utc_hour(F.col("seen_at")).alias("hour"), "batch")
                .hint("rebalance", "hour")
                .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .partitionBy("hour", "batch").parquet(seen_dir)
            )
            new.unpersist()
        finally:
            first.unpersist()

    w = rows.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(write)
    return _trigger(w, trigger_interval_s).start()


def start_replay(
    bronze_stream: DataFrame,
    folder: str,
    checkpoint_dir: str,
    topic: str = TELEMETRY_TOPIC,
    trigger_interval_s: float | None = None,
) -> StreamingQuery:
    """Republish bronze rows as keyed wire JSON messages as they are appended.

    Each micro-batch is written to its own folder of the message log; a batch
    replayed after a failure overwrites its own folder, so every row is
    published once.  Offsets go on from the highest one of the other batches.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        own = f"batch={batch_id:012d}"
        start = next_offset(batch.sparkSession, folder, but=own)
        msgs = envelope(batch, F.col("satellite_id"), wire_json(batch), topic, offset_base=start)
        msgs.write.mode("overwrite").option("compression", "zstd").parquet(f"{folder}/{own}")

    w = bronze_stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(publish)
    return _trigger(w, trigger_interval_s).start()
