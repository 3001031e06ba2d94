"""Session settings and the shared work folder for tables and stream checkpoints."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_local_roots: dict[int, str] = {}


def local_session(app_name: str = "groundseg", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for development and tests: UTC, AQE on, no web UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.parquet.compression.codec", "zstd")
        .getOrCreate()
    )


def cluster_settings(shuffle_partitions: int = 4000, max_partition_mb: int = 256) -> dict[str, str]:
    """Session settings for large tables, to pass to ``SparkSession.builder.config``.

    AQE coalesces small shuffle partitions and splits skewed join partitions at
    run time; the shuffle partition count is a ceiling AQE works down from, so
    set it for the largest stage (roughly its shuffle bytes / 200 MB).  Scan
    splits of ``max_partition_mb`` keep a task's input within executor memory.
    Times are UTC so that days and minutes are UTC days and minutes everywhere.
    """
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": f"{max_partition_mb}m",
        "spark.sql.parquet.compression.codec": "zstd",
        "spark.sql.sources.partitionOverwriteMode": "static",
    }


def work_root(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints: the session's ``spark.checkpoint.dir``.

    On a cluster this must be set to shared storage.  Only a local-mode session
    without the setting gets a fresh temporary folder, which is then also set
    as the session's checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    key = id(sc)
    if key not in _local_roots:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for tables and checkpoints")
        _local_roots[key] = tempfile.mkdtemp(prefix="groundseg-")
        sc.setCheckpointDir(_local_roots[key] + "/rdd")
    return _local_roots[key]


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the work root for one run of ``job``."""
    return f"{work_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def run_token() -> str:
    """A short unique token for table names of one run."""
    return uuid.uuid4().hex[:10]


#: Session setting for the time-bucket width of ordered per-satellite scans, in seconds.
BUCKET_SECONDS_CONF = "groundseg.orderedScan.bucketSeconds"


def ordered_bucket_seconds(spark: SparkSession, default: float = 3600.0) -> float:
    """Time-bucket width for ordered scans: narrower buckets spread a fast-sampling satellite wider."""
    return float(spark.conf.get(BUCKET_SECONDS_CONF, str(default)))
