"""Command line: run the ingest stream, a batch backfill, or any job over a data folder.

    spark-submit --py-files groundseg.zip -m groundseg ingest-stream --log LOG --table T --checkpoint C
    python -m groundseg backfill --data DATA --table bronze.telemetry
    python -m groundseg job state_transition_audit --data DATA --out OUT
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from groundseg.config import TRIGGER_INTERVAL_S

JOB_MODULES = ("ingest", "telemetry", "audits", "packets", "tables", "publish", "streams")


def _session() -> SparkSession:
    spark = SparkSession.builder.appName("groundseg").getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _find_job(name: str):
    for m in JOB_MODULES:
        mod = importlib.import_module(f"groundseg.plans.{m}")
        fn = getattr(mod, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == mod.__name__ and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name}")


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="groundseg")
    sub = p.add_subparsers(dest="cmd", required=True)
    s = sub.add_parser("ingest-stream", help="stream the message-log folder into the bronze table until stopped")
    s.add_argument("--log", help="log folder of envelope Parquet files")
    s.add_argument("--kafka", help="broker bootstrap servers; read the topic instead of a folder")
    s.add_argument("--topic", default="satellite-telemetry")
    s.add_argument("--table", required=True)
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--trigger-seconds", type=float, default=TRIGGER_INTERVAL_S)
    s.add_argument("--max-files-per-trigger", type=int, default=1)
    s.add_argument("--starting", default="latest", help="latest, earliest, or a JSON map of partition to offset")
    b = sub.add_parser("backfill", help="rebuild a bronze catalog table from the whole log")
    b.add_argument("--data", required=True)
    b.add_argument("--table", default="bronze.telemetry")
    j = sub.add_parser("job", help="run one job over a data folder and write its result as Parquet")
    j.add_argument("name")
    j.add_argument("--data", required=True)
    j.add_argument("--out", required=True)
    args = p.parse_args(argv)

    spark = _session()
    if args.cmd == "ingest-stream":
        import json

        from groundseg.sources.message_log import (
            kafka_source_options,
            open_log_stream,
            resolve_start,
            start_offsets_filter,
        )
        from groundseg.streaming.ingest import run_until_stopped, start_ingest

        starting = json.loads(args.starting) if args.starting.startswith("{") else args.starting
        if args.kafka:
            opts = kafka_source_options(args.kafka, args.topic, starting)
            src, start_filter = open_log_stream(spark, kafka=opts), None
        else:
            start = resolve_start(spark, args.log, args.checkpoint, starting)
            src = open_log_stream(spark, folder=args.log, max_files_per_trigger=args.max_files_per_trigger)
            start_filter = start_offsets_filter(start)
        q = start_ingest(
            spark, src, args.table, args.checkpoint, trigger_interval_s=args.trigger_seconds, start_filter=start_filter,
        )
        run_until_stopped(q)
    elif args.cmd == "backfill":
        from groundseg.plans.tables import batch_backfill_bronze

        batch_backfill_bronze(spark, args.data, table=args.table)
    else:
        _find_job(args.name)(spark, args.data).write.mode("errorifexists").option("compression", "zstd").parquet(args.out)


if __name__ == "__main__":
    main()


