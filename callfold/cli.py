"""Command-line runner: build one job over a source folder and store its result as Parquet.

    python -m callfold contact_fact_v2 --root /data/contact_centre --out /data/out/contact_fact \
        --as-of 2026-07-01 --partition-by call_date
    python -m callfold contact_fact_v2 --root /data/contact_centre --table analytics.contact_fact \
        --partition-by call_date

On a cluster, ship the package with ``--py-files`` and run this module through ``spark-submit``;
the session comes from the submitter and only the library's runtime-modifiable settings are
added (pass static ones, such as the Python call-site capture switch, as ``--conf``).
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from callfold import jobs
from callfold.config import DEFAULT_CONFIG
from callfold.session import RECOMMENDED_CONF, sizing_conf
from callfold.sources.sinks import publish_table

# Jobs that start a stream or write their own tables; the runner stores only pure results.
SIDE_EFFECT_JOBS = {"load_audit_stream", "table_sample_ingest", "query_to_table"}


def job_names() -> list[str]:
    """Every job in `callfold.jobs` that takes a session and a source folder."""
    names = []
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]:
            names.append(name)
    return sorted(names)


def parse_args(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="python -m callfold", description="Run one contact-centre job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    parser.add_argument("--root", help="folder holding <table>.parquet for every source")
    parser.add_argument("--out", help="folder to write the result to (Parquet)")
    parser.add_argument("--table", help="table name to create or replace instead of writing to --out")
    parser.add_argument("--location", help="folder for --table versions (default: under spark.checkpoint.dir)")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, help="exclusive upper date bound (default today, UTC)")
    parser.add_argument("--partition-by", nargs="*", default=[], help="output partition columns")
    parser.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite"])
    parser.add_argument("--input-bytes", type=int, help="approximate input size, to size partitions")
    parser.add_argument(
        "--spark-ui", action="store_true", help="serve Spark's web UI (off by default; batch runs can keep event logs)"
    )
    return parser.parse_args(argv)


def run(spark: SparkSession, args: argparse.Namespace) -> int:
    """Build the job, write it once, and return the number of rows written.

    With ``--table`` the result goes to a fresh version folder and the table is
    pointed at it only once the write has finished, so readers never see a
    partial result.
    """
    fn = getattr(jobs, args.job)
    kwargs = {}
    if "cfg" in inspect.signature(fn).parameters and args.as_of is not None:
        kwargs["cfg"] = replace(DEFAULT_CONFIG, as_of=args.as_of)
    result = fn(spark, args.root, **kwargs)
    if args.table:
        return publish_table(result, args.table, args.location, args.partition_by).rows
    writer = result.write.mode(args.mode)
    if args.partition_by:
        writer = writer.partitionBy(*args.partition_by)
    writer.parquet(args.out)
    return spark.read.parquet(args.out).count()


def main(argv: Sequence[str] | None = None) -> int:
    args = parse_args(argv)
    names = job_names()
    if args.list:
        print("\n".join(n for n in names if n not in SIDE_EFFECT_JOBS))
        return 0
    if args.job not in names or args.job in SIDE_EFFECT_JOBS:
        raise SystemExit(f"unknown or side-effecting job {args.job!r}; see --list")
    if not args.root or not (args.out or args.table):
        raise SystemExit("--root and one of --out or --table are required")
    builder = SparkSession.builder.appName(f"callfold-{args.job}")
    if not args.spark_ui:
        builder = builder.config("spark.ui.enabled", "false")
    spark = builder.getOrCreate()
    settings = dict(RECOMMENDED_CONF)
    if args.input_bytes:
        settings.update(sizing_conf(args.input_bytes))
    for key, value in settings.items():
        # Static settings (fixed when the session starts) belong on the spark-submit command line.
        if spark.conf.isModifiable(key):
            spark.conf.set(key, value)
    rows = run(spark, args)
    print(f"{args.job}: {rows} rows written to {args.table or args.out}")
    return 0
