"""Command line: run one job over a folder of tables and write its result.

    python -m encore run session_rollup /data/events /data/out/session_rollup
    python -m encore list

A warehouse is created, loaded from the event streams, refreshed and compacted with

    python -m encore create /data/warehouse --cells 1024
    python -m encore stream /data/page_views /data/listens /data/warehouse /data/checkpoints
    python -m encore refresh /data/warehouse --as-of 1641081600000
    python -m encore compact /data/warehouse

``stream`` follows two folders of Parquet files and runs until it is stopped; with
``--once`` it ends when they are read.  ``refresh`` reads only sessions that changed.

The output of ``run`` is written as Parquet (overwriting the target folder).  Jobs
that checkpoint or stream need a shared checkpoint folder: the session's
``spark.checkpoint.dir``, or ``--checkpoint-dir`` when that is unset.
"""

from __future__ import annotations

import argparse
import inspect
import time

from pyspark.sql import SparkSession

from .jobs import dashboard_jobs, io_jobs, listen_jobs, profile_jobs, report_jobs, star_jobs
from .jobs.warehouse_jobs import compact_warehouse, refresh_warehouse_sessions
from .model import LISTEN_EVENTS, PAGE_VIEW_EVENTS
from .session import build_session
from .sources.warehouse import Warehouse
from .streaming.loaders import file_stream
from .streaming.pipeline import await_pipeline, run_star_pipeline

MODULES = (star_jobs, listen_jobs, profile_jobs, dashboard_jobs, io_jobs, report_jobs)


def available_jobs() -> dict:
    jobs = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == mod.__name__:
                jobs[name[:-4]] = fn
    return jobs


def session(args: argparse.Namespace) -> SparkSession:
    spark = build_session()
    folder = getattr(args, "checkpoint_dir", None)
    if folder and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return spark


def stream_events(spark: SparkSession, args: argparse.Namespace) -> None:
    views = file_stream(spark, args.page_views, PAGE_VIEW_EVENTS)
    heard = file_stream(spark, args.listens, LISTEN_EVENTS)
    queries = run_star_pipeline(views, heard, args.warehouse, args.checkpoints, available_now=args.once)
    await_pipeline(spark, queries, drain=args.once)


def refresh_sessions(spark: SparkSession, args: argparse.Namespace) -> None:
    as_of = time.time_ns() // 1_000_000 if args.as_of is None else args.as_of
    refresh_warehouse_sessions(spark, args.warehouse, as_of, run_id=as_of, incremental=True)


WAREHOUSE_COMMANDS = {
    "create": lambda spark, args: Warehouse(spark, args.warehouse, cells=args.cells),
    "stream": stream_events,
    "refresh": refresh_sessions,
    "compact": lambda spark, args: compact_warehouse(spark, args.warehouse).show(),
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="encore")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and write its result as Parquet")
    run.add_argument("job")
    run.add_argument("input", help="folder holding <table>.parquet inputs")
    run.add_argument("output", help="folder to write the result to")
    run.add_argument("--checkpoint-dir", help="shared folder for checkpoints, used when the "
                                              "session names none (spark.checkpoint.dir)")
    create = sub.add_parser("create", help="create the empty tables of a warehouse; existing ones stay")
    create.add_argument("warehouse")
    create.add_argument("--cells", type=int, default=4, help="groups that users and sessions are split into")
    stream = sub.add_parser("stream", help="keep a warehouse loaded from folders of page views and listens")
    for name in ("page_views", "listens", "warehouse", "checkpoints"):
        stream.add_argument(name)
    stream.add_argument("--once", action="store_true", help="end when all files are read")
    refresh = sub.add_parser("refresh", help="add new versions of the sessions that changed")
    refresh.add_argument("warehouse")
    refresh.add_argument("--as-of", type=int, help="time of the new versions in epoch ms (default: now)")
    sub.add_parser("compact", help="write the current rows anew in few files").add_argument("warehouse")
    for command in (stream, refresh):
        command.add_argument("--checkpoint-dir", help="as for run")
    args = parser.parse_args(argv)
    if args.command in WAREHOUSE_COMMANDS:
        WAREHOUSE_COMMANDS[args.command](session(args), args)
        return
    jobs = available_jobs()
    if args.command == "list":
        for name, fn in sorted(jobs.items()):
            print(f"{name:36s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    jobs[args.job](session(args), args.input).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
