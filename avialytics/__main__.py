"""Command line: run one job over a folder of tables and write its result.

    python -m avialytics JOB SOURCE_DIR OUT_DIR [--format parquet|csv|json]
        [--master URL] [--shuffle-partitions N] [--conf KEY=VALUE ...] [--work-dir DIR]
    python -m avialytics --list

``JOB`` names a function of :mod:`avialytics.jobs` (``flight_economics``,
``route_load_factor``, ...).  ``SOURCE_DIR`` holds the eight tables as
``{table}.parquet``.  The result goes to ``OUT_DIR`` with overwrite, so a rerun
after a failure replaces it; Spark's output committer publishes only the files of
finished tasks.  Jobs that write tables of their own (``ingest_airline_tables``,
``flight_economics_by_city``) put them below ``--work-dir`` when given, else
below ``spark.checkpoint.dir``, which a cluster must point at a shared folder
(``--conf spark.checkpoint.dir=...``).
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from avialytics import jobs
from avialytics.session import build_session

FORMATS = ("parquet", "csv", "json")


def available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every public ``(spark, folder)`` job of :mod:`avialytics.jobs`, by name."""
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == jobs.__name__}


def run(spark: SparkSession, job: str, source_dir: str, out_dir: str,
        fmt: str = "parquet", work_dir: str | None = None) -> None:
    """Run ``job`` over ``source_dir`` and write its result to ``out_dir``."""
    known = available_jobs()
    if job not in known:
        raise ValueError(f"unknown job {job!r}; one of: {', '.join(sorted(known))}")
    if fmt not in FORMATS:
        raise ValueError(f"format must be one of {FORMATS}")
    fn = known[job]
    if work_dir and "out_dir" in inspect.signature(fn).parameters:
        result = fn(spark, source_dir, out_dir=f"{work_dir.rstrip('/')}/{job}")
    else:
        result = fn(spark, source_dir)
    writer = result.write.mode("overwrite")
    if fmt == "csv":
        writer = writer.option("header", "true")
    writer.format(fmt).save(out_dir)


def parse_args(argv: Sequence[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="python -m avialytics", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("source_dir", nargs="?")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    parser.add_argument("--format", default="parquet", choices=FORMATS)
    parser.add_argument("--master")
    parser.add_argument("--shuffle-partitions", type=int)
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    parser.add_argument("--work-dir")
    args = parser.parse_args(argv)
    if not args.list and not (args.job and args.source_dir and args.out_dir):
        parser.error("JOB, SOURCE_DIR and OUT_DIR are required")
    for item in args.conf:
        if "=" not in item:
            parser.error(f"--conf expects KEY=VALUE, got {item!r}")
    return args


def main(argv: Sequence[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    if args.list:
        print("\n".join(sorted(available_jobs())))
        return 0
    extra = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(master=args.master, shuffle_partitions=args.shuffle_partitions,
                          extra_conf=extra)
    try:
        run(spark, args.job, args.source_dir, args.out_dir, args.format, args.work_dir)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
