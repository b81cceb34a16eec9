"""Run a named job from the command line.

    python -m aeroframe weekly_trend /data/air --output /data/out/weekly --format parquet
    python -m aeroframe site_comparison /data/air --set 'sites=["Birmingham"]' --set start=2024-01-01
    python -m aeroframe load_mixed /data/incoming --show 20
    python -m aeroframe --list
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from pyspark.sql import SparkSession

from aeroframe.plans.registry import JOBS, PATH_JOBS
from aeroframe.session import build_session


def _parameter(text: str) -> tuple[str, object]:
    """``name=value``, the value being JSON or, failing that, plain text."""
    name, found, value = text.partition("=")
    if not found:
        raise argparse.ArgumentTypeError(f"{text!r} is not name=value")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="aeroframe", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("path", nargs="?", help="dataset folder, or the input path of a path job")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[*]")
    parser.add_argument("--output", help="write the result here")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument(
        "--set", action="append", default=[], type=_parameter, metavar="NAME=VALUE",
        help="a parameter of the job, such as start=2024-01-01 or sites='[\"Birmingham\"]'",
    )
    args = parser.parse_args(argv)

    if args.list:
        print("\n".join(sorted([*JOBS, *PATH_JOBS])))
        return 0
    if not args.job or not args.path:
        parser.error("a job and a path are required")
    job = JOBS.get(args.job) or PATH_JOBS.get(args.job)
    if job is None:
        parser.error(f"unknown job {args.job!r}; see --list")
    parameters = dict(args.set)
    known = list(inspect.signature(job).parameters)[2:]
    if not parameters.keys() <= set(known):
        parser.error(f"parameters of {args.job}: {', '.join(known) or 'none'}")

    already_running = SparkSession.getActiveSession() is not None
    spark = build_session(master=args.master, app_name=f"aeroframe {args.job}")
    result = job(spark, args.path, **parameters)
    if args.output:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.format(args.format).save(args.output)
    if args.show or not args.output:
        result.show(args.show or 20, truncate=False)
    if not already_running:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
