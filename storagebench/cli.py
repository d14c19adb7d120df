"""Command-line runner: run one job over a data folder and write its result.

    python -m storagebench list
    python -m storagebench run monthly_summary /data/bench --output /out/monthly --format parquet
    python -m storagebench run latest_transactions /data/bench --param n=5
    spark-submit --py-files storagebench.zip -m storagebench run compare_formats /data/bench

The Spark session comes from ``SparkSession.builder.getOrCreate()``, so the
master, memory and ``spark.checkpoint.dir`` are whatever ``spark-submit`` or
the defaults file set; the runner keeps Spark's web UI off.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from storagebench.plans import (
    batches,
    benchmark,
    billing,
    costs,
    extract,
    layouts,
    metrics,
    models,
    replay,
    report,
    round_trips,
    storage,
    transactions,
)
from storagebench.streaming import jobs as streaming

_MODULES = (
    transactions,
    extract,
    benchmark,
    layouts,
    round_trips,
    billing,
    costs,
    storage,
    batches,
    metrics,
    replay,
    report,
    models,
    streaming,
)


def available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Public functions of the job modules whose first two parameters are (spark, data_dir)."""
    found: dict[str, Callable[..., DataFrame]] = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))


def job_arguments(fn: Callable[..., DataFrame], pairs: list[str]) -> dict[str, object]:
    """Turn ``name=value`` pairs into keyword arguments of ``fn``.

    Values take the type of the parameter's default (int, float, bool or
    text); an unknown parameter name is an error.
    """
    params = inspect.signature(fn).parameters
    out: dict[str, object] = {}
    for pair in pairs:
        name, sep, text = pair.partition("=")
        if not sep or name not in params or name in ("spark", "data_dir"):
            raise ValueError(f"unknown parameter {pair!r} for {fn.__name__}")
        default = params[name].default
        if isinstance(default, bool):
            value: object = text.strip().lower() in ("1", "true", "yes")
        elif isinstance(default, int):
            value = int(text)
        elif isinstance(default, float):
            value = float(text)
        else:
            value = text
        out[name] = value
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="storagebench", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--output", help="write the result here (otherwise print the first rows)")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv", "orc"])
    run.add_argument("--show", type=int, default=20, help="rows to print when there is no --output")
    run.add_argument("--param", action="append", default=[], help="job parameter as name=value (repeatable)")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.command == "list":
        for name, fn in jobs.items():
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'storagebench list'")
    try:
        kwargs = job_arguments(jobs[args.job], args.param)
    except ValueError as error:
        parser.error(str(error))
    spark = (
        SparkSession.builder.appName(f"storagebench-{args.job}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    result = jobs[args.job](spark, args.data_dir, **kwargs)
    if args.output:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.format(args.format).save(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
