"""Run a job from the command line.

    python -m quarry list
    python -m quarry run JOB DATA_DIR [--output PATH] [--show N]

Under ``spark-submit`` the job runs in the submitted session and keeps its
settings; otherwise a local session is started.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quarry.plans import etl, features, flagship, mining, monitoring, series, statistics, training

_MODULES = (etl, features, flagship, mining, monitoring, series, statistics, training)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public job of the plan modules: functions of ``(spark, data_dir)`` (other parameters defaulted)."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params]
            rest_defaulted = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if names[:2] == ["spark", "data_dir"] and rest_defaulted:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="quarry", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir", help="folder with one Parquet file per table")
    run.add_argument("--output", help="write the result here as Parquet (replacing it)")
    run.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    args = parser.parse_args(argv)
    table = jobs()
    if args.command == "list":
        for name, fn in table.items():
            first = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name}: {first[0] if first else ''}")
        return 0
    if args.job not in table:
        print(f"unknown job {args.job!r}; see 'python -m quarry list'", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName(f"quarry-{args.job}").getOrCreate()
    result = table[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0
