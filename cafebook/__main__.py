"""Run one job from the command line and write its result as Parquet.

    python -m cafebook JOB TABLES_FOLDER OUTPUT_FOLDER
    python -m cafebook --list

The job reads the tables stored as TABLES_FOLDER/<table>.parquet. Jobs that
write their own outputs place them under `spark.cafebook.output.dir` (or
beside the checkpoint folder); the returned rows also go to OUTPUT_FOLDER,
which must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from .plans import (access, calendar, community, ideas, memberships, models, pages, register,
                    sessions, streams)

MODULES = (calendar, sessions, access, memberships, register, ideas, pages, community, models,
           streams)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "root"] and len(params) == 2:
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m cafebook", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.tables or not args.output:
        parser.error("give a job name from --list, a tables folder and an output folder")
    from pyspark.sql import SparkSession
    spark = SparkSession.builder.appName(f"cafebook-{args.job}").getOrCreate()
    available[args.job](spark, args.tables).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
