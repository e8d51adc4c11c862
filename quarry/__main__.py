"""Run one job from the command line and write its result.

    python -m quarry gold_listings /data/tables --out /data/reports/gold_listings
    python -m quarry --list

The job name is looked up as ``<name>_job`` in the plan and streaming
modules; the result is written as Parquet to ``--out`` (or shown when no
output is given).  Tables that the job keeps go to ``--warehouse``, where
reports find them again.
"""

from __future__ import annotations

import argparse
import importlib
import sys

MODULES = ("quarry.plans.hr", "quarry.plans.titles", "quarry.plans.medallion", "quarry.plans.pipeline",
           "quarry.plans.refresh", "quarry.plans.comparables", "quarry.plans.similar",
           "quarry.plans.layout", "quarry.plans.review_text", "quarry.plans.sales",
           "quarry.plans.retention", "quarry.plans.sharing", "quarry.plans.views", "quarry.streaming.jobs")


SHOWN_ROWS = 50


def find_job(name: str):
    """The ``<name>_job(spark, root)`` function of the first module defining it."""
    for module in MODULES:
        fn = getattr(importlib.import_module(module), f"{name}_job", None)
        if fn is not None:
            return fn
    return None


def job_names() -> list[str]:
    names = []
    for module in MODULES:
        mod = importlib.import_module(module)
        names += [n[: -len("_job")] for n in dir(mod) if n.endswith("_job") and callable(getattr(mod, n))]
    return sorted(set(names))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m quarry", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, e.g. gold_listings")
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--warehouse", help="folder where jobs keep their tables and reports read them")
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not args.job or not args.root:
        parser.error("job and root are required")
    fn = find_job(args.job)
    if fn is None:
        parser.error(f"unknown job {args.job!r}; see --list")

    from pyspark.sql import SparkSession

    from quarry.plans.pipeline import QualityGateError, stop_if_failed
    from quarry.session import WAREHOUSE_SETTING

    spark = (SparkSession.builder.appName(f"quarry-{args.job}")
             .config("spark.sql.session.timeZone", "UTC").getOrCreate())
    if args.warehouse:
        spark.conf.set(WAREHOUSE_SETTING, args.warehouse)
    result = fn(spark, args.root)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(SHOWN_ROWS, truncate=False)
        print(f"{min(SHOWN_ROWS, total := result.count())} of {total} rows shown; --out writes them all")
    if args.job == "quality_gate":  # the rows are stored by now
        try:
            stop_if_failed(result)
        except QualityGateError as error:
            print(error, file=sys.stderr)
            return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
