"""Run a named job from the command line and write its result as Parquet.

    python -m markwell list
    python -m markwell interactive_hours_by_version /data/tables --out /data/out/hours
    python -m markwell compare_judges /data/tables --show 20

Every job reads the tables under the given folder; jobs that keep intermediate state use
the folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from markwell.plans import enrichment, grading, ingest, judging, lineitem, listings, notebooks, series, usage
from markwell.streaming import agreement, usage_hours

MODULES = [usage, ingest, lineitem, enrichment, series, listings, notebooks, grading, judging]
STREAMING = {
    "streaming_daily_workspace_hours": usage_hours.streaming_daily_workspace_hours,
    "streaming_judge_agreement": agreement.streaming_judge_agreement,
}
HELPERS = {"workloads", "points", "listings", "submissions", "with_split", "training_rows", "busiest_cluster",
           "enrich_and_write"}


def jobs() -> dict:
    """Public ``(spark, folder)`` jobs of the plan modules, by name."""
    found = dict(STREAMING)
    for module in MODULES:
        for name, fn in vars(module).items():
            if (inspect.isfunction(fn) and fn.__module__ == module.__name__ and not name.startswith("_")
                    and name not in HELPERS and list(inspect.signature(fn).parameters)[:2] == ["spark", "base_dir"]):
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="markwell", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result here as Parquet (overwrite)")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.job == "list":
        print("\n".join(registry))
        return 0
    if args.job not in registry or not args.tables:
        parser.error(f"unknown job {args.job!r} or missing tables folder; try 'list'")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"markwell-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.tables)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=80)
    if not args.out and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
