"""Run one job over stored tables and write its result.

    python -m issuelab recommend --tables /data/tables --out /data/out/recommendations
    python -m issuelab label_archive --tables /data/tables --out /data/out/archive.csv --format csv
    python -m issuelab --list

Output is never replaced: a new folder is written, or rows are appended with
``--mode append``.  On a cluster, submit this module with ``spark-submit`` so
the session comes from the cluster's settings.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

from pyspark.sql import SparkSession

from issuelab.session import DEFAULT_CONF
from issuelab.sources.tables import write_corpus_csv

PLAN_MODULES = ["archive", "corpus", "community", "changes", "recommendations", "similarity", "webhooks", "ml"]


def jobs() -> dict:
    found = {}
    for name in PLAN_MODULES:
        mod = importlib.import_module(f"issuelab.plans.{name}")
        for attr, fn in vars(mod).items():
            if attr.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != mod.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "location"]:
                found[attr] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    registry = jobs()
    parser = argparse.ArgumentParser(prog="python -m issuelab", description="Run one job over stored tables.")
    parser.add_argument("job", nargs="?", choices=sorted(registry))
    parser.add_argument("--tables", help="folder holding the <table>.parquet inputs")
    parser.add_argument("--out", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--mode", default="errorifexists", choices=["errorifexists", "append"])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            print(f"{name:28s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if not args.tables or not args.out:
        parser.error("--tables and --out are required")
    builder = SparkSession.builder.appName(f"issuelab-{args.job}")
    for key in ("spark.sql.session.timeZone", "spark.sql.variant.allowDuplicateKeys"):
        builder = builder.config(key, DEFAULT_CONF[key])
    spark = builder.getOrCreate()
    result = registry[args.job](spark, args.tables)
    if args.format == "csv":
        write_corpus_csv(result, args.out, args.mode)
    else:
        result.write.mode(args.mode).format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
