"""Command line: run one job over a data folder and show or store its result.

    python -m checkpost list
    python -m checkpost JOB DATA_FOLDER [--show N] [--out PATH] [--cores N]

DATA_FOLDER holds raw_stops.parquet, police_logs.parquet, stop_requests.parquet
and request_outcomes.parquet. With --out the result is written as Parquet.
On a cluster, submit this module with spark-submit; the session it finds is used.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession


def jobs() -> dict:
    """Every job of (spark, data_folder) in the plans and streaming packages, by name."""
    from checkpost.plans import batches, loading, predictions, reports
    from checkpost.streaming import jobs as streams

    found = {}
    for module in (loading, reports, predictions, batches, streams):
        for name, fn in vars(module).items():
            if name.startswith("_") or not callable(fn) or not hasattr(fn, "__code__"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            required = [p for p in params if p.default is inspect.Parameter.empty]
            if [p.name for p in required] == ["spark", "base"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="checkpost", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("data_folder", nargs="?")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--cores", type=int, default=8, help="cores of a local session")
    args = parser.parse_args(argv)
    table = jobs()
    if args.job == "list":
        for name in sorted(table):
            print(f"{name}: {(table[name].__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in table or not args.data_folder:
        parser.error(f"unknown job or missing data folder; try 'list' ({len(table)} jobs)")
    spark = SparkSession.getActiveSession()
    if spark is None:
        from checkpost.session import local_session

        spark = local_session(args.cores)
    result = table[args.job](spark, args.data_folder)
    if args.out:
        result.write.parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
