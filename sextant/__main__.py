"""Run one job from the command line.

    python -m sextant stocks.stock_yearly_stats /data/tables --out /data/yearly
    python -m sextant movies.similar_movies /data/tables --show 10

The job is ``module.function`` from ``sextant.plans`` or
``sextant.streaming``; it is called with the session and the table folder,
and its result is written as Parquet to ``--out`` or shown.  The session is
the one spark-submit provides, or a local one with ``--local N``.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def resolve(name: str):
    module, _, function = name.rpartition(".")
    for package in ("sextant.plans", "sextant.streaming"):
        try:
            return getattr(importlib.import_module(f"{package}.{module}"), function)
        except (ImportError, AttributeError):
            continue
    raise SystemExit(f"no job named {name!r} in sextant.plans or sextant.streaming")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m sextant", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="module.function, for instance stocks.stock_yearly_stats")
    parser.add_argument("data_dir", help="folder holding the job's Parquet tables")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--local", type=int, help="run in a local session with this many cores")
    args = parser.parse_args(argv)

    if args.local:
        from sextant.session import local_session

        spark = local_session(cores=args.local)
    else:
        spark = SparkSession.builder.appName(f"sextant {args.job}").getOrCreate()
    result = resolve(args.job)(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
