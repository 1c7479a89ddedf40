"""Run a weekly release from the command line.

    python -m epitrend --root s3a://bucket/rt-input --out s3a://bucket/releases \\
        --release-name 2025-01-29 --production-date 2025-01-29 --production

or submit this file with the package zipped on ``--py-files``.  Arguments
map one to one onto :func:`epitrend.plans.release.build_release`.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from epitrend.operators import runs
from epitrend.plans import release


def parse_args(argv=None) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="epitrend", description=__doc__.splitlines()[0])
    p.add_argument("--root", required=True, help="folder holding the input tables")
    p.add_argument("--out", required=True, help="output root of releases and the index")
    p.add_argument("--store", default=None, help="run store to read metadata documents and task files from")
    p.add_argument("--release-name", default=release.DEFAULT_RELEASE_NAME)
    p.add_argument("--lo", default=runs.DEFAULT_LO, help="earliest run time (ISO, inclusive)")
    p.add_argument("--hi", default=runs.DEFAULT_HI, help="latest run time (ISO, inclusive)")
    p.add_argument("--production-date", default=None)
    p.add_argument("--today", default=None, help="release day; the index uses the Friday on or after it")
    p.add_argument("--production", action="store_true", help="advance the release index")
    p.add_argument("--no-overwrite", action="store_true", help="fail if an output exists")
    p.add_argument("--resume", action="store_true", help="finish a stopped release")
    return p.parse_args(argv)


def main(argv=None) -> None:
    args = parse_args(argv)
    spark = SparkSession.builder.appName(f"epitrend-release-{args.release_name}").getOrCreate()
    common = dict(
        out_root=args.out,
        lo=args.lo,
        hi=args.hi,
        production_date=args.production_date,
        release_name=args.release_name,
    )
    if args.today:
        common["today"] = args.today
    if args.resume:
        release.resume_release(spark, args.root, store_root=args.store, **common)
    else:
        release.build_release(
            spark, args.root, overwrite=not args.no_overwrite, production=args.production,
            store_root=args.store, **common
        )


if __name__ == "__main__":
    main()
