"""Command line: run every stage over a folder of raw feeds and publish the result tables.

    python -m basketlens /data/retail --results /shared/retail-results

With ``--job NAME`` only that job runs and its result is shown.
"""

from __future__ import annotations

import argparse

from basketlens.plans import jobs
from basketlens.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="basketlens", description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder holding transaction_data, product, hh_demographic, ...")
    parser.add_argument("--results", help="folder for published tables (default: below the checkpoint folder)")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; omit under spark-submit")
    parser.add_argument("--shuffle-partitions", type=int, default=200)
    parser.add_argument("--job", default="run_all_stages", help="name of one job in basketlens.plans.jobs")
    parser.add_argument("--rows", type=int, default=50, help="rows of the result to print")
    args = parser.parse_args(argv)

    extra = {"spark.basketlens.results.dir": args.results} if args.results else {}
    spark = build_session(args.master, args.shuffle_partitions, extra=extra)
    job = getattr(jobs, args.job, None)
    if job is None or not callable(job):
        parser.error(f"unknown job {args.job}")
    job(spark, args.data_dir).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
