"""Command line: run one job over a folder of landed tables.

    python -m tallyhouse sales_share_by_store_type /data/landed
    python -m tallyhouse revenue_by_year /data/landed --output /data/out/revenue_by_year
    python -m tallyhouse --list

Under ``spark-submit`` the cluster's session is used; otherwise a local one
is started. Results are shown (``--rows``) or written as Parquet
(``--output``).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from tallyhouse import jobs
from tallyhouse.session import apply_job_settings, local_session


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tallyhouse", description="Run a warehouse job.")
    parser.add_argument("job", nargs="?", help="job name; see --list")
    parser.add_argument("source_dir", nargs="?", help="folder holding one Parquet table per raw input")
    parser.add_argument("--output", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to show (default 20)")
    parser.add_argument("--published", action="store_true", help="read the last published star schema, not the raw tables")
    parser.add_argument("--list", action="store_true", help="list the jobs and what they do")
    args = parser.parse_args(argv)

    if args.list or not args.job:
        for name in job_names():
            print(f"{name}: {inspect.getdoc(getattr(jobs, name)) or ''}")
        return 0
    if args.job not in job_names() or not args.source_dir:
        parser.error("give a job from --list and the folder of raw tables")

    job = getattr(jobs, args.job)
    if args.published and "published" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} always reads the raw tables")

    active = SparkSession.getActiveSession()
    spark = active if active is not None else local_session()
    apply_job_settings(spark)
    result = job(spark, args.source_dir, **({"published": True} if args.published else {}))
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
