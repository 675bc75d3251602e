"""Run one job from the command line.

    python -m cinelake JOB FOLDER [--out PATH] [--show N]
    spark-submit --py-files cinelake.zip cinelake/__main__.py JOB FOLDER ...

JOB is any job in ``cinelake.plans.jobs`` (for example movie_recommend_all,
integrity_report or nightly_refresh); FOLDER holds the tables as
``{name}.parquet``.  Jobs that write tables take ``--out``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from cinelake.plans import jobs


def main() -> None:
    names = sorted(n for n, f in vars(jobs).items()
                   if inspect.isfunction(f) and f.__module__ == jobs.__name__ and not n.startswith("_")
                   and list(inspect.signature(f).parameters)[:2] == ["spark", "path"])
    parser = argparse.ArgumentParser(prog="python -m cinelake", description="Run one cinelake job.")
    parser.add_argument("job", choices=names)
    parser.add_argument("folder", help="folder holding the tables as {name}.parquet")
    parser.add_argument("--out", help="output folder for jobs that write tables")
    parser.add_argument("--show", type=int, default=20, help="rows of the result to print")
    args = parser.parse_args()
    spark = SparkSession.builder.appName(f"cinelake-{args.job}").getOrCreate()
    job = getattr(jobs, args.job)
    kwargs = {"out": args.out} if args.out and "out" in inspect.signature(job).parameters else {}
    job(spark, args.folder, **kwargs).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
