"""Run one job over a registry folder and write its result as parquet.

    spark-submit placekit/cli.py <job> <registry folder> <output folder>

Jobs are the functions of :mod:`placekit.plans.jobs`; ``--list`` prints their names.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from placekit.plans import jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__
        and not name.startswith("_")
        and list(inspect.signature(fn).parameters) == ["spark", "data_dir"]
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("registry", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--list", action="store_true", help="print the job names")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}")
    spark = SparkSession.builder.appName(f"placekit-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.registry)
    result.write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
