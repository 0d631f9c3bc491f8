"""Run one job over a folder of tables: ``python -m marketframe JOB FOLDER [--out PATH]``.

Without ``--out`` the result is printed; with it, written as Parquet. Under
spark-submit the cluster's session settings apply unchanged.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from marketframe import jobs


def available_jobs() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and f.__module__ == jobs.__name__
                  and not n.startswith("_")
                  and list(inspect.signature(f).parameters)[:2] == ["spark", "folder"])


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="marketframe", description=__doc__)
    parser.add_argument("job", choices=available_jobs())
    parser.add_argument("folder", help="folder holding the tables as <name>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--rows", type=int, default=50, help="rows to print")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"marketframe-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
