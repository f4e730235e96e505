"""Run one deskmetrics job from the command line.

    python -m deskmetrics JOB TABLES_DIR [--out PATH] [--format parquet] [--show N]

Under ``spark-submit`` the cluster's session is used; otherwise a local one.
Without ``--out`` the first rows of the result are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from deskmetrics import jobs
from deskmetrics.session import local_session, shared_dir


def job_names() -> list[str]:
    return sorted(
        n for n, f in inspect.getmembers(jobs, inspect.isfunction) if f.__module__ == jobs.__name__ and not n.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="deskmetrics", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables_dir", help="folder holding tickets.parquet and the other desk tables")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", help="output format for --out (parquet, csv, ...)")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)

    active = SparkSession.getActiveSession()
    spark = active if active is not None else local_session()
    shared_dir(spark)
    result = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.out:
        result.write.format(args.format).option("header", "true").save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
