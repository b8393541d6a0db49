"""Run one job from the command line.

    spark-submit --py-files billfold.zip -m billfold statement_report /data/billing --target /out/run-1
    python -m billfold invoice_coverage /data/billing --show 20

Jobs that write files take ``--target``; other jobs print their row count, or
their first rows with ``--show``. Session settings come from spark-submit or
``spark-defaults.conf``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from billfold import jobs


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]
        and inspect.signature(fn).return_annotation in ("DataFrame", DataFrame)
    }


def main(argv: list[str] | None = None) -> int:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="billfold", description="Run one billfold job.")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("tables_dir", help="folder with one Parquet table per input")
    parser.add_argument("--target", help="output path for jobs that write files")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"billfold-{args.job}").getOrCreate()
    fn = registry[args.job]
    kwargs = {}
    if args.target:
        if "target" not in inspect.signature(fn).parameters:
            parser.error(f"{args.job} writes no files; drop --target")
        kwargs["target"] = args.target
    result = fn(spark, args.tables_dir, **kwargs)
    if args.show:
        result.show(args.show, truncate=False)
    else:
        print(f"{args.job}: {result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
