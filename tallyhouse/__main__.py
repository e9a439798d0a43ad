"""Run one job from the command line and show its result.

    python -m tallyhouse plans.sales.yearly_sales /data/warehouse
    python -m tallyhouse plans.book.merge_upsert /data/warehouse --checkpoint-dir hdfs:///shared/ckpt

The job is named by its dotted path under ``tallyhouse``; it is called
with the session and the folder holding the warehouse tables.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the named job and show its rows."""
    parser = argparse.ArgumentParser(prog="python -m tallyhouse", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="dotted path of the job, e.g. plans.sales.yearly_sales")
    parser.add_argument("folder", help="folder holding the warehouse tables as <name>.parquet")
    parser.add_argument("--checkpoint-dir", help="shared folder for the job's tables (spark.checkpoint.dir)")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"tallyhouse.{module_name}"), function_name)
    builder = SparkSession.builder.appName(f"tallyhouse {args.job}")
    if args.checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", args.checkpoint_dir)
    spark = builder.getOrCreate()
    result = job(spark, args.folder)
    result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
