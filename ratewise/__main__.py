"""Run one job from the command line and write its result.

    python -m ratewise plans.profiling:top_items <tables_dir> <out_path> [--format parquet|text]
    spark-submit --conf spark.checkpoint.dir=<shared folder> --py-files ratewise.zip \\
        ratewise/__main__.py plans.profiling:top_items <tables_dir> <out_path>

The job is named as ``<module under ratewise>:<function>``; it receives the session and
the tables folder, and its DataFrame is written to ``out_path``.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from ratewise.sources.sinks import publish


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ratewise", description="Run a ratewise job and write its result.")
    parser.add_argument("job", help="module:function under ratewise, e.g. plans.profiling:top_items")
    parser.add_argument("tables_dir", help="folder with book_ratings, book_catalog and reader_profiles")
    parser.add_argument("out_path", help="where the result table is written (overwritten)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "text"])
    args = parser.parse_args(argv)
    module_name, _, func_name = args.job.partition(":")
    job = getattr(importlib.import_module(f"ratewise.{module_name}"), func_name)
    # A batch run needs no web UI; leave it off.
    spark = SparkSession.builder.appName(f"ratewise {args.job}").config("spark.ui.enabled", "false").getOrCreate()
    publish(job(spark, args.tables_dir), args.out_path, fmt=args.format)


if __name__ == "__main__":
    main()
