"""Run one job and store its result as Parquet.

    python -m tickloom tickloom.plans.bar_reports:bar_gaps /data/market /data/out/bar_gaps

The job is named as ``module:function``; the function takes
``(spark, base_dir)``. Under ``spark-submit`` the cluster's master and
settings apply; otherwise ``--master`` (default ``local[*]``) is used.
"""

from __future__ import annotations

import argparse
import importlib


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tickloom", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module:function taking (spark, base_dir)")
    parser.add_argument("base_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("out", help="Parquet folder for the result (replaced)")
    parser.add_argument("--master", default=None, help="Spark master when not under spark-submit")
    args = parser.parse_args(argv)

    module_name, _, func_name = args.job.partition(":")
    job = getattr(importlib.import_module(module_name), func_name)

    from pyspark import SparkConf

    from tickloom.session import build_session

    # spark-submit passes its master in the launch configuration.
    master = args.master or SparkConf().get("spark.master", "local[*]")
    spark = build_session(master)
    job(spark, args.base_dir).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
