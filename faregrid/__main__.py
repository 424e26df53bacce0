"""Command line: run the monthly job from delivered CSV feeds.

    python -m faregrid --source <root with trip_data/ and trip_fare/> --target <output root> [--months 3 4]

The session comes from ``SparkSession.builder.getOrCreate()``, so ``spark-submit`` settings
apply; ``spark.checkpoint.dir`` must name shared storage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from faregrid.plans.feed_run import run_delivery
from faregrid.sources.csv_feeds import delivery_from_files


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="faregrid", description=__doc__.splitlines()[0])
    parser.add_argument("--source", required=True, help="folder holding trip_data/ and trip_fare/ CSV files")
    parser.add_argument("--target", required=True, help="folder for staged/, merged/ and audit/")
    parser.add_argument("--months", type=int, nargs="*", help="rebuild only these months")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("faregrid").getOrCreate()
    out = run_delivery(spark, delivery_from_files(spark, args.source), args.target, months=args.months)
    print(f"merged table: {out.merged}\naudit table: {out.audit}")


if __name__ == "__main__":
    main()
