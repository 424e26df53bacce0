"""One small summary per month that answers for any range of months.

A summary holds the month's row count, a sketch of its vehicles and a sketch of its fares.  Sketches of several months
merge into one of the whole range, in which a vehicle counts once, and their size has a limit that does not depend on the
number of trips.  So a question about a range reads a few kilobytes a month and no trips.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faregrid.sources.parquet_months import read_months, write_months

#: Sizes of the sketches: 2**14 registers tell vehicles within about 1%, 2,000 items per level fares within about 0.2% of rank.
VEHICLE_REGISTERS_LOG2, FARE_ITEMS = 14, 2000
SUMMARY_SCHEMA = T.StructType([
    T.StructField("merged_rows", T.LongType()), T.StructField("vehicles", T.BinaryType()), T.StructField("fares", T.BinaryType()), T.StructField("month", T.IntegerType())])


def summarize_months(merged: DataFrame) -> DataFrame:
    """(merged_rows, vehicles, fares, month): one row per month of the merged table.  NaN fares are left out of ``fares``."""
    fare = F.when(~F.isnan("fare_amount"), F.col("fare_amount"))
    return merged.groupBy("month").agg(
        F.count(F.lit(1)).alias("merged_rows"), F.hll_sketch_agg("medallion", VEHICLE_REGISTERS_LOG2).alias("vehicles"),
        F.kll_sketch_agg_float(fare, FARE_ITEMS).alias("fares")).select(*SUMMARY_SCHEMA.fieldNames())


def store_summaries(merged: DataFrame, root: str, months: Iterable[int] | None = None) -> None:
    """Replace the summaries of the months in ``merged``, which must hold these months whole, and of any other of
    ``months``, which then have none; other months keep theirs."""
    write_months(summarize_months(merged), root, months)


def month_ranges(spark: SparkSession, root: str) -> DataFrame:
    """(first_month, last_month, merged_rows, vehicles, fare_p50, fare_p90) for every range between two stored months, from
    their summaries alone.  The quantiles are null if the range has no fare."""
    stored = read_months(spark, root, SUMMARY_SCHEMA)
    months = F.lit(sorted(r.month for r in stored.select("month").collect())).cast("array<int>")  # as many as the calendar has
    inside = stored.withColumn("first_month", F.explode(F.filter(months, lambda m: m <= F.col("month"))))
    inside = inside.withColumn("last_month", F.explode(F.filter(months, lambda m: m >= F.col("month"))))
    merged = inside.groupBy("first_month", "last_month").agg(
        F.sum("merged_rows").alias("merged_rows"), F.hll_union_agg("vehicles").alias("v"), F.kll_merge_agg_float("fares", FARE_ITEMS).alias("f"))
    quantile = lambda q: F.when(F.kll_sketch_get_n_float("f") > 0, F.kll_sketch_get_quantile_float("f", F.lit(q)))
    return merged.select("first_month", "last_month", "merged_rows", F.hll_sketch_estimate("v").alias("vehicles"),
                         quantile(0.5).alias("fare_p50"), quantile(0.9).alias("fare_p90"))
