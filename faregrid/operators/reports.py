"""Aggregate reports over clean and merged trips.

All of them are plain ``groupBy`` aggregations, so Spark combines partial results map-side before
the shuffle; a vehicle or driver holding a large share of rows therefore never sends its rows,
only its partial sums, to a single task.  Money is 32-bit float in the feeds and is summed as
double.  Sums that skip NaN say so; the others let a NaN make the sum NaN.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faregrid.operators.shifts import trip_times, with_previous_end
from faregrid.operators.topk import top_k_with_ties
from faregrid.sources.workspace import new_run_dir

# Service area used by the position checks: longitude and latitude bounds in degrees, inclusive.
AREA_LON = (Decimal("-74.30"), Decimal("-73.60"))
AREA_LAT = (Decimal("40.40"), Decimal("41.00"))


def count_rows() -> Column:
    return F.count(F.lit(1))


def sum_double(c: str) -> Column:
    return F.sum(F.col(c).cast("double"))


def sum_not_nan(c: str) -> Column:
    """Sum as double over rows where the value is not NaN (null when there is none)."""
    return F.sum(F.when(~F.isnan(F.col(c)), F.col(c).cast("double")))


def avg_not_nan(c: str) -> Column:
    return F.avg(F.when(~F.isnan(F.col(c)), F.col(c).cast("double")))


def strip_space(c: Column) -> Column:
    """The value without leading and trailing white space."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def trips_per_slot(merged: DataFrame) -> DataFrame:
    return merged.groupBy("month", "pickup_time").agg(count_rows().alias("trips"))


def revenue_per_slot(merged: DataFrame) -> DataFrame:
    return merged.groupBy("month", "pickup_time").agg(
        count_rows().alias("trips"),
        sum_double("fare_amount").alias("fare_sum"),
        sum_double("tip_amount").alias("tip_sum"),
        sum_double("total_amount").alias("total_sum"),
    )


def tip_rate_by_slot(merged: DataFrame) -> DataFrame:
    rows = merged.where((F.col("fare_amount") > 0) & ~F.isnan("fare_amount") & ~F.isnan("tip_amount"))
    return rows.groupBy("pickup_time").agg(
        count_rows().alias("trips"),
        (sum_double("tip_amount") / sum_double("fare_amount")).alias("tip_rate"),
        F.avg(F.when(F.col("tip_amount") > 0, 1.0).otherwise(0.0)).alias("tipped_share"),
    )


def daily_summary(merged: DataFrame) -> DataFrame:
    return merged.groupBy(F.col("pickup_datetime").cast("date").alias("pickup_date")).agg(
        count_rows().alias("trips"),
        sum_not_nan("trip_distance").alias("distance_sum"),
        sum_not_nan("fare_amount").alias("fare_sum"),
        sum_not_nan("total_amount").alias("total_sum"),
    )


def hourly_demand_by_weekday(trips: DataFrame) -> DataFrame:
    t = F.col("pickup_datetime")
    return trips.groupBy((F.weekday(t) + 1).alias("weekday"), F.hour(t).alias("hour")).agg(
        count_rows().alias("trips"),
        F.countDistinct(t.cast("date")).alias("days"),
    )


def medallion_month_summary(merged: DataFrame) -> DataFrame:
    return merged.groupBy("month", "medallion").agg(
        count_rows().alias("trips"),
        F.countDistinct("hack_license").alias("drivers"),
        F.sum(F.col("trip_time_in_secs").cast("bigint")).alias("drive_secs"),
        sum_not_nan("trip_distance").alias("distance_sum"),
        sum_not_nan("total_amount").alias("total_sum"),
    )


def driver_month_earnings(merged: DataFrame) -> DataFrame:
    return merged.groupBy("month", "hack_license").agg(
        count_rows().alias("trips"),
        F.countDistinct("medallion").alias("vehicles"),
        F.sum(F.col("trip_time_in_secs").cast("bigint")).alias("drive_secs"),
        sum_not_nan("fare_amount").alias("fare_sum"),
        sum_not_nan("tip_amount").alias("tip_sum"),
        sum_not_nan("total_amount").alias("total_sum"),
    )


def vendor_month_summary(merged: DataFrame) -> DataFrame:
    return merged.groupBy("month", "vendor_id").agg(
        count_rows().alias("trips"),
        avg_not_nan("trip_distance").alias("avg_distance"),
        avg_not_nan("total_amount").alias("avg_total"),
    )


def top_medallions_by_revenue(merged: DataFrame, k: int = 10) -> DataFrame:
    totals = merged.groupBy("month", "medallion").agg(sum_not_nan("total_amount").alias("total_sum"))
    return top_k_with_ties(totals, ["month"], "medallion", "total_sum", k, "revenue_rank").select(
        "month", "medallion", "total_sum", F.col("revenue_rank").cast("int").alias("revenue_rank")
    )


def payment_type_mix(fares: DataFrame) -> DataFrame:
    """Share of each payment type per month.  Types are few, so the per-month total is computed
    on the already aggregated rows (a handful per month), not on the fares."""
    counts = fares.groupBy("month", F.upper(strip_space(F.col("payment_type"))).alias("payment_type")).agg(
        count_rows().alias("fares")
    )
    month_total = F.sum("fares").over(Window.partitionBy("month"))
    return counts.select("month", "payment_type", "fares", (F.col("fares") / month_total).cast("double").alias("share"))


def in_service_area(lon: str = "pickup_longitude", lat: str = "pickup_latitude") -> Column:
    return F.col(lon).between(F.lit(AREA_LON[0]), F.lit(AREA_LON[1])) & F.col(lat).between(
        F.lit(AREA_LAT[0]), F.lit(AREA_LAT[1])
    )


def area_cell(end: str) -> list[Column]:
    """The cell of a trip's ``end``, pickup or dropoff, on a grid of 0.01 degrees."""
    return [F.floor(F.col(f"{end}_{axis}") * 100).cast("int").alias(name) for axis, name in (("longitude", "cell_lon"), ("latitude", "cell_lat"))]


def pickup_cell() -> list[Column]:
    return area_cell("pickup")


def pickup_grid_density(trips: DataFrame) -> DataFrame:
    return trips.where(in_service_area()).groupBy(*pickup_cell()).agg(count_rows().alias("trips"))


def earnings_by_area_slot(merged: DataFrame, clean_trips: DataFrame, shift_gap_hours: int = 6) -> DataFrame:
    """Takings per hour of work by pickup cell and slot, where work is driving and waiting for the passenger.

    The wait runs from the latest end of the driver's earlier trips, wherever they were, to the pickup.  The
    first trip after a gap of more than ``shift_gap_hours`` begins a shift and has no wait."""
    earlier = with_previous_end(trip_times(clean_trips, "hack_license"), "hack_license", new_run_dir(merged.sparkSession, "earnings"))
    gap = F.col("pickup_datetime") - F.col("_prev_end")
    part = lambda unit: F.extract(F.lit(unit), gap).cast("double")
    within_shift = gap.between(F.make_dt_interval(), F.make_dt_interval(hours=F.lit(shift_gap_hours)))
    wait = F.when(within_shift, part("DAY") * 86400 + part("HOUR") * 3600 + part("MINUTE") * 60 + part("SECOND")).otherwise(0.0)
    waits = earlier.select("hack_license", "pickup_datetime", wait.alias("_wait"))
    rows = merged.where(in_service_area() & ~F.isnan("total_amount")).join(waits, ["hack_license", "pickup_datetime"])
    sums = rows.groupBy(*pickup_cell(), "pickup_time").agg(
        count_rows().alias("trips"), sum_double("total_amount").alias("total_sum"),
        F.sum(F.greatest(F.col("trip_time_in_secs"), F.lit(0)).cast("bigint")).alias("drive_secs"), F.sum("_wait").alias("wait_secs"))
    return sums.withColumn("hourly_earnings", F.try_divide(F.col("total_sum") * 3600, F.col("drive_secs") + F.col("wait_secs")))


def late_filed_trips(trips: DataFrame) -> DataFrame:
    t = F.col("pickup_datetime")
    return (
        trips.where(t.isNotNull() & (F.col("month") != F.month(t)))
        .groupBy("month", F.year(t).alias("pickup_year"), F.month(t).alias("pickup_month"))
        .agg(count_rows().alias("trips"))
    )
