"""Driver shifts: a driver's trips split wherever the driver was off duty for more than a gap.

A trip ends at its pickup plus its duration (negative durations count as zero).  A distinct
pickup time starts a new shift when it is the driver's first, or when it comes more than
``gap`` after the latest end among the driver's trips that began earlier.  Trips with equal
pickups share a shift.

The latest earlier end and the shift numbers are running aggregates per driver.  A driver's trips come
together once, and all steps then happen in place.  Only for a driver key with very many trips are they
computed with :func:`chunked_running` over calendar-hour chunks, so that many tasks share it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faregrid.functions.slots import trunc_hour
from faregrid.operators.prefix import chunked_running, split_large_keys
from faregrid.sources.workspace import materialize, new_run_dir


def trip_times(trips: DataFrame, driver: str) -> DataFrame:
    """(driver, pickup_datetime, _end, _trips, _secs) per trip.  A whole shift can be stated in the same columns, by its start,
    end and sums: whatever trips come later, it never falls apart again."""
    secs = F.greatest(F.col("trip_time_in_secs"), F.lit(0)).cast("bigint")
    end = F.col("pickup_datetime") + F.make_dt_interval(secs=secs)
    return trips.select(driver, "pickup_datetime", end.alias("_end"), F.lit(1).cast("bigint").alias("_trips"), secs.alias("_secs"))


def with_previous_end(times: DataFrame, driver: str, work_dir: str) -> DataFrame:
    """One row per driver and distinct pickup time of ``trip_times``: the latest ``_end`` of the trips that begin then, their
    number and seconds, and ``_prev_end``, the latest end among trips that began earlier."""
    few, many = split_large_keys(times, driver, work_dir)
    points = _previous_end_in_place(few, driver)
    return points if many is None else points.unionByName(_previous_end_over_hours(many, driver, work_dir).drop("_chunk"))


def _points(times: DataFrame, driver: str) -> DataFrame:
    return times.groupBy(driver, "pickup_datetime").agg(F.max("_end").alias("_end"), F.sum("_trips").alias("_trips"), F.sum("_secs").alias("_secs"))


def _previous_end_in_place(times: DataFrame, driver: str) -> DataFrame:
    earlier = Window.partitionBy(driver).orderBy("pickup_datetime").rowsBetween(Window.unboundedPreceding, -1)
    return _points(times.repartition(driver), driver).withColumn("_prev_end", F.max("_end").over(earlier))


def _previous_end_over_hours(times: DataFrame, driver: str, work_dir: str) -> DataFrame:
    """The points are written once below ``work_dir``, since the running aggregate reads its input twice."""
    points = materialize(_points(times, driver).withColumn("_chunk", trunc_hour("pickup_datetime")), f"{work_dir}/points")
    return chunked_running(points, [driver], "_chunk", "pickup_datetime", "_end", "_prev_end", "max")


def begins_shift(gap_hours: int) -> Column:
    """Whether a pickup is a driver's first or comes more than the gap after all earlier trips have ended."""
    return F.col("_prev_end").isNull() | (F.col("pickup_datetime") > F.col("_prev_end") + F.make_dt_interval(hours=F.lit(gap_hours)))


def driver_shifts(
    trips: DataFrame, gap_hours: int = 6, driver: str = "hack_license", work_dir: str | None = None
) -> DataFrame:
    """One row per driver and shift."""
    return merge_times(trip_times(trips, driver), gap_hours, driver, work_dir)


def merge_times(times: DataFrame, gap_hours: int = 6, driver: str = "hack_license", work_dir: str | None = None) -> DataFrame:
    """The shifts that trips, and shifts found earlier, make up together."""
    work = work_dir or new_run_dir(times.sparkSession, "shifts")
    few, many = split_large_keys(times, driver, work)
    flag = F.when(begins_shift(gap_hours), F.lit(1)).otherwise(F.lit(0))
    so_far = Window.partitionBy(driver).orderBy("pickup_datetime").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_place = _previous_end_in_place(few, driver).withColumn("_starts", flag)
    shifts = _sums_of_shifts(in_place.withColumn("shift_no", F.sum("_starts").over(so_far)), driver)
    if many is None:
        return shifts
    # Several branches of the plan use the shift starts, so they are written once.
    starts = materialize(_previous_end_over_hours(many, driver, work).withColumn("_starts", flag), f"{work}/starts")
    numbered = chunked_running(starts, [driver], "_chunk", "pickup_datetime", "_starts", "shift_no", "sum", inclusive=True)
    return shifts.unionByName(_sums_of_shifts(numbered, driver))


def _sums_of_shifts(numbered: DataFrame, driver: str) -> DataFrame:
    return numbered.groupBy(driver, F.col("shift_no").cast("int").alias("shift_no")).agg(
        F.min("pickup_datetime").alias("shift_start"),
        F.max("_end").alias("shift_end"),
        F.sum("_trips").cast("bigint").alias("trips"),
        F.sum("_secs").cast("bigint").alias("drive_secs"),
    )


def fleet_utilisation(trips: DataFrame, gap_hours: int = 6, driver: str = "hack_license") -> DataFrame:
    """(hour_start, drivers, duty_secs, busy_secs, utilisation) for each calendar hour in which any driver is on duty.

    A trip that ends later than all earlier ones of its driver prolongs the time on duty: from its pickup if it begins a
    shift, else from where those ended.  These stretches don't overlap and add up to the shifts, so neither shifts
    nor common time of overlapping trips need to be put together.  Each stretch is cut at full hours."""
    work = new_run_dir(trips.sparkSession, "utilisation")
    points = with_previous_end(trip_times(trips, driver), driver, work)
    pickup, earlier, end = F.col("pickup_datetime"), F.col("_prev_end"), F.col("_end")
    duty_from = F.when(begins_shift(gap_hours), pickup).otherwise(earlier)
    stretches = points.select(driver, duty_from.alias("_from"), F.greatest(pickup, earlier).alias("_busy_from"), "_end").where(F.col("_from") < end)
    hour = F.make_dt_interval(hours=F.lit(1))
    hours = stretches.withColumn("hour_start", F.explode(F.sequence(trunc_hour("_from"), trunc_hour("_end"), hour)))

    def secs_within(start: str) -> Column:
        time = F.least(end, F.col("hour_start") + hour) - F.greatest(F.col(start), F.col("hour_start"))
        return F.greatest(time.cast("interval second").cast("decimal(18,6)").cast("double"), F.lit(0.0))

    by_driver = hours.select("hour_start", driver, secs_within("_from").alias("duty"), secs_within("_busy_from").alias("busy")).where("duty > 0")
    sums = by_driver.groupBy("hour_start", driver).agg(F.sum("duty").alias("duty"), F.sum("busy").alias("busy")).groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("drivers"), F.sum("duty").alias("duty_secs"), F.sum("busy").alias("busy_secs"))
    return sums.withColumn("utilisation", F.col("busy_secs") / F.col("duty_secs"))
