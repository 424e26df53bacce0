"""Trips of a vehicle that run while another of its trips runs.

The trips that share a moment with one trip are those that start before it ends, less those that have
ended when it starts.  Both numbers are running counts over the vehicle's starts and ends, so no pair of
trips is ever formed.  A vehicle's trips come together once, and all steps then happen in place; only a vehicle with
very many trips is spread over calendar hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faregrid.functions.slots import trunc_hour
from faregrid.operators.prefix import chunked_running, split_large_keys
from faregrid.sources.workspace import materialize, new_run_dir

_TRIP = ["medallion", "hack_license", "pickup_datetime", "trip_time_in_secs"]


def overlapping_trips(trips: DataFrame) -> DataFrame:
    """Each different trip that overlaps at least one other of its vehicle, with the number of those.

    A trip ends ``trip_time_in_secs`` after its pickup, the end not included; trips without duration are
    left out, and repeated deliveries of a trip count once."""
    work = new_run_dir(trips.sparkSession, "overlaps")
    end = F.col("pickup_datetime") + F.make_dt_interval(secs=F.col("trip_time_in_secs"))
    trips = trips.where("trip_time_in_secs > 0 and medallion is not null").select(*_TRIP)
    few, many = split_large_keys(trips, "medallion", work)
    found = _within_vehicle(few.repartition("medallion").distinct().withColumn("_end", end))
    if many is not None:
        found = found.unionByName(_over_hours(many.distinct().withColumn("_end", end), work))
    return found.where("overlaps > 0")


def _within_vehicle(trips: DataFrame) -> DataFrame:
    """Count over the whole time line of each vehicle, where ends come before starts of the same moment."""
    at = lambda time, is_start: F.struct(F.col(time).alias("_at"), F.lit(is_start).alias("_start"))
    times = trips.select(*_TRIP, F.inline(F.array(at("pickup_datetime", 1), at("_end", 0))))
    so_far = Window.partitionBy("medallion").orderBy("_at", "_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    started, ended = F.sum("_start").over(so_far), F.sum(1 - F.col("_start")).over(so_far)
    counted = times.select(*_TRIP, F.when(F.col("_start") == 0, started).otherwise(-ended).alias("_n"))
    return counted.groupBy(*_TRIP).agg((F.sum("_n") - 1).alias("overlaps"))


def _over_hours(trips: DataFrame, work: str) -> DataFrame:
    trips = materialize(trips, f"{work}/trips")
    at = lambda time, starts, ends: F.struct(F.col(time).alias("_at"), F.lit(starts).alias("_starts"), F.lit(ends).alias("_ends"))
    times = (
        trips.select("medallion", F.inline(F.array(at("pickup_datetime", 1, 0), at("_end", 0, 1))))
        .groupBy("medallion", "_at").agg(F.sum("_starts").alias("_starts"), F.sum("_ends").alias("_ends"))
        .withColumn("_chunk", trunc_hour("_at"))
    )
    times = materialize(times, f"{work}/times")
    started = chunked_running(times, ["medallion"], "_chunk", "_at", "_starts", "_started", "sum")
    ended = chunked_running(times, ["medallion"], "_chunk", "_at", "_ends", "_ended", "sum", inclusive=True)
    return (
        trips.join(started.select("medallion", F.col("_at").alias("_end"), "_started"), ["medallion", "_end"])
        .join(ended.select("medallion", F.col("_at").alias("pickup_datetime"), "_ended"), ["medallion", "pickup_datetime"])
        .select(*_TRIP, (F.col("_started") - F.col("_ended") - 1).alias("overlaps"))
    )
