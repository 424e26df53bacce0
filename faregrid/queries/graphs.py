"""Per-driver and per-vehicle structure of clean trips: shifts, overlaps and shared-trip components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faregrid.operators import graph, overlaps, quality, shifts
from faregrid.queries.sql_parts import CLEAN_TRIPS
from faregrid.sources.tables import read_trips


def shifts_of_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each driver's clean trips split into shifts at breaks longer than six hours."""
    return shifts.driver_shifts(quality.clean_trips(read_trips(spark, tables_dir)))


def shared_trip_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vehicle and driver with its connected component and the component's size."""
    return graph.vehicle_driver_components(quality.clean_trips(read_trips(spark, tables_dir)))


def vehicle_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips that run at the same time as another trip of their vehicle, which one vehicle cannot do."""
    return overlaps.overlapping_trips(quality.clean_trips(read_trips(spark, tables_dir)))


VEHICLE_OVERLAPS_SQL = f"""
WITH t AS (
  SELECT DISTINCT medallion, hack_license, pickup_datetime, trip_time_in_secs,
         pickup_datetime + to_seconds(CAST(trip_time_in_secs AS BIGINT)) AS e
  FROM ({CLEAN_TRIPS}) WHERE trip_time_in_secs > 0)
SELECT a.medallion, a.hack_license, a.pickup_datetime, a.trip_time_in_secs, count(*) - 1 AS overlaps
FROM t a JOIN t b ON a.medallion = b.medallion AND a.pickup_datetime < b.e AND b.pickup_datetime < a.e
GROUP BY ALL HAVING count(*) > 1
"""


SHIFTS_OF_DRIVERS_SQL = f"""
WITH p AS (
  SELECT hack_license, pickup_datetime,
         max(pickup_datetime + to_seconds(CAST(greatest(trip_time_in_secs, 0) AS BIGINT))) AS e,
         count(*) AS n, sum(CAST(greatest(trip_time_in_secs, 0) AS BIGINT)) AS s
  FROM ({CLEAN_TRIPS}) GROUP BY ALL),
w AS (SELECT *, max(e) OVER (PARTITION BY hack_license ORDER BY pickup_datetime
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM p),
f AS (SELECT *, CASE WHEN prev IS NULL OR pickup_datetime > prev + INTERVAL 6 HOUR THEN 1 ELSE 0 END AS st FROM w),
g AS (SELECT *, sum(st) OVER (PARTITION BY hack_license ORDER BY pickup_datetime ROWS UNBOUNDED PRECEDING) AS shift_no FROM f)
SELECT hack_license, CAST(shift_no AS INTEGER) AS shift_no, min(pickup_datetime) AS shift_start, max(e) AS shift_end,
       CAST(sum(n) AS BIGINT) AS trips, CAST(sum(s) AS BIGINT) AS drive_secs
FROM g GROUP BY ALL
"""
