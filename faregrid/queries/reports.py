"""Reports over clean trips and merged trips: demand, revenue and per-vehicle and per-driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faregrid.operators import quality, reports
from faregrid.queries.merging import merged_trips
from faregrid.queries.sql_parts import CLEAN_TRIPS, MERGED
from faregrid.sources.tables import read_fares, read_trips


def _clean_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.clean_trips(read_trips(spark, tables_dir))


def slot_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged trips per month and pickup slot."""
    return reports.trips_per_slot(merged_trips(spark, tables_dir))


SLOT_TRIPS_SQL = f"SELECT month, pickup_time, count(*) AS trips FROM ({MERGED}) GROUP BY ALL"


def slot_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fare, tip and total revenue of merged trips per month and pickup slot."""
    return reports.revenue_per_slot(merged_trips(spark, tables_dir))


SLOT_REVENUE_SQL = f"""
SELECT month, pickup_time, count(*) AS trips, sum(CAST(fare_amount AS DOUBLE)) AS fare_sum,
       sum(CAST(tip_amount AS DOUBLE)) AS tip_sum, sum(CAST(total_amount AS DOUBLE)) AS total_sum
FROM ({MERGED}) GROUP BY ALL
"""


def slot_tip_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of the fare paid as tip per pickup slot, over all months."""
    return reports.tip_rate_by_slot(merged_trips(spark, tables_dir))


SLOT_TIP_RATE_SQL = f"""
SELECT pickup_time, count(*) AS trips,
       sum(CAST(tip_amount AS DOUBLE)) / sum(CAST(fare_amount AS DOUBLE)) AS tip_rate,
       avg(CASE WHEN tip_amount > 0 THEN 1.0 ELSE 0.0 END) AS tipped_share
FROM ({MERGED}) WHERE fare_amount > 0 AND NOT isnan(fare_amount) AND NOT isnan(tip_amount) GROUP BY ALL
"""


def _sum_nn(c: str) -> str:
    return f"sum(CAST({c} AS DOUBLE)) FILTER (WHERE NOT isnan({c}))"


def _avg_nn(c: str) -> str:
    return f"avg(CAST({c} AS DOUBLE)) FILTER (WHERE NOT isnan({c}))"


def daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily totals of merged trips by pickup date."""
    return reports.daily_summary(merged_trips(spark, tables_dir))


DAILY_TOTALS_SQL = f"""
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS trips,
       {_sum_nn('trip_distance')} AS distance_sum, {_sum_nn('fare_amount')} AS fare_sum,
       {_sum_nn('total_amount')} AS total_sum
FROM ({MERGED}) GROUP BY ALL
"""


def weekday_hour_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean trips by ISO weekday and pickup hour, with the number of days contributing."""
    return reports.hourly_demand_by_weekday(_clean_trips(spark, tables_dir))


WEEKDAY_HOUR_DEMAND_SQL = f"""
SELECT CAST(isodow(pickup_datetime) AS INTEGER) AS weekday, CAST(hour(pickup_datetime) AS INTEGER) AS hour,
       count(*) AS trips, count(DISTINCT CAST(pickup_datetime AS DATE)) AS days
FROM ({CLEAN_TRIPS}) GROUP BY ALL
"""


def vehicle_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vehicle and month: merged trips, drivers, time driven, distance and takings."""
    return reports.medallion_month_summary(merged_trips(spark, tables_dir))


VEHICLE_MONTHS_SQL = f"""
SELECT month, medallion, count(*) AS trips, count(DISTINCT hack_license) AS drivers,
       sum(CAST(trip_time_in_secs AS BIGINT)) AS drive_secs,
       {_sum_nn('trip_distance')} AS distance_sum, {_sum_nn('total_amount')} AS total_sum
FROM ({MERGED}) GROUP BY ALL
"""


def driver_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per driver and month: merged trips, vehicles, time driven and takings."""
    return reports.driver_month_earnings(merged_trips(spark, tables_dir))


DRIVER_MONTHS_SQL = f"""
SELECT month, hack_license, count(*) AS trips, count(DISTINCT medallion) AS vehicles,
       sum(CAST(trip_time_in_secs AS BIGINT)) AS drive_secs,
       {_sum_nn('fare_amount')} AS fare_sum, {_sum_nn('tip_amount')} AS tip_sum, {_sum_nn('total_amount')} AS total_sum
FROM ({MERGED}) GROUP BY ALL
"""


def vendor_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vendor code as delivered and month: merged trips, mean distance and mean total."""
    return reports.vendor_month_summary(merged_trips(spark, tables_dir))


VENDOR_MONTHS_SQL = f"""
SELECT month, vendor_id, count(*) AS trips, {_avg_nn('trip_distance')} AS avg_distance,
       {_avg_nn('total_amount')} AS avg_total
FROM ({MERGED}) GROUP BY ALL
"""


def top_vehicles_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest-grossing vehicles of each month, ties at the boundary included."""
    return reports.top_medallions_by_revenue(merged_trips(spark, tables_dir))


TOP_VEHICLES_BY_REVENUE_SQL = f"""
WITH s AS (SELECT month, medallion, {_sum_nn('total_amount')} AS total_sum FROM ({MERGED}) GROUP BY ALL),
     r AS (SELECT month, medallion, total_sum,
                  CAST(rank() OVER (PARTITION BY month ORDER BY total_sum DESC NULLS LAST) AS INTEGER) AS revenue_rank
           FROM s)
SELECT * FROM r WHERE revenue_rank <= 10
"""


def payment_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month: count and share of each payment type, case and spaces ignored."""
    return reports.payment_type_mix(read_fares(spark, tables_dir))


PAYMENT_MIX_SQL = """
WITH c AS (SELECT month, upper(regexp_replace(payment_type, '^\\s+|\\s+$', '', 'g')) AS payment_type, count(*) AS fares
           FROM trip_fare GROUP BY ALL)
SELECT month, payment_type, fares, CAST(fares AS DOUBLE) / sum(fares) OVER (PARTITION BY month) AS share FROM c
"""


def pickup_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean pickups counted on a 0.01-degree grid over the service area."""
    return reports.pickup_grid_density(_clean_trips(spark, tables_dir))


PICKUP_GRID_SQL = f"""
SELECT CAST(floor(pickup_longitude * 100) AS INTEGER) AS cell_lon, CAST(floor(pickup_latitude * 100) AS INTEGER) AS cell_lat,
       count(*) AS trips
FROM ({CLEAN_TRIPS})
WHERE pickup_longitude BETWEEN -74.30 AND -73.60 AND pickup_latitude BETWEEN 40.40 AND 41.00
GROUP BY ALL
"""


def area_slot_earnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where and when driving pays best: takings per hour of driving and waiting, by pickup cell and slot."""
    return reports.earnings_by_area_slot(merged_trips(spark, tables_dir), _clean_trips(spark, tables_dir))


AREA_SLOT_EARNINGS_SQL = f"""
WITH starts AS (
  SELECT hack_license, pickup_datetime, max(pickup_datetime + to_seconds(CAST(greatest(trip_time_in_secs, 0) AS BIGINT))) AS e
  FROM ({CLEAN_TRIPS}) GROUP BY ALL),
gaps AS (
  SELECT hack_license, pickup_datetime, epoch(pickup_datetime) - epoch(max(e) OVER (
    PARTITION BY hack_license ORDER BY pickup_datetime ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS gap
  FROM starts),
sums AS (
  SELECT CAST(floor(pickup_longitude * 100) AS INTEGER) AS cell_lon, CAST(floor(pickup_latitude * 100) AS INTEGER) AS cell_lat,
         pickup_time, count(*) AS trips, sum(CAST(total_amount AS DOUBLE)) AS total_sum,
         CAST(sum(greatest(trip_time_in_secs, 0)) AS BIGINT) AS drive_secs,
         CAST(sum(CASE WHEN gap BETWEEN 0 AND 21600 THEN gap ELSE 0 END) AS DOUBLE) AS wait_secs
  FROM ({MERGED}) JOIN gaps USING (hack_license, pickup_datetime)
  WHERE NOT isnan(total_amount)
    AND pickup_longitude BETWEEN -74.30 AND -73.60 AND pickup_latitude BETWEEN 40.40 AND 41.00
  GROUP BY ALL)
SELECT *, total_sum * 3600 / nullif(drive_secs + wait_secs, 0) AS hourly_earnings FROM sums
"""


def late_filed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips filed under a month other than their pickup's calendar month."""
    return reports.late_filed_trips(read_trips(spark, tables_dir))


LATE_FILED_SQL = """
SELECT month, CAST(year(pickup_datetime) AS INTEGER) AS pickup_year, CAST(month(pickup_datetime) AS INTEGER) AS pickup_month,
       count(*) AS trips
FROM trip_data WHERE pickup_datetime IS NOT NULL AND month <> month(pickup_datetime) GROUP BY ALL
"""


# Running per-slot counts over clean trips (the streaming slot counts settle to this).
SLOT_TRIPS_CLEAN_SQL = f"SELECT month, pickup_time, count(*) AS trips FROM ({CLEAN_TRIPS}) GROUP BY ALL"

# One-hour windows of merged pickups (the streaming hourly revenue settles to this).
HOURLY_REVENUE_SQL = f"""
SELECT date_trunc('hour', pickup_datetime) AS window_start,
       date_trunc('hour', pickup_datetime) + INTERVAL 1 HOUR AS window_end,
       count(*) AS trips, {_sum_nn('total_amount')} AS total_sum
FROM ({MERGED}) GROUP BY ALL
"""
