"""Queries on where and when demand moves, and on how busy the fleet is."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faregrid.feeds import TRIP
from faregrid.operators import demand, quality, shifts
from faregrid.queries.graphs import SHIFTS_OF_DRIVERS_SQL
from faregrid.queries.sql_parts import CLEAN_TRIPS
from faregrid.sources.tables import read_trips


def hourly_utilisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of their time on duty drivers spend with passengers, for every hour of the calendar."""
    return shifts.fleet_utilisation(quality.clean_trips(read_trips(spark, tables_dir)))


HOURLY_UTILISATION_SQL = f"""
WITH RECURSIVE t AS (
  SELECT DISTINCT hack_license, pickup_datetime AS s, pickup_datetime + to_seconds(CAST(greatest(trip_time_in_secs, 0) AS BIGINT)) AS e FROM ({CLEAN_TRIPS})),
w AS (SELECT *, max(e) OVER (PARTITION BY hack_license ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM t),
busy AS (SELECT hack_license, greatest(s, prev) AS s, e, false AS duty FROM w WHERE e > greatest(s, prev)),
times AS (SELECT hack_license, shift_start AS s, shift_end AS e, true AS duty FROM ({SHIFTS_OF_DRIVERS_SQL}) UNION ALL SELECT * FROM busy),
h AS (SELECT *, unnest(generate_series(date_trunc('hour', s), date_trunc('hour', e), INTERVAL 1 HOUR)) AS hour_start FROM times),
p AS (SELECT hour_start, hack_license, duty, date_diff('second', greatest(s, hour_start), least(e, hour_start + INTERVAL 1 HOUR)) AS secs FROM h)
SELECT hour_start, count(DISTINCT hack_license) AS drivers, CAST(sum(secs) FILTER (WHERE duty) AS DOUBLE) AS duty_secs,
       CAST(coalesce(sum(secs) FILTER (WHERE NOT duty), 0) AS DOUBLE) AS busy_secs,
       coalesce(sum(secs) FILTER (WHERE NOT duty), 0) / sum(secs) FILTER (WHERE duty) AS utilisation
FROM p WHERE secs > 0 GROUP BY hour_start
"""


def changes_of_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which the demand for taxis in an area moves to another level."""
    return demand.demand_change_points(quality.clean_trips(read_trips(spark, tables_dir)))


def areas_by_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where vehicles gather when they go wherever their passengers take them, per area."""
    trips = read_trips(spark, tables_dir)
    return demand.zone_flow_rank(trips.where(quality.all_present(TRIP.required)))
