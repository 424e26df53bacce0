"""Queries on trips and fares that exact matching leaves apart, and on stored monthly summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faregrid.operators import merge, month_summaries, quality, recovery
from faregrid.queries.merging import FARES_WITHOUT_TRIP_SQL, merged_trips
from faregrid.queries.sql_parts import CLEAN_TRIPS
from faregrid.sources.tables import read_fares, read_trips
from faregrid.sources.workspace import new_run_dir


def _clean(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return quality.clean_trips(read_trips(spark, tables_dir)), quality.clean_fares(read_fares(spark, tables_dir))


def pairs_for_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A merged table for adding up money: each trip has one fare at most and each fare one trip, inexact pairs included."""
    return recovery.one_to_one(*_clean(spark, tables_dir))


def last_trips_before_lone_fares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fare without a trip with the last trip that its vehicle began before, to find out where the fare comes from."""
    trips, fares = _clean(spark, tables_dir)
    return recovery.previous_trips(trips, merge.unmatched(fares, trips))


LAST_TRIPS_BEFORE_LONE_FARES_SQL = f"""
WITH t AS ({CLEAN_TRIPS}),
     f AS (SELECT *, (SELECT max(t.pickup_datetime) FROM t WHERE t.medallion = u.medallion AND t.pickup_datetime < u.pickup_datetime) AS previous_pickup
           FROM ({FARES_WITHOUT_TRIP_SQL}) u)
SELECT f.*, CASE WHEN previous_pickup IS NOT NULL THEN EXISTS (
         SELECT 1 FROM t WHERE t.medallion = f.medallion AND t.pickup_datetime = f.previous_pickup AND t.hack_license = f.hack_license) END AS same_driver
FROM f
"""


def month_range_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged rows, distinct vehicles and typical fares of every range of months, from one stored summary per month."""
    root = new_run_dir(spark, "month-summaries")
    month_summaries.store_summaries(merged_trips(spark, tables_dir), root)
    return month_summaries.month_ranges(spark, root)
