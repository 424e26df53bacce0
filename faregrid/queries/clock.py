"""Pickup-time distributions that exercise the slot arithmetic on the zone-less wall clock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.functions import slots
from faregrid.queries.sql_parts import SLOT_OFFSET
from faregrid.sources.tables import read_trips


def _pickups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_trips(spark, tables_dir).select("pickup_datetime").where(F.col("pickup_datetime").isNotNull())


def trips_by_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per wall-clock minute of the hour (0-59); null pickups left out."""
    return (
        _pickups(spark, tables_dir)
        .groupBy(slots.minute_of_hour("pickup_datetime").alias("minute"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )


TRIPS_BY_MINUTE_SQL = """
SELECT CAST(minute(pickup_datetime) AS INTEGER) AS minute, count(*) AS trips
FROM trip_data WHERE pickup_datetime IS NOT NULL GROUP BY 1
"""


def trips_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly pickup series: trips per calendar hour, the hour kept zone-less."""
    return (
        _pickups(spark, tables_dir)
        .groupBy(slots.trunc_hour("pickup_datetime").alias("pickup_hour"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )


TRIPS_BY_HOUR_SQL = """
SELECT date_trunc('hour', pickup_datetime) AS pickup_hour, count(*) AS trips
FROM trip_data WHERE pickup_datetime IS NOT NULL GROUP BY 1
"""


def trips_by_clock_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per ``HH:mm`` clock label of the day."""
    return (
        _pickups(spark, tables_dir)
        .groupBy(slots.format_hhmm("pickup_datetime").alias("hhmm"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )


TRIPS_BY_CLOCK_MINUTE_SQL = """
SELECT strftime(pickup_datetime, '%H:%M') AS hhmm, count(*) AS trips
FROM trip_data WHERE pickup_datetime IS NOT NULL GROUP BY 1
"""


def slot_offsets_by_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each minute of the hour that occurs, its slot offset and its trip count."""
    minute = slots.minute_of_hour("pickup_datetime")
    return (
        _pickups(spark, tables_dir)
        .groupBy(minute.alias("minute"))
        .agg(F.count(F.lit(1)).alias("trips"))
        .select("minute", slots.minute_bucket("minute").alias("offset_minutes"), "trips")
    )


SLOT_OFFSETS_BY_MINUTE_SQL = f"""
SELECT CAST(minute(pickup_datetime) AS INTEGER) AS minute, {SLOT_OFFSET} AS offset_minutes, count(*) AS trips
FROM trip_data WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2
"""


def trips_by_slot_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per dated slot start: the pickup hour plus the slot offset, crossing midnight."""
    return (
        _pickups(spark, tables_dir)
        .groupBy(slots.slot_start("pickup_datetime").alias("slot_start"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )


TRIPS_BY_SLOT_START_SQL = f"""
SELECT date_trunc('hour', pickup_datetime) + to_minutes({SLOT_OFFSET}) AS slot_start, count(*) AS trips
FROM trip_data WHERE pickup_datetime IS NOT NULL GROUP BY 1
"""
