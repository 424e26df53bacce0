"""Staging queries: pruning, null flags, cleaning and the removed-rows audit on typed feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.feeds import AUDIT_SCHEMA, FARE, TRIP
from faregrid.operators import quality
from faregrid.queries.sql_parts import (
    CLEAN_FARES,
    CLEAN_TRIPS,
    FARE_INCOMPLETE,
    FARE_KEPT,
    SLOT_LABEL,
    TRIP_ALL,
    TRIP_INCOMPLETE,
    TRIP_KEPT,
)
from faregrid.sources.parquet_months import read_audit, write_audit
from faregrid.sources.tables import read_fares, read_trips
from faregrid.sources.workspace import new_run_dir


def pruned_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight trip columns the monthly job needs, then month; all rows kept."""
    return quality.prune(read_trips(spark, tables_dir), TRIP)


PRUNED_TRIPS_SQL = f"SELECT {TRIP_KEPT}, month FROM trip_data"


def pruned_fares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven fare columns the monthly job needs, then month; all rows kept."""
    return quality.prune(read_fares(spark, tables_dir), FARE)


PRUNED_FARES_SQL = f"SELECT {FARE_KEPT}, month FROM trip_fare"


def flagged_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged trips with ``to_drop``: true when any of the eight kept columns is null."""
    return quality.flag_nulls(quality.prune(read_trips(spark, tables_dir), TRIP), TRIP)


FLAGGED_TRIPS_SQL = f"SELECT {TRIP_KEPT}, month, {TRIP_INCOMPLETE} AS to_drop FROM trip_data"


def flagged_fares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged fares with ``to_drop``: true when any of the seven kept columns is null."""
    return quality.flag_nulls(quality.prune(read_fares(spark, tables_dir), FARE), FARE)


FLAGGED_FARES_SQL = f"SELECT {FARE_KEPT}, month, {FARE_INCOMPLETE} AS to_drop FROM trip_fare"


def kept_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged trips whose flag is false, without the flag column."""
    return quality.drop_flagged(flagged_trips(spark, tables_dir))


KEPT_TRIPS_SQL = f"SELECT {TRIP_KEPT}, month FROM trip_data WHERE NOT {TRIP_INCOMPLETE}"


def trips_with_slot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip row and column, plus its ``pickup_time`` slot label (null for a null pickup)."""
    return quality.label_pickup_slot(read_trips(spark, tables_dir))


TRIPS_WITH_SLOT_SQL = f"SELECT {TRIP_ALL}, month, {SLOT_LABEL} AS pickup_time FROM trip_data"


def complete_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean trips: complete rows with their pickup slot."""
    return quality.clean_trips(read_trips(spark, tables_dir))


CLEAN_TRIPS_SQL = CLEAN_TRIPS


def complete_fares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean fares: complete rows, no flag column."""
    return quality.clean_fares(read_fares(spark, tables_dir))


CLEAN_FARES_SQL = CLEAN_FARES


def _counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.audit_counts(read_trips(spark, tables_dir), TRIP).unionByName(
        quality.audit_counts(read_fares(spark, tables_dir), FARE)
    )


def counted_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and month: rows that carry a medallion."""
    return _counts(spark, tables_dir).select("file", "month", "total_rows")


_COUNTS_SQL = f"""
SELECT 'trip_data' AS file, month, count(medallion) AS total_rows,
       count(*) FILTER (WHERE {TRIP_INCOMPLETE} AND medallion IS NOT NULL) AS rows_removed
FROM trip_data GROUP BY month
UNION ALL
SELECT 'trip_fare' AS file, month, count(medallion) AS total_rows,
       count(*) FILTER (WHERE {FARE_INCOMPLETE} AND medallion IS NOT NULL) AS rows_removed
FROM trip_fare GROUP BY month
"""

COUNTED_ROWS_SQL = f"SELECT file, month, total_rows FROM ({_COUNTS_SQL})"


def flagged_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and month: incomplete rows that carry a medallion."""
    return _counts(spark, tables_dir).select("file", "month", "rows_removed")


FLAGGED_COUNTS_SQL = f"SELECT file, month, rows_removed FROM ({_COUNTS_SQL})"


def removed_percentages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and month: both counts and the removed percentage, 0.0 when nothing was removed."""
    return _counts(spark, tables_dir).select(
        "file", "month", "total_rows", "rows_removed", quality.removed_pct().alias("removed_pct")
    )


_PCT = "CASE WHEN rows_removed = 0 THEN 0.0 ELSE rows_removed / total_rows * 100.0 END"
REMOVED_PERCENTAGES_SQL = f"SELECT file, month, total_rows, rows_removed, {_PCT} AS removed_pct FROM ({_COUNTS_SQL})"


def rows_by_feed_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and month: all rows counted, labelled with the feed name and the month as text."""
    parts = []
    for spec, df in ((TRIP, read_trips(spark, tables_dir)), (FARE, read_fares(spark, tables_dir))):
        parts.append(
            df.groupBy("month").agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(spec.name).alias("file"), F.col("month").cast("string").alias("file_number"), "row_count")
        )
    return parts[0].unionByName(parts[1])


ROWS_BY_FEED_MONTH_SQL = """
SELECT 'trip_data' AS file, CAST(month AS VARCHAR) AS file_number, count(*) AS row_count FROM trip_data GROUP BY month
UNION ALL
SELECT 'trip_fare' AS file, CAST(month AS VARCHAR) AS file_number, count(*) AS row_count FROM trip_fare GROUP BY month
"""


def removed_rows_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The removed-rows audit of both typed feeds, one row per feed and month present."""
    return quality.null_audit(read_trips(spark, tables_dir), read_fares(spark, tables_dir))


REMOVED_ROWS_AUDIT_SQL = f"""
SELECT file, CAST(month AS VARCHAR) AS file_number, total_rows, rows_removed, {_PCT} AS removed_pct
FROM ({_COUNTS_SQL})
"""


def written_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the removed-rows audit of both typed feeds as one unpartitioned table (replacing
    any earlier one) and return it as read back."""
    path = f"{new_run_dir(spark, 'audit')}/audit"
    write_audit(quality.null_audit(read_trips(spark, tables_dir), read_fares(spark, tables_dir)), path)
    return read_audit(spark, path, AUDIT_SCHEMA)
