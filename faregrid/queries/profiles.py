"""Data-quality profiles of the typed feeds and approximate summaries of clean and merged trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faregrid.feeds import FARE, TRIP
from faregrid.operators import profiles, quality
from faregrid.queries.merging import merged_trips
from faregrid.queries.sql_parts import CLEAN_TRIPS, TRIP_ALL
from faregrid.sources.tables import read_fares, read_trips


def _both(spark: SparkSession, tables_dir: str):
    return ((TRIP.name, read_trips(spark, tables_dir)), (FARE.name, read_fares(spark, tables_dir)))


def repeat_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table and month: rows, distinct rows and exact repeats."""
    a, b = (profiles.exact_duplicate_counts(df, name) for name, df in _both(spark, tables_dir))
    return a.unionByName(b)


def _repeat_sql(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, month, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS distinct_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated
FROM (SELECT *, count(*) AS n FROM {table} GROUP BY ALL) GROUP BY month"""


REPEAT_COUNTS_SQL = _repeat_sql("trip_data") + "\nUNION ALL" + _repeat_sql("trip_fare")


def distinct_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip records with exact repeats removed."""
    return profiles.drop_exact_repeats(read_trips(spark, tables_dir))


DISTINCT_TRIPS_SQL = f"SELECT DISTINCT {TRIP_ALL}, month FROM trip_data"


def column_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null counts per table, month and delivered column, zero counts included."""
    a, b = (profiles.null_profile(df, name) for name, df in _both(spark, tables_dir))
    return a.unionByName(b)


def _null_sql(table: str, cols: tuple[str, ...]) -> str:
    parts = " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, month, '{c}' AS column_name, count(*) AS row_count, "
        f"count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM {table} GROUP BY month"
        for c in cols
    )
    return parts


COLUMN_NULLS_SQL = _null_sql("trip_data", TRIP.columns) + " UNION ALL " + _null_sql("trip_fare", FARE.columns)


def key_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key text that differs from its canonical form only by case or surrounding white space."""
    a, b = (profiles.key_text_variants(df, name) for name, df in _both(spark, tables_dir))
    return a.unionByName(b)


def _spell_sql(table: str) -> str:
    canon = "upper(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'))"
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, {c} AS raw_value, {canon.format(c=c)} AS canonical_value, "
        f"count(*) AS row_count FROM {table} WHERE {c} <> {canon.format(c=c)} GROUP BY ALL"
        for c in profiles.KEY_TEXT_COLUMNS
    )


KEY_SPELLINGS_SQL = _spell_sql("trip_data") + " UNION ALL " + _spell_sql("trip_fare")


def skew_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles with the five largest row counts of each feed, ties included, and their share."""
    a, b = (profiles.hot_keys(df, name) for name, df in _both(spark, tables_dir))
    return a.unionByName(b)


def _skew_sql(table: str) -> str:
    return f"""
SELECT * FROM (
  SELECT '{table}' AS table_name, medallion, count(*) AS row_count,
         count(*) / (SELECT count(*) FROM {table}) AS share,
         CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS size_rank
  FROM {table} WHERE medallion IS NOT NULL GROUP BY medallion) WHERE size_rank <= 5"""


SKEW_REPORT_SQL = _skew_sql("trip_data") + "\nUNION ALL" + _skew_sql("trip_fare")


def fare_total_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fare records whose total differs from the sum of its parts by more than a cent."""
    return profiles.fare_total_mismatches(read_fares(spark, tables_dir))


_PARTS = "CAST(fare_amount AS DOUBLE) + CAST(surcharge AS DOUBLE) + CAST(mta_tax AS DOUBLE) + CAST(tip_amount AS DOUBLE) + CAST(tolls_amount AS DOUBLE)"
_FARE_OK = " AND ".join(
    f"{c} IS NOT NULL AND NOT isnan({c})"
    for c in ("fare_amount", "surcharge", "mta_tax", "tip_amount", "tolls_amount", "total_amount")
)
FARE_TOTAL_MISMATCHES_SQL = f"""
SELECT medallion, hack_license, vendor_id, pickup_datetime, month, total_amount, {_PARTS} AS parts,
       CAST(total_amount AS DOUBLE) - ({_PARTS}) AS diff
FROM trip_fare WHERE {_FARE_OK} AND abs(CAST(total_amount AS DOUBLE) - ({_PARTS})) > 0.01
"""


def implausible(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean trips with physically implausible values and the reasons that apply."""
    return profiles.implausible_flags(quality.clean_trips(read_trips(spark, tables_dir)))


IMPLAUSIBLE_SQL = f"""
WITH t AS (SELECT *,
    trip_distance = 0 AS zero_distance,
    isnan(trip_distance) OR trip_distance > 100 AS bad_distance,
    trip_time_in_secs <= 0 AS zero_duration,
    pickup_longitude = 0 AND pickup_latitude = 0 AS zero_position,
    NOT (pickup_longitude = 0 AND pickup_latitude = 0)
      AND NOT (pickup_longitude BETWEEN -74.30 AND -73.60 AND pickup_latitude BETWEEN 40.40 AND 41.00) AS outside_area,
    trip_time_in_secs > 0 AND NOT isnan(trip_distance)
      AND CAST(trip_distance AS DOUBLE) / (trip_time_in_secs / 3600.0) > 100 AS too_fast
  FROM ({CLEAN_TRIPS}))
SELECT medallion, hack_license, vendor_id, pickup_datetime, month, zero_distance, bad_distance, zero_duration,
       zero_position, outside_area, too_fast
FROM t WHERE zero_distance OR bad_distance OR zero_duration OR zero_position OR outside_area OR too_fast
"""


def heavy_hitter_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles holding at least 2% of a month's trip records (exact counts)."""
    return profiles.heavy_hitters(read_trips(spark, tables_dir))


def distinct_vehicles_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct vehicles and drivers among clean trips per month."""
    return profiles.approx_distinct_per_month(quality.clean_trips(read_trips(spark, tables_dir)))


def slot_fare_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of the metered fare per pickup slot."""
    return profiles.fare_quantiles(merged_trips(spark, tables_dir))


def sampled_clean_trips(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible one-percent Bernoulli sample of clean trips."""
    return quality.clean_trips(profiles.bernoulli_sample(read_trips(spark, tables_dir), fraction, seed))


HEAVY_HITTER_VEHICLES_SQL = """
WITH c AS (SELECT month, medallion, count(*) AS est_rows FROM trip_data WHERE medallion IS NOT NULL GROUP BY ALL),
     t AS (SELECT month, count(*) AS n FROM trip_data WHERE medallion IS NOT NULL GROUP BY month)
SELECT c.month, c.medallion, c.est_rows FROM c JOIN t USING (month) WHERE c.est_rows >= 0.02 * t.n
"""
