"""Queries over delivered CSV feed files, landed as a table of raw lines (``feed_lines``).

They cover the typed scans, month discovery, line validation, staging to month-partitioned
Parquet and the whole job from CSV to the merged table, including reruns of chosen months and a
restart after a stop.  Jobs that write do so in a new folder below the shared checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.feeds import AUDIT_SCHEMA, FARE, TRIP
from faregrid.operators.quality import null_audit, prune
from faregrid.plans.feed_run import month_status, plan_months, run_delivery, stage
from faregrid.plans.monthly import RunOutput, month_manifest
from faregrid.plans.validation import quarantine_and_stage, quarantined, read_quarantine
from faregrid.sources.csv_feeds import (
    base_name,
    delivery_from_lines,
    feed_data_lines,
    feed_of_file,
    first_digit_run,
    line_inventory,
    parse_feed_lines,
)
from faregrid.sources.parquet_months import append_audit, read_audit, read_month, read_months, write_months
from faregrid.sources.tables import read_fares, read_feed_lines, read_trips
from faregrid.sources.workspace import materialize, new_run_dir


def scanned_trip_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed trip rows (all 14 columns and month) parsed from the landed trip CSV lines."""
    return parse_feed_lines(read_feed_lines(spark, tables_dir), TRIP)


def scanned_fare_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed fare rows (all 11 columns and month) parsed from the landed fare CSV lines."""
    return parse_feed_lines(read_feed_lines(spark, tables_dir), FARE)


def file_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delivered path with its base name, feed (exact names only) and first-digits month,
    plus the least and greatest trip month on every row."""
    paths = read_feed_lines(spark, tables_dir).select("path").distinct()
    name = base_name("path")
    files = paths.select(
        "path", name.alias("file_name"), feed_of_file(name).alias("feed"), first_digit_run(name).alias("month")
    )
    trip_files = files.where(F.col("feed") == TRIP.name)
    # The trip month range as two scalar subqueries, each computed once and used as a constant.
    return files.select(
        "path", "file_name", "feed", "month",
        trip_files.agg(F.min("month")).scalar().alias("min_month"),
        trip_files.agg(F.max("month")).scalar().alias("max_month"),
    )


FILE_MONTHS_SQL = """
WITH f AS (SELECT DISTINCT path, regexp_extract(path, '([^/]*)$', 1) AS file_name FROM feed_lines),
     g AS (SELECT path, file_name,
                  CASE WHEN regexp_matches(file_name, '^trip_data_[0-9]+\\.csv$') THEN 'trip_data'
                       WHEN regexp_matches(file_name, '^trip_fare_[0-9]+\\.csv$') THEN 'trip_fare' END AS feed,
                  TRY_CAST(NULLIF(regexp_extract(file_name, '([0-9]+)', 1), '') AS INTEGER) AS month
           FROM f)
SELECT path, file_name, feed, month,
       (SELECT min(month) FROM g WHERE feed = 'trip_data') AS min_month,
       (SELECT max(month) FROM g WHERE feed = 'trip_data') AS max_month
FROM g
"""


def month_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered months, which feeds have a file, their data line counts and the run status."""
    lines = read_feed_lines(spark, tables_dir)
    data = feed_data_lines(lines, TRIP).select(F.lit(TRIP.name).alias("feed"), "month").unionByName(
        feed_data_lines(lines, FARE).select(F.lit(FARE.name).alias("feed"), "month")
    )
    status = month_status(line_inventory(lines), data)
    return status.select(
        "month", "has_trip_file", "has_fare_file",
        F.col("trip_lines").cast("bigint").alias("trip_lines"),
        F.col("fare_lines").cast("bigint").alias("fare_lines"),
        "status",
    )


def quarantined_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate every data line and quarantine the failures: write the quarantine table and stage
    the passing lines, then return the quarantine as read back."""
    out = new_run_dir(spark, "validation")
    path = quarantine_and_stage(spark, read_feed_lines(spark, tables_dir), out)
    return read_quarantine(spark, path)


def quarantine_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines that validation would quarantine, without writing anything."""
    return quarantined(read_feed_lines(spark, tables_dir))


def _ingest(spark: SparkSession, tables_dir: str, spec) -> DataFrame:
    root = f"{new_run_dir(spark, 'ingest')}/{spec.name}"
    typed = parse_feed_lines(read_feed_lines(spark, tables_dir), spec)
    write_months(prune(typed, spec), root)
    return read_months(spark, root, spec.staged_schema)


def ingested_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse trip lines, keep the eight needed columns, stage them by month and read them back."""
    return _ingest(spark, tables_dir, TRIP)


def ingested_fares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse fare lines, keep the seven needed columns, stage them by month and read them back."""
    return _ingest(spark, tables_dir, FARE)


def feed_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole job from CSV lines to the merged table and audit; returns the merged table."""
    out = run_delivery(spark, delivery_from_lines(read_feed_lines(spark, tables_dir)), new_run_dir(spark, "feeds"))
    return out.read_merged(spark)


def published_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole job from CSV lines and list the months of the merged table as written, so that readers
    can tell a month without rows from one that was never delivered."""
    delivery = delivery_from_lines(read_feed_lines(spark, tables_dir))
    out = run_delivery(spark, delivery, new_run_dir(spark, "feeds"))
    return month_manifest(spark, out, plan_months(delivery))


def feed_run_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The removed-rows audit written by the whole job from CSV lines."""
    out = run_delivery(spark, delivery_from_lines(read_feed_lines(spark, tables_dir)), new_run_dir(spark, "feeds"))
    return out.read_audit(spark)


def rerun_chosen_months(spark: SparkSession, tables_dir: str, months=(3, 13), reruns: int = 2) -> DataFrame:
    """A full run, then reruns of chosen months from the same files; returns the merged table,
    which must equal the full run's."""
    delivery = delivery_from_lines(read_feed_lines(spark, tables_dir))
    out_root = new_run_dir(spark, "rerun")
    run_delivery(spark, delivery, out_root)
    for _ in range(reruns):
        run_delivery(spark, delivery, out_root, months=months)
    return RunOutput(out_root).read_merged(spark)


def resumed_run_audit(spark: SparkSession, tables_dir: str, done_before_stop=(1, 2, 3, 4, 5)) -> DataFrame:
    """A run that stopped after finishing some months, then restarted over all months; returns
    the audit as read back, which must hold each feed and trip month exactly once."""
    delivery = delivery_from_lines(read_feed_lines(spark, tables_dir))
    out_root = new_run_dir(spark, "resume")
    run_delivery(spark, delivery, out_root, months=done_before_stop)
    run_delivery(spark, delivery, out_root)
    return RunOutput(out_root).read_audit(spark)


def month_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage pruned trips by month, then replace month 2 by its trips longer than a mile and
    month 5 by nothing; return the table as read back."""
    root = f"{new_run_dir(spark, 'overwrite')}/trip_data"
    staged = prune(read_trips(spark, tables_dir), TRIP)
    write_months(staged, root)
    replacement = staged.where((F.col("month") == 2) & (F.col("trip_distance") > 1) & ~F.isnan("trip_distance"))
    write_months(replacement, root, months=[2, 5])
    return read_months(spark, root, TRIP.staged_schema)


def single_month_scan(spark: SparkSession, tables_dir: str, month: int = 7) -> DataFrame:
    """Stage pruned trips by month and read back one month only (partition pruning)."""
    root = f"{new_run_dir(spark, 'scan')}/trip_data"
    write_months(prune(read_trips(spark, tables_dir), TRIP), root)
    return read_month(spark, root, TRIP.staged_schema, month)


def appended_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reset the audit table, then append each month's trip row and fare row in ascending month
    order; return the table read back."""
    run_dir = new_run_dir(spark, "audit")
    path = f"{run_dir}/audit"
    audit = materialize(null_audit(read_trips(spark, tables_dir), read_fares(spark, tables_dir)), f"{run_dir}/rows")
    spark.createDataFrame([], AUDIT_SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)
    months = sorted({int(r.file_number) for r in audit.select("file_number").distinct().collect()})
    for m in months:
        for feed in (TRIP.name, FARE.name):
            append_audit(audit.where((F.col("file") == feed) & (F.col("file_number") == str(m))), path)
    return read_audit(spark, path, AUDIT_SCHEMA)


def ingest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage both feeds from their CSV lines (typed, pruned, partitioned by month) and report
    the staged rows per feed and month, read back from the staged tables."""
    delivery = delivery_from_lines(read_feed_lines(spark, tables_dir))
    out = RunOutput(new_run_dir(spark, "ingest"))
    months = plan_months(delivery)
    stage(delivery, out, months, months)
    parts = []
    for spec, root in ((TRIP, out.staged_trips), (FARE, out.staged_fares)):
        staged = read_months(spark, root, spec.staged_schema)
        parts.append(staged.groupBy("month").agg(F.count(F.lit(1)).alias("staged_rows"))
                     .select(F.lit(spec.name).alias("feed"), "month", "staged_rows"))
    return parts[0].unionByName(parts[1])


MONTH_CHECK_SQL = """
WITH g AS (
  SELECT line_no, line,
         CASE WHEN regexp_matches(regexp_extract(path, '([^/]*)$', 1), '^trip_data_[0-9]+\\.csv$') THEN 'trip_data'
              WHEN regexp_matches(regexp_extract(path, '([^/]*)$', 1), '^trip_fare_[0-9]+\\.csv$') THEN 'trip_fare' END AS feed,
         TRY_CAST(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '_([0-9]+)\\.csv$', 1) AS INTEGER) AS month
  FROM feed_lines),
h AS (
  SELECT month, bool_or(feed = 'trip_data') AS has_trip_file, bool_or(feed = 'trip_fare') AS has_fare_file,
         count(*) FILTER (WHERE feed = 'trip_data' AND line_no > 1 AND regexp_replace(line, '\\r$', '') <> '') AS trip_lines,
         count(*) FILTER (WHERE feed = 'trip_fare' AND line_no > 1 AND regexp_replace(line, '\\r$', '') <> '') AS fare_lines
  FROM g WHERE feed IS NOT NULL AND month IS NOT NULL GROUP BY month)
SELECT month, has_trip_file, has_fare_file, trip_lines, fare_lines,
       CASE WHEN has_trip_file AND has_fare_file THEN 'ok' WHEN has_trip_file THEN 'no_fare_file' ELSE 'fare_only' END AS status
FROM h
"""


MONTH_OVERWRITE_SQL = """
SELECT medallion, hack_license, vendor_id, pickup_datetime, trip_time_in_secs, trip_distance,
       pickup_longitude, pickup_latitude, month
FROM trip_data
WHERE month NOT IN (2, 5) OR (month = 2 AND trip_distance > 1 AND NOT isnan(trip_distance))
"""

SINGLE_MONTH_SCAN_SQL = """
SELECT medallion, hack_license, vendor_id, pickup_datetime, trip_time_in_secs, trip_distance,
       pickup_longitude, pickup_latitude, month
FROM trip_data WHERE month = 7
"""
