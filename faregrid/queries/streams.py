"""Streaming queries over the stored tables, each run until the arrived input is processed and
its output read back.  Every run uses a new folder under the shared checkpoint root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faregrid.streaming import bounded, jobs
from faregrid.streaming.runner import stream_table
from faregrid.sources.workspace import new_run_dir


def streamed_trip_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged trips from a stream of trip CSV lines."""
    return jobs.ingest_trip_lines(stream_table(spark, tables_dir, "feed_lines"), new_run_dir(spark, "stream-ingest"))


def streamed_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged table from streams of trips and fares."""
    return jobs.merge_streams(
        stream_table(spark, tables_dir, "trip_data"), stream_table(spark, tables_dir, "trip_fare"),
        new_run_dir(spark, "stream-merge"),
    )


def streamed_merge_with_late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged table from streams of trips and fares that wait a limited time for each other; what came too late is merged
    afterwards."""
    out = new_run_dir(spark, "stream-bounded")
    in_time = bounded.merge_arriving(stream_table(spark, tables_dir, "trip_data"), stream_table(spark, tables_dir, "trip_fare"), out)
    return in_time.unionAll(bounded.merge_late_rows(spark, out))


def streamed_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drivers' shifts from the trip stream."""
    return bounded.shifts_of_arriving(stream_table(spark, tables_dir, "trip_data"), new_run_dir(spark, "stream-shifts"))


def streamed_slot_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running clean-trip counts per month and slot over the trip stream."""
    return jobs.running_slot_counts(stream_table(spark, tables_dir, "trip_data"), new_run_dir(spark, "stream-slots"))


def streamed_null_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running removed-rows audit over the trip and fare streams."""
    return jobs.running_null_audit(
        stream_table(spark, tables_dir, "trip_data"), stream_table(spark, tables_dir, "trip_fare"),
        new_run_dir(spark, "stream-audit"),
    )


def streamed_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct trip rows from the trip stream."""
    return jobs.dedup_stream(stream_table(spark, tables_dir, "trip_data"), new_run_dir(spark, "stream-dedup"))


def streamed_hourly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly revenue windows over the merged stream: the streaming merge writes the merged
    table, and a second stream aggregates that table's files as they are committed."""
    root = new_run_dir(spark, "stream-hourly")
    jobs.merge_streams(
        stream_table(spark, tables_dir, "trip_data"), stream_table(spark, tables_dir, "trip_fare"), f"{root}/merge"
    )
    return jobs.hourly_revenue(jobs.merged_stream(spark, f"{root}/merge/merged"), f"{root}/hourly")
