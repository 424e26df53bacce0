"""Readers for the stored, already typed feed tables (``trip_data``, ``trip_fare``, ...)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faregrid.feeds import FEEDS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a stored table.  Feed tables are read against their fixed schema, so a query's
    projection and filters reach the Parquet scan and a schema drift fails loudly."""
    reader = spark.read
    spec = FEEDS.get(name)
    if spec is not None:
        reader = reader.schema(spec.table_schema)
    return reader.parquet(table_path(tables_dir, name))


def read_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trip_data")


def read_fares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trip_fare")


def read_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_lines")
