"""Clean rows of both feeds in one table, so that one stream carries trips and fares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faregrid.feeds import FARE_MEASURES, MERGED_COLUMNS, MERGED_SCHEMA, TRIP_KEYS
from faregrid.operators.quality import clean_fares, clean_trips
from faregrid.sources.workspace import unless_missing

#: A fare has no trip columns beside the keys, and a trip no measures.
ROWS = T.StructType([*MERGED_SCHEMA.fields, T.StructField("is_trip", T.BooleanType())])


def clean_rows(trips: DataFrame, fares: DataFrame) -> DataFrame:
    return clean_trips(trips).withColumn("is_trip", F.lit(True)).unionByName(clean_fares(fares).withColumn("is_trip", F.lit(False)), allowMissingColumns=True)


def trips_of(rows: DataFrame) -> DataFrame:
    return rows.where("is_trip").select(*(c for c in MERGED_COLUMNS if c not in FARE_MEASURES))


def fares_of(rows: DataFrame) -> DataFrame:
    return rows.where("not is_trip").select(*TRIP_KEYS, *FARE_MEASURES, "month")


def read_rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return unless_missing(lambda: spark.read.schema(schema).parquet(path), lambda: spark.createDataFrame([], schema))
