"""Merge trips and fares, and put together drivers' shifts, as rows arrive, with state that does not grow with the stream.

A row waits for its partner as long as its pickup is not much older than the pickups that arrive.  Rows that come too late
for that are set aside, and :func:`merge_late_rows` pairs them with everything that has arrived.  Both parts together
are the batch merge: a trip and its fare have the same pickup, so either both came in time, and then the first was
still waiting when the second came, or one of them was set aside.

Below the output folder, each micro-batch writes ``arrived`` (its clean rows of both feeds, with ``late``), ``merged``,
``waiting`` and ``horizon`` into folders of its own, the last one last.  A batch that is repeated after a failure writes
them again.

Shifts work alike.  A shift is open as long as a trip that comes in time may prolong it, and then it is written for good;
:func:`shifts_so_far` adds the trips that came too late.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faregrid.feeds import MERGED_COLUMNS, MERGED_SCHEMA
from faregrid.operators.merge import join_trip_fare
from faregrid.operators.quality import clean_trips
from faregrid.operators.shifts import merge_times, trip_times
from faregrid.streaming.both_feeds import ROWS, clean_rows, fares_of, read_rows, trips_of
from faregrid.streaming.runner import finish

_ROWS = T.StructType([*ROWS.fields, T.StructField("late", T.BooleanType())])


def _horizon(spark: SparkSession, path: str) -> Column:
    """The earliest pickup that is in time, as a batch left it."""
    found = read_rows(spark, path, T.StructType([T.StructField("horizon", T.TimestampNTZType())])).first()
    return F.lit(str(found.horizon if found else dt.datetime(1, 1, 1))).cast("timestamp_ntz")


def _later_horizon(horizon: Column, new: DataFrame, wait_days: int) -> Column:
    """So many days before nearly all of the new pickups, if that is later."""
    row = new.agg(F.greatest(horizon, F.percentile_approx("pickup_datetime", 0.99) - F.make_dt_interval(days=F.lit(wait_days))).alias("horizon")).first()
    return F.lit(str(row.horizon)).cast("timestamp_ntz")


def merge_arriving(trips: DataFrame, fares: DataFrame, out_root: str, wait_days: int = 40) -> DataFrame:
    """Merge what arrives in time and return the merged rows so far, those of set-aside rows not included.

    A row is late if its pickup lies more than ``wait_days`` before nearly all pickups of an earlier micro-batch.  The last
    hundredth of those pickups is not looked at, so a few wrong dates in the future make no row late."""
    both = clean_rows(trips, fares)

    def merge(batch: DataFrame, number: int) -> None:
        spark, before = batch.sparkSession, number - 1
        part = lambda name, n=number: f"{out_root}/{name}/batch={n}"
        limit = _horizon(spark, part("horizon", before))
        batch.select(*MERGED_COLUMNS, "is_trip", (F.col("pickup_datetime") < limit).alias("late")).write.mode("overwrite").parquet(part("arrived"))
        new = spark.read.schema(_ROWS).parquet(part("arrived")).where("not late")
        waiting = read_rows(spark, part("waiting", before), _ROWS)
        merged = join_trip_fare(trips_of(new), fares_of(new).unionAll(fares_of(waiting))).unionAll(join_trip_fare(trips_of(waiting), fares_of(new)))
        merged.select(*MERGED_COLUMNS).write.mode("overwrite").parquet(part("merged"))
        limit = _later_horizon(limit, new, wait_days)
        new.unionAll(waiting).where(F.col("pickup_datetime") >= limit).write.mode("overwrite").parquet(part("waiting"))
        spark.range(1).select(limit.alias("horizon")).write.mode("overwrite").parquet(part("horizon"))

    finish(both.writeStream.option("checkpointLocation", f"{out_root}/_checkpoint").trigger(availableNow=True).foreachBatch(merge).start(), True)
    return read_rows(trips.sparkSession, f"{out_root}/merged", MERGED_SCHEMA).select(*MERGED_COLUMNS)


def merge_late_rows(spark: SparkSession, out_root: str) -> DataFrame:
    """Merged rows in which the trip, the fare or both were set aside as late."""
    arrived = read_rows(spark, f"{out_root}/arrived", _ROWS)
    late, in_time = arrived.where("late"), arrived.where("not late")
    pairs = join_trip_fare(trips_of(late), fares_of(arrived)).unionAll(join_trip_fare(trips_of(in_time), fares_of(late)))
    return pairs.select(*MERGED_COLUMNS)


_TIMES = T.StructType([
    T.StructField("hack_license", T.StringType()), T.StructField("pickup_datetime", T.TimestampNTZType()), T.StructField("_end", T.TimestampNTZType()),
    T.StructField("_trips", T.LongType()), T.StructField("_secs", T.LongType()),
])


def shifts_of_arriving(trips: DataFrame, out_root: str, wait_days: int = 2, gap_hours: int = 6) -> DataFrame:
    """Put the clean trips that arrive together to drivers' shifts and return the shifts so far, as ``driver_shifts`` does."""

    def merge(batch: DataFrame, number: int) -> None:
        spark, before = batch.sparkSession, number - 1
        part = lambda name, n=number: f"{out_root}/{name}/batch={n}"
        limit = _horizon(spark, part("horizon", before))
        times = trip_times(batch, "hack_license")
        times.withColumn("late", F.col("pickup_datetime") < limit).write.mode("overwrite").parquet(part("arrived"))
        arrived = spark.read.schema(T.StructType([*_TIMES.fields, T.StructField("late", T.BooleanType())])).parquet(part("arrived"))
        arrived.where("late").drop("late").write.mode("overwrite").parquet(part("late"))
        new = arrived.where("not late").drop("late")
        shifts = merge_times(new.unionAll(read_rows(spark, part("open", before), _TIMES)), gap_hours)
        shifts = shifts.select("hack_license", F.col("shift_start").alias("pickup_datetime"), F.col("shift_end").alias("_end"), F.col("trips").alias("_trips"), F.col("drive_secs").alias("_secs"))
        limit = _later_horizon(limit, new, wait_days)
        is_open = F.col("_end") + F.make_dt_interval(hours=F.lit(gap_hours)) >= limit
        shifts.withColumn("open", is_open).write.mode("overwrite").parquet(part("shifts"))
        shifts = spark.read.schema(T.StructType([*_TIMES.fields, T.StructField("open", T.BooleanType())])).parquet(part("shifts"))
        for name, rows in (("open", shifts.where("open")), ("closed", shifts.where("not open"))):
            rows.drop("open").write.mode("overwrite").parquet(part(name))
        spark.range(1).select(limit.alias("horizon"), F.lit(number).alias("number")).write.mode("overwrite").parquet(part("horizon"))

    stream = clean_trips(trips).writeStream.option("checkpointLocation", f"{out_root}/_checkpoint")
    finish(stream.trigger(availableNow=True).foreachBatch(merge).start(), True)
    return shifts_so_far(trips.sparkSession, out_root, gap_hours)


def shifts_so_far(spark: SparkSession, out_root: str, gap_hours: int = 6) -> DataFrame:
    """All shifts: those written for good, those still open after the last batch, and what late trips add to them."""
    newest = read_rows(spark, f"{out_root}/horizon", T.StructType([T.StructField("number", T.IntegerType())])).agg(F.max("number")).first()[0]
    parts = [read_rows(spark, f"{out_root}/{name}", _TIMES).select(*_TIMES.fieldNames()) for name in ("closed", "late", f"open/batch={newest}")]
    return merge_times(parts[0].unionAll(parts[1]).unionAll(parts[2]), gap_hours)
