"""The streaming jobs.  Each takes streaming DataFrames and an output folder and runs until the
input that has arrived is processed (``availableNow``); run them with a processing-time
trigger instead to keep them going."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faregrid.feeds import AUDIT_COUNT_COLUMN, FARE, MERGED_COLUMNS, MERGED_SCHEMA, TRIP
from faregrid.operators.merge import join_trip_fare
from faregrid.operators.quality import any_null, clean_trips, prune, removed_pct
from faregrid.sources.csv_feeds import parse_feed_lines
from faregrid.sources.parquet_months import read_months
from faregrid.sources.workspace import materialize, unless_missing
from faregrid.streaming.both_feeds import ROWS, clean_rows, fares_of, read_rows, trips_of
from faregrid.streaming.runner import append_to_parquet, finish, latest_state, stream_folder, updates_to_changelog


def ingest_trip_lines(lines: DataFrame, out_root: str) -> DataFrame:
    """Parse arriving trip CSV lines and append staged trips to a month-partitioned table.

    Each line is parsed on its own (the header is line 1 of its file, wherever it arrives), so
    the stream needs no state beyond its progress."""
    staged = prune(parse_feed_lines(lines, TRIP), TRIP)
    append_to_parquet(staged, f"{out_root}/staged", f"{out_root}/_checkpoint", ["month"])
    return read_months(lines.sparkSession, f"{out_root}/staged", TRIP.staged_schema)


def merge_streams(trips: DataFrame, fares: DataFrame, out_root: str) -> DataFrame:
    """Join arriving clean trips to arriving clean fares within the month, in either order.

    No row may be dropped as late and a fare can arrive long after its trip, so every row is kept, as plain files in
    ``arrived``: a micro-batch is joined to itself and to the earlier rows of its span of pickups.  These are ordinary joins,
    which sort on disk, so what has arrived need not fit into memory.  A batch that is repeated after a failure
    keeps its merged rows if they were complete."""

    def merge(batch: DataFrame, number: int) -> None:
        spark, merged_path = batch.sparkSession, f"{out_root}/merged/batch={number}"
        if unless_missing(lambda: bool(spark.read.schema("value string").text(f"{merged_path}/_SUCCESS")), False):
            return
        new = materialize(batch.select(*ROWS.fieldNames()), f"{out_root}/arrived/batch={number}")
        pairs = join_trip_fare(trips_of(new), fares_of(new))
        if number:
            first, last = new.agg(F.min("pickup_datetime"), F.max("pickup_datetime")).first()
            in_span = F.col("pickup_datetime").between(*(F.lit(str(t)).cast("timestamp_ntz") for t in (first, last)))
            earlier = read_rows(spark, f"{out_root}/arrived", ROWS).where((F.col("batch") < number) & in_span)
            pairs = pairs.unionAll(join_trip_fare(trips_of(new), fares_of(earlier))).unionAll(join_trip_fare(trips_of(earlier), fares_of(new)))
        pairs.select(*MERGED_COLUMNS).write.mode("overwrite").parquet(merged_path)

    stream = clean_rows(trips, fares).writeStream.option("checkpointLocation", f"{out_root}/_checkpoint")
    finish(stream.trigger(availableNow=True).foreachBatch(merge).start(), True)
    return read_rows(trips.sparkSession, f"{out_root}/merged", MERGED_SCHEMA).select(*MERGED_COLUMNS)


SLOT_COUNT_SCHEMA = T.StructType([
    T.StructField("month", T.IntegerType()), T.StructField("pickup_time", T.StringType()),
    T.StructField("trips", T.LongType()),
])


def running_slot_counts(trips: DataFrame, out_root: str) -> DataFrame:
    """Running count of clean trips per month and pickup slot, updated every micro-batch."""
    counts = clean_trips(trips).groupBy("month", "pickup_time").agg(F.count(F.lit(1)).alias("trips"))
    updates_to_changelog(counts, out_root, f"{out_root}/_checkpoint", ["month", "pickup_time"])
    return latest_state(trips.sparkSession, out_root, SLOT_COUNT_SCHEMA, ["month", "pickup_time"])


AUDIT_STATE_SCHEMA = T.StructType([
    T.StructField("file", T.StringType()), T.StructField("month", T.IntegerType()),
    T.StructField("total_rows", T.LongType()), T.StructField("rows_removed", T.LongType()),
])


def running_null_audit(trips: DataFrame, fares: DataFrame, out_root: str) -> DataFrame:
    """Running removed-rows audit of both feeds; one aggregation over the union of their flags."""
    def flags(df: DataFrame, spec) -> DataFrame:
        counted = F.col(AUDIT_COUNT_COLUMN).isNotNull()
        return df.select(
            F.lit(spec.name).alias("file"), "month",
            counted.cast("long").alias("_counted"),
            (counted & any_null(spec.required)).cast("long").alias("_removed"),
        )

    counts = flags(trips, TRIP).unionByName(flags(fares, FARE)).groupBy("file", "month").agg(
        F.sum("_counted").alias("total_rows"), F.sum("_removed").alias("rows_removed")
    )
    updates_to_changelog(counts, out_root, f"{out_root}/_checkpoint", ["file", "month"])
    state = latest_state(trips.sparkSession, out_root, AUDIT_STATE_SCHEMA, ["file", "month"])
    return state.select(
        "file", F.col("month").cast("string").alias("file_number"), "total_rows", "rows_removed",
        removed_pct().alias("removed_pct"),
    )


def dedup_stream(trips: DataFrame, out_root: str) -> DataFrame:
    """Emit each distinct trip row once, however late its repeats arrive.  Seen rows are kept in
    the state store; there is no watermark because a repeat may come at any time.

    NaNs of any bits are equal, and so are 0.0 and -0.0, as they are when a batch is grouped; the state
    store compares bits, so it gets copies in which equal values have equal bits."""
    floats = [f.name for f in trips.schema if isinstance(f.dataType, (T.FloatType, T.DoubleType))]
    kind = {f.name: f.dataType for f in trips.schema}
    same_bits = {f"_{c}": F.when(F.isnan(c), F.lit(float("nan"))).when(F.col(c) == 0, 0.0).otherwise(F.col(c)).cast(kind[c]) for c in floats}
    others = [c for c in trips.columns if c not in floats]
    distinct = trips.withColumns(same_bits).dropDuplicates([*others, *same_bits]).drop(*same_bits)
    append_to_parquet(distinct, f"{out_root}/distinct", f"{out_root}/_checkpoint")
    return trips.sparkSession.read.schema(trips.schema).parquet(f"{out_root}/distinct")


HOURLY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()), T.StructField("window_end", T.TimestampNTZType()),
    T.StructField("trips", T.LongType()), T.StructField("total_sum", T.DoubleType()),
])


def hourly_revenue(merged: DataFrame, out_root: str) -> DataFrame:
    """Event-time one-hour windows of merged pickups: trips and total takings (NaN skipped).
    Late rows update their window whenever they arrive."""
    w = F.window("pickup_datetime", "1 hour")
    agg = merged.groupBy(w.alias("w")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(F.when(~F.isnan("total_amount"), F.col("total_amount").cast("double"))).alias("total_sum"),
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "trips", "total_sum")
    updates_to_changelog(agg, out_root, f"{out_root}/_checkpoint", ["window_start"])
    return latest_state(merged.sparkSession, out_root, HOURLY_SCHEMA, ["window_start"]).select(
        "window_start", "window_end", "trips", "total_sum"
    )


def merged_stream(spark: SparkSession, merged_root: str) -> DataFrame:
    """The merged table written by :func:`merge_streams`, read as a stream of its new files."""
    return stream_folder(spark, merged_root, MERGED_SCHEMA)

