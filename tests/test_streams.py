"""Streams fed in several batches, stopped and restarted, end equal to the batch results."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from faregrid.feeds import FARE, TRIP
from faregrid.operators import quality
from faregrid.operators.shifts import driver_shifts
from faregrid.plans.monthly import merge_feeds
from faregrid.streaming import bounded, jobs
from faregrid.streaming.runner import latest_state, stream_folder, updates_to_changelog


def split_table(spark, src: str, dst: str, parts: int) -> list[str]:
    """Write a table as ``parts`` files in a shuffled order, one folder per part, so a stream can
    be fed part by part."""
    df = spark.read.parquet(src)
    folders = []
    for i, piece in enumerate(df.randomSplit([1.0] * parts, seed=5)):
        folder = os.path.join(dst, f"part{i}")
        piece.coalesce(1).write.parquet(folder)
        folders.append(folder)
    return folders


def land(folders: list[str], target: str) -> None:
    os.makedirs(target, exist_ok=True)
    for f in folders:
        for name in os.listdir(f):
            if name.endswith(".parquet"):
                os.link(os.path.join(f, name), os.path.join(target, f"{os.path.basename(f)}-{name}"))


def test_merge_and_dedup_streams_survive_restart(spark, sf001, scratch):
    trips_parts = split_table(spark, f"{sf001}/trip_data.parquet", os.path.join(scratch, "t"), 4)
    fares_parts = split_table(spark, f"{sf001}/trip_fare.parquet", os.path.join(scratch, "f"), 3)
    t_in, f_in = os.path.join(scratch, "t_in"), os.path.join(scratch, "f_in")
    out = os.path.join(scratch, "out")
    schema_t = TRIP.table_schema
    schema_f = spark.read.parquet(f"{sf001}/trip_fare.parquet").schema
    # First run sees half the trips and one fare part; the rest lands before the restart.
    land(trips_parts[:2], t_in)
    land(fares_parts[:1], f_in)
    jobs.merge_streams(stream_folder(spark, t_in, schema_t, 1), stream_folder(spark, f_in, schema_f, 1), f"{out}/m")
    jobs.dedup_stream(stream_folder(spark, t_in, schema_t, 1), f"{out}/d")
    land(trips_parts[2:], t_in)
    land(fares_parts[1:], f_in)
    merged = jobs.merge_streams(stream_folder(spark, t_in, schema_t, 1), stream_folder(spark, f_in, schema_f, 1), f"{out}/m")
    distinct = jobs.dedup_stream(stream_folder(spark, t_in, schema_t, 1), f"{out}/d")

    trips = spark.read.parquet(f"{sf001}/trip_data.parquet")
    batch = merge_feeds(trips, spark.read.parquet(f"{sf001}/trip_fare.parquet"))
    assert merged.count() == batch.count()
    assert merged.exceptAll(batch).count() == 0 and batch.exceptAll(merged).count() == 0
    assert distinct.count() == trips.distinct().count()
    assert distinct.exceptAll(trips.distinct()).count() == 0


def test_merge_keeps_arrived_rows_in_files_and_repeats_none(spark, sf0001, scratch):
    """Arrived rows wait in files and not in a state store, and a batch that is run again adds nothing."""
    for feed in ("trip_data", "trip_fare"):
        land(split_table(spark, f"{sf0001}/{feed}.parquet", f"{scratch}/{feed}", 2), f"{scratch}/{feed}_in")
    trips, fares = (stream_folder(spark, f"{scratch}/{s.name}_in", s.table_schema, 1) for s in (TRIP, FARE))
    want = jobs.merge_streams(trips, fares, f"{scratch}/out").count()
    assert want == merge_feeds(*(spark.read.parquet(f"{sf0001}/{s.name}.parquet") for s in (TRIP, FARE))).count()
    assert not os.path.exists(f"{scratch}/out/_checkpoint/state")
    for name in ("1", ".1.crc"):  # as if the stream had stopped before it noted its second batch
        os.remove(f"{scratch}/out/_checkpoint/commits/{name}")
    assert jobs.merge_streams(trips, fares, f"{scratch}/out").count() == want


def test_running_counts_settle_to_batch_counts(spark, sf001, scratch):
    parts = split_table(spark, f"{sf001}/trip_data.parquet", os.path.join(scratch, "t"), 3)
    t_in = os.path.join(scratch, "t_in")
    land(parts[:1], t_in)
    jobs.running_slot_counts(stream_folder(spark, t_in, TRIP.table_schema, 1), os.path.join(scratch, "s"))
    land(parts[1:], t_in)
    got = jobs.running_slot_counts(stream_folder(spark, t_in, TRIP.table_schema, 1), os.path.join(scratch, "s"))
    clean = quality.clean_trips(spark.read.parquet(f"{sf001}/trip_data.parquet"))
    want = clean.groupBy("month", "pickup_time").count().withColumnRenamed("count", "trips")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_running_audit_settles_to_batch_audit(spark, sf001, scratch):
    from faregrid.operators.quality import null_audit

    t_parts = split_table(spark, f"{sf001}/trip_data.parquet", os.path.join(scratch, "t"), 2)
    f_parts = split_table(spark, f"{sf001}/trip_fare.parquet", os.path.join(scratch, "f"), 2)
    schema_f = spark.read.parquet(f"{sf001}/trip_fare.parquet").schema
    t_in, f_in, out = os.path.join(scratch, "t_in"), os.path.join(scratch, "f_in"), os.path.join(scratch, "a")
    land(t_parts[:1], t_in)
    land(f_parts[:1], f_in)
    jobs.running_null_audit(stream_folder(spark, t_in, TRIP.table_schema, 1), stream_folder(spark, f_in, schema_f, 1), out)
    land(t_parts[1:], t_in)
    land(f_parts[1:], f_in)
    got = jobs.running_null_audit(stream_folder(spark, t_in, TRIP.table_schema, 1), stream_folder(spark, f_in, schema_f, 1), out)
    want = null_audit(spark.read.parquet(f"{sf001}/trip_data.parquet"), spark.read.parquet(f"{sf001}/trip_fare.parquet"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_running_counts_of_an_empty_stream_are_empty(spark, scratch):
    empty = os.path.join(scratch, "empty")
    os.makedirs(empty)
    got = jobs.running_slot_counts(stream_folder(spark, empty, TRIP.table_schema, 1), os.path.join(scratch, "s"))
    assert got.count() == 0 and got.columns == ["month", "pickup_time", "trips"]


def test_state_is_carried_over_to_new_changelogs(spark, scratch):
    """A key that only the first batch changed is still there when later logs have taken over."""
    for k in range(5):
        spark.createDataFrame([("often",), (f"only in {k}",)], "key string").coalesce(1).write.parquet(f"{scratch}/in/{k}")
    rows = spark.readStream.schema("key string").option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in/*")
    counts = rows.groupBy("key").count()
    updates_to_changelog(counts, f"{scratch}/out", f"{scratch}/checkpoint", ["key"], batches_per_log=2)
    assert sorted(n for n in os.listdir(f"{scratch}/out") if n.startswith("changes")) == ["changes-0", "changes-1", "changes-2"]
    got = {r.key: r["count"] for r in latest_state(spark, f"{scratch}/out", counts.schema, ["key"]).collect()}
    assert got == {"often": 5} | {f"only in {k}": 1 for k in range(5)}


def test_dedup_stream_treats_equal_floats_as_equal(spark, scratch):
    """NaNs of different bits and zeros of either sign are repeats, as in a batch."""
    import struct

    import numpy as np
    import pyarrow as pa
    import pyarrow.parquet as pq

    os.makedirs(f"{scratch}/in")
    values = np.array([float("nan"), 0.0, -0.0, 1.5, 1.5], np.float32)
    values = np.append(values, np.frombuffer(struct.pack("<I", 0x7FC00001), np.float32))
    pq.write_table(pa.table({"x": pa.array(values, from_pandas=False), "k": ["a"] * 6}), f"{scratch}/in/a.parquet")
    rows = spark.readStream.schema("x float, k string").parquet(f"{scratch}/in")
    assert jobs.dedup_stream(rows, f"{scratch}/out").count() == 3


@pytest.mark.parametrize("in_order", [True, False])
def test_bounded_merge_loses_nothing(spark, sf001, scratch, in_order):
    """Month by month, hardly any row is late; with the last months first, many are.  Either way all pairs are found."""
    months = [(1, 2, 3), (4, 5, 6), (7, 8, 9), (10, 11, 12)]
    for feed in ("trip_data", "trip_fare"):
        table = spark.read.parquet(f"{sf001}/{feed}.parquet")
        for k, part in enumerate(months if in_order else months[::-1]):
            table.where(F.col("month").isin(list(part))).coalesce(1).write.parquet(f"{scratch}/{feed}/{k}")
    out = f"{scratch}/out"
    for k in range(4):  # each run is a restart after new files have landed
        for feed in ("trip_data", "trip_fare"):
            land([f"{scratch}/{feed}/{k}"], f"{scratch}/{feed}_in")
        trips, fares = (stream_folder(spark, f"{scratch}/{s.name}_in", s.table_schema) for s in (TRIP, FARE))
        in_time = bounded.merge_arriving(trips, fares, out, wait_days=10)
    late = bounded.merge_late_rows(spark, out)
    want = merge_feeds(spark.read.parquet(f"{sf001}/trip_data.parquet"), spark.read.parquet(f"{sf001}/trip_fare.parquet"))
    got = in_time.unionAll(late)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert late.count() < 0.05 * want.count() if in_order else late.count() > 0.5 * want.count()
    waiting = spark.read.parquet(f"{out}/waiting").groupBy("batch").count().collect()
    arrived = spark.read.parquet(f"{out}/arrived").count()
    assert all(r["count"] < 0.25 * arrived for r in waiting if r.batch > 0)


@pytest.mark.parametrize("in_order", [True, False])
def test_streamed_shifts_equal_those_of_a_batch(spark, sf001, scratch, in_order):
    """By month, shifts close behind the stream; in any other order, late trips prolong and join shifts that were closed."""
    table = spark.read.parquet(f"{sf001}/trip_data.parquet")
    parts = [table.where(F.col("month").between(a, a + 3)) for a in (1, 5, 9)] if in_order else table.randomSplit([1.0] * 3, seed=8)
    for k, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{scratch}/parts/{k}")
        land([f"{scratch}/parts/{k}"], f"{scratch}/in")
        got = bounded.shifts_of_arriving(stream_folder(spark, f"{scratch}/in", TRIP.table_schema), f"{scratch}/out")
    want = driver_shifts(quality.clean_trips(table))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    state = {r.batch: r["count"] for r in spark.read.parquet(f"{scratch}/out/open").groupBy("batch").count().collect()}
    assert max(state.values()) < 0.2 * want.count()
