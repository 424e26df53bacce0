"""Lines and ids far longer than usual, and a merged table that lost a month."""

from __future__ import annotations

import os

from faregrid.feeds import MERGED_COLUMNS
from faregrid.operators.graph import vehicle_driver_components
from faregrid.plans.monthly import RunOutput, month_manifest
from faregrid.plans.validation import quarantined
from faregrid.queries.merging import merged_trips
from faregrid.sources.parquet_months import write_months


def test_a_line_of_more_than_a_million_fields_is_quarantined(spark):
    good = "M,H,CMT,1,N,2013-01-01 00:00:00,2013-01-01 00:10:00,1,600,1.5,-73.9,40.7,-73.8,40.8"
    lines = [("d/trip_data/trip_data_1.csv", 1, "header"), ("d/trip_data/trip_data_1.csv", 2, good), ("d/trip_data/trip_data_1.csv", 3, good + "," * 1_500_000)]
    found = quarantined(spark.createDataFrame(lines, "path string, line_no int, line string")).collect()
    assert [(r.line_no, r.reason, r.fields) for r in found] == [(3, "too_many_fields", 1_500_014)]


def test_ids_of_any_length_stay_whole(spark, scratch):
    long = "M" * 1_200_000
    trips = spark.createDataFrame([(f"{long}1", "D"), (f"{long}2", "D")], "medallion string, hack_license string")
    nodes = {r.node_id: r.component for r in vehicle_driver_components(trips, work_dir=f"{scratch}/work").collect()}
    assert nodes == {f"{long}1": f"{long}1", f"{long}2": f"{long}1", "D": f"{long}1"}


def test_manifest_leaves_out_a_month_whose_partition_is_gone(spark, sf0001, scratch):
    merged = merged_trips(spark, sf0001).where("month <= 3").select(*MERGED_COLUMNS)
    out = RunOutput(scratch)
    write_months(merged, out.merged, [1, 2, 3, 4])
    assert {r.month: r.merged_rows > 0 for r in month_manifest(spark, out, range(1, 6)).collect()} == {1: True, 2: True, 3: True, 4: False}
    os.rename(f"{out.merged}/month=2", f"{scratch}/lost")  # the test's own folder
    assert {r.month for r in month_manifest(spark, out, range(1, 6)).collect()} == {1, 3, 4}
