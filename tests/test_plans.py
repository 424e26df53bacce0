"""Physical plans: filters and column pruning reach the Parquet scan, month filters prune
partitions, and no query evaluates Python per row or builds a cartesian product."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from faregrid.feeds import TRIP
from faregrid.operators import quality
from faregrid.queries import merging, profiles, reports, staging
from faregrid.sources.parquet_months import read_month, write_months


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_clean_trips_pushes_not_null_and_prunes_columns(spark, sf001):
    text = plan(staging.complete_trips(spark, sf001))
    scan = text[text.index("Scan parquet"):]
    assert "PushedFilters: [IsNotNull(medallion)" in scan
    read_schema = scan[scan.index("ReadSchema"):].splitlines()[0]
    for pruned in TRIP.pruned:
        assert pruned not in read_schema


def test_month_filter_reaches_both_join_inputs(spark, sf001):
    text = plan(merging.merged_trips(spark, sf001).where(F.col("month") == 3))
    assert text.count("EqualTo(month,3)") >= 2


def test_month_scan_prunes_partitions(spark, sf001, scratch):
    root = f"{scratch}/staged"
    write_months(quality.prune(spark.read.parquet(f"{sf001}/trip_data.parquet"), TRIP), root)
    df = read_month(spark, root, TRIP.staged_schema, 7)
    text = plan(df)
    line = next(x for x in text.splitlines() if "PartitionFilters" in x)
    assert "isnotnull(month" in line and "= 7)" in line
    read = {r[0] for r in df.select(F.col("_metadata.file_path")).distinct().collect()}
    assert read and all("/month=7/" in f for f in read)


@pytest.mark.parametrize(
    "query",
    [merging.merged_trips, merging.merge_reconciliation, reports.top_vehicles_by_revenue, profiles.skew_report,
     reports.payment_mix, profiles.repeat_counts],
)
def test_no_python_rows_and_no_cartesian_product(spark, sf001, query):
    text = plan(query(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text
