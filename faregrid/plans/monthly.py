"""The monthly job on typed feeds: clean, audit, label pickup slots and merge trips with fares.

One plan covers every month: ``month`` is a column and a join key, so there is no month loop.
The job writes two tables below an output folder:

* ``merged/``  - the merged trip-and-fare table, partitioned by ``month``; only the months present
  in the input are replaced, and a month whose new result is empty is emptied.
* ``audit/``   - the removed-rows audit, one unpartitioned table describing the latest run.

The audit is tiny (two rows per month) and is written last; both writes are idempotent, so a run
that stops part way is recovered by running it again.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.feeds import AUDIT_SCHEMA, MERGED_COLUMNS, MERGED_SCHEMA
from faregrid.functions.slots import DEFAULT_SLOT_CUTS
from faregrid.operators.merge import join_trip_fare
from faregrid.operators.quality import clean_fares, clean_trips, null_audit
from faregrid.sources.parquet_months import has_month, read_audit, read_months, write_audit, write_months
from faregrid.sources.workspace import materialize


def merge_feeds(trips: DataFrame, fares: DataFrame, cuts=DEFAULT_SLOT_CUTS) -> DataFrame:
    """Merged rows: clean trips with their slot label joined to clean fares within the month."""
    merged = join_trip_fare(clean_trips(trips, cuts), clean_fares(fares))
    return merged.select(*MERGED_COLUMNS)


@dataclass(frozen=True)
class RunOutput:
    """Where a run wrote its tables."""

    root: str

    @property
    def merged(self) -> str:
        return f"{self.root}/merged"

    @property
    def audit(self) -> str:
        return f"{self.root}/audit"

    @property
    def staged_trips(self) -> str:
        return f"{self.root}/staged/trip_data"

    @property
    def staged_fares(self) -> str:
        return f"{self.root}/staged/trip_fare"

    def read_merged(self, spark: SparkSession, months=None) -> DataFrame:
        return read_months(spark, self.merged, MERGED_SCHEMA, months).select(*MERGED_COLUMNS)

    def read_audit(self, spark: SparkSession) -> DataFrame:
        return read_audit(spark, self.audit, AUDIT_SCHEMA)


def month_manifest(spark: SparkSession, out: RunOutput, months: Iterable[int]) -> DataFrame:
    """(month, merged_rows, first_pickup, last_pickup) for those of ``months`` that the merged table has a partition for,
    with rows or without; a month whose partition was lost is left out."""
    stored = spark.createDataFrame([(m,) for m in months if has_month(spark, out.merged, m)], "month int")
    rows = out.read_merged(spark).groupBy("month").agg(
        F.count(F.lit(1)).alias("merged_rows"), F.min("pickup_datetime").alias("first_pickup"), F.max("pickup_datetime").alias("last_pickup"))
    return stored.join(rows, "month", "left").fillna(0, ["merged_rows"]).select("month", "merged_rows", "first_pickup", "last_pickup")


def run_monthly(
    spark: SparkSession, trips: DataFrame, fares: DataFrame, out_root: str, cuts=DEFAULT_SLOT_CUTS
) -> RunOutput:
    """Run the monthly job over every month in the typed feeds and write merged table and audit.

    The audit is computed first: it has a row for every feed and month present, so it also
    names the months the merged table must replace.  It is written once to a work folder of the
    run (two rows per month), so that list and the audit table written last come from one pass
    over the feeds."""
    out = RunOutput(out_root)
    audit = materialize(null_audit(trips, fares), f"{out_root}/_work/audit")
    months = sorted({int(r.file_number) for r in audit.select("file_number").collect()})
    write_months(merge_feeds(trips, fares, cuts), out.merged, months)
    write_audit(audit, out.audit)
    return out
