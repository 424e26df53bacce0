"""Pruning, null flagging, cleaning and the removed-rows audit.

Only nulls reject a row: NaN, zero or negative values and blank-space strings survive
(``dropna`` would also drop NaN).  Pruning happens before the check, so a null in a pruned
column never rejects a row.  The flag is an OR of ``isNull`` tests, so its negation
(``IsNotNull`` on each kept column) is pushed into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregrid.feeds import AUDIT_COUNT_COLUMN, FARE, TRIP, FeedSpec
from faregrid.functions.slots import DEFAULT_SLOT_CUTS, pickup_slot


def prune(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """Keep the feed's kept columns, in order, followed by ``month``."""
    return df.select(*spec.kept, "month")


def any_null(columns: Sequence[str]) -> Column:
    """Non-null boolean: true when at least one of the columns is null."""
    return reduce(lambda a, b: a | b, (F.col(c).isNull() for c in columns))


def all_present(columns: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, (F.col(c).isNotNull() for c in columns))


def flag_nulls(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """Add ``to_drop``: true when any required column of the feed is null."""
    return df.withColumn("to_drop", any_null(spec.required))


def drop_flagged(df: DataFrame) -> DataFrame:
    """Keep rows whose ``to_drop`` is false and remove the flag."""
    return df.where(~F.col("to_drop")).drop("to_drop")


def clean(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """Staged rows with every required column present (same rows as flag then drop)."""
    return prune(df, spec).where(all_present(spec.required))


def label_pickup_slot(df: DataFrame, cuts=DEFAULT_SLOT_CUTS) -> DataFrame:
    """Add ``pickup_time``, the ``HH:mm`` quarter-hour slot of ``pickup_datetime``."""
    return df.withColumn("pickup_time", pickup_slot("pickup_datetime", cuts))


def clean_trips(trips: DataFrame, cuts=DEFAULT_SLOT_CUTS) -> DataFrame:
    """Complete trips with their pickup slot: eight kept columns, ``pickup_time``, ``month``."""
    return label_pickup_slot(clean(trips, TRIP), cuts).select(*TRIP.kept, "pickup_time", "month")


def clean_fares(fares: DataFrame) -> DataFrame:
    """Complete fares: seven kept columns and ``month``; no flag column is carried."""
    return clean(fares, FARE)


# ---------------------------------------------------------------------------------------------
# Audit


def removed_pct(removed: str | Column = "rows_removed", total: str | Column = "total_rows") -> Column:
    """0.0 when nothing was removed, else removed / total * 100; never null, never an error."""
    r = F.col(removed) if isinstance(removed, str) else removed
    t = F.col(total) if isinstance(total, str) else total
    return F.when(r == 0, F.lit(0.0)).otherwise(F.try_divide(r, t) * F.lit(100.0)).cast("double")


def audit_counts(df: DataFrame, spec: FeedSpec, count_column: str | None = AUDIT_COUNT_COLUMN) -> DataFrame:
    """Per month: ``total_rows`` and ``rows_removed`` of one feed's typed rows.

    With the default ``count_column`` a row counts only when its medallion is present, so a row
    with a null medallion is removed yet in neither count.  ``None`` counts every row.  Both
    counts come from one aggregation with a map-side partial step.
    """
    flagged = any_null(spec.required)
    if count_column is None:
        counted, removed = F.count(F.lit(1)), F.count_if(flagged)
    else:
        counted = F.count(F.col(count_column))
        removed = F.count_if(flagged & F.col(count_column).isNotNull())
    return (
        df.groupBy("month")
        .agg(counted.alias("total_rows"), removed.alias("rows_removed"))
        .select(F.lit(spec.name).alias("file"), "month", "total_rows", "rows_removed")
    )


def with_provenance(counts: DataFrame) -> DataFrame:
    """Audit layout: feed name, month as unpadded text, counts and the removed percentage."""
    return counts.select(
        "file",
        F.col("month").cast("string").alias("file_number"),
        F.col("total_rows").cast("bigint").alias("total_rows"),
        F.col("rows_removed").cast("bigint").alias("rows_removed"),
        removed_pct().alias("removed_pct"),
    )


def null_audit(
    trips: DataFrame,
    fares: DataFrame,
    expected: DataFrame | None = None,
    count_column: str | None = AUDIT_COUNT_COLUMN,
) -> DataFrame:
    """Removed-rows audit of both feeds: one row per feed and month.

    ``expected`` (columns ``file, month``) lists feed months that must have a row even without
    any data row, such as header-only files; they are audited as 0, 0, 0.0, and counted months
    outside it are left out.  It holds one row per delivered file, so it is broadcast.
    """
    counts = audit_counts(trips, TRIP, count_column).unionByName(audit_counts(fares, FARE, count_column))
    if expected is not None:
        counts = (
            counts.join(F.broadcast(expected.select("file", "month").distinct()), ["file", "month"], "right")
            .fillna(0, ["total_rows", "rows_removed"])
        )
    return with_provenance(counts)
