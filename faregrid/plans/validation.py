"""Validate delivered feed lines and quarantine the ones that fail, staging the rest.

Every data line of every ``<feed>_<N>.csv`` file is checked against its feed's field count and
column types.  Failing lines go to a quarantine table with their reason; the others are parsed
and staged like any ingest.  Each line is parsed and decided once, and the decision is written, so
the staged rows and the quarantine never disagree.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.feeds import FARE, TRIP
from faregrid.functions.csv_fields import field_count, line_problem, raw_fields, typed_fields
from faregrid.operators.quality import prune
from faregrid.sources.csv_feeds import feed_data_lines
from faregrid.sources.parquet_months import read_months, write_months
from faregrid.sources.workspace import materialize

QUARANTINE_COLUMNS = ("path", "line_no", "feed", "month", "reason", "fields")


def checked_feed_lines(lines: DataFrame, spec) -> DataFrame:
    """Data lines of one feed with ``reason`` (null when fine), ``fields`` and the typed row.

    Both parses of a line (as text and as typed values) are bound once as the element of a
    one-item array, and every field check reads that element; written as separate columns,
    the optimizer would copy each parse into every check that reads it."""
    parsed = feed_data_lines(lines, spec).select(
        "path", "line_no", "month",
        field_count(F.col("text")).alias("fields"),
        F.struct(raw_fields(F.col("text"), spec).alias("raw"), typed_fields(F.col("text"), spec).alias("typed"))
        .alias("_parses"),
    )
    reason = F.transform(
        F.array("_parses"), lambda p: line_problem(F.col("fields"), p["raw"], p["typed"], spec)
    )[0]
    return parsed.select(
        "path", "line_no", F.lit(spec.name).alias("feed"), "month", "fields",
        F.col("_parses.typed").alias("typed"), reason.alias("reason"),
    )


def checked_lines(lines: DataFrame) -> DataFrame:
    """Data lines of both feeds with ``feed``, ``reason`` (null when fine) and ``fields``."""
    parts = [checked_feed_lines(lines, spec).drop("typed") for spec in (TRIP, FARE)]
    return parts[0].unionByName(parts[1])


def quarantined(lines: DataFrame) -> DataFrame:
    """Failing lines only: path, line_no, feed, month, reason, fields."""
    return checked_lines(lines).where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def quarantine_and_stage(spark: SparkSession, lines: DataFrame, out_root: str) -> str:
    """Write failing lines to ``<out_root>/quarantine`` and stage the passing lines of each feed
    under ``<out_root>/staged/<feed>``.  Returns the quarantine path."""
    def check(spec) -> DataFrame:
        return materialize(checked_feed_lines(lines, spec), f"{out_root}/checked/{spec.name}")

    def write_staged(spec, checked: DataFrame) -> None:
        good = checked.where(F.col("reason").isNull())
        typed = good.select(*(F.col(f"typed.{c}").alias(c) for c in spec.columns), "month")
        write_months(prune(typed, spec), f"{out_root}/staged/{spec.name}")

    # The jobs of the two feeds are independent: submitted together, they share the cluster.
    specs, quarantine_path = (TRIP, FARE), f"{out_root}/quarantine"
    with ThreadPoolExecutor(max_workers=2) as pool:
        checked = list(pool.map(check, specs))
        bad = [df.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS) for df in checked]
        bad[0].unionByName(bad[1]).write.mode("overwrite").parquet(quarantine_path)
        list(pool.map(write_staged, specs, checked))
    return quarantine_path


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(
        "path string, line_no int, feed string, month int, reason string, fields int"
    ).parquet(path)


def read_staged(spark: SparkSession, out_root: str, feed: str) -> DataFrame:
    spec = TRIP if feed == TRIP.name else FARE
    return read_months(spark, f"{out_root}/staged/{feed}", spec.staged_schema)
