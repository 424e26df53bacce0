"""Month-partitioned Parquet tables and the unpartitioned removed-rows audit table.

Writes replace only the months they are asked to replace.  Spark's dynamic partition overwrite
replaces exactly the partitions that receive rows and leaves a month whose new result is empty
untouched.  Which months received rows is counted during the write; the others are then written as
partitions without rows, so an empty month is replaced too and differs from a missing one.  Reruns
are idempotent.
"""

from __future__ import annotations

from collections.abc import Iterable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faregrid.sources.workspace import materialize, new_run_dir, unless_missing


def write_months(df: DataFrame, root: str, months: Iterable[int] | None = None, together: bool = True) -> None:
    """Replace the given months of the month-partitioned table at ``root`` with ``df``'s rows.

    ``df`` must carry a ``month`` column and hold rows of the given months only.  A month in
    ``months`` for which ``df`` has no row ends up as an empty partition.  Other months are left in place.

    Rows are brought together by month first, and adaptive execution splits a large month over many
    tasks, so files have the advisory partition size however many tasks made the rows.  Without ``together``, rows
    stay in the tasks that made them, and each task writes a file for each of its months."""
    spark, written = df.sparkSession, Observation()
    rows = df.observe(written, F.collect_set("month").alias("months"))
    (
        (rows.hint("rebalance", "month") if together else rows)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month")
        .parquet(root)
    )
    if months is None:
        return
    data_schema = T.StructType([f for f in df.schema.fields if f.name != "month"])
    for m in sorted(set(months) - _observed_months(written)):
        empty_month(spark, root, m, data_schema)


def _observed_months(written: Observation) -> set[int]:
    try:
        return set(written.get["months"])
    except Py4JJavaError as e:
        # Spark leaves the observation out of a plan that it finds to be empty; there is no row to return then.
        if "assertion failed" not in str(e.java_exception):
            raise
        return set()


def empty_month(spark: SparkSession, root: str, month: int, data_schema: T.StructType) -> None:
    """Replace one month partition by an empty one (a schema-only file, no rows)."""
    spark.createDataFrame([], data_schema).coalesce(1).write.mode("overwrite").parquet(
        f"{root.rstrip('/')}/month={month}"
    )


def read_months(spark: SparkSession, root: str, schema: T.StructType, months: Iterable[int] | None = None) -> DataFrame:
    """Read a month-partitioned table against its schema; a month filter prunes partitions, so
    only the requested months' files are listed for reading.  A missing table reads as empty."""
    df = unless_missing(lambda: spark.read.schema(schema).parquet(root), lambda: spark.createDataFrame([], schema))
    if months is not None:
        df = df.where(F.col("month").isin(list(months)))
    return df


def has_month(spark: SparkSession, root: str, month: int) -> bool:
    """Whether the table has a partition for the month, with rows or without."""
    return unless_missing(lambda: bool(spark.read.schema("x int").parquet(f"{root.rstrip('/')}/month={month}")), False)


def read_month(spark: SparkSession, root: str, schema: T.StructType, month: int) -> DataFrame:
    return read_months(spark, root, schema, [month])


# ---------------------------------------------------------------------------------------------
# Audit table


def write_audit(audit: DataFrame, path: str) -> None:
    """Replace the whole audit table: it then describes the latest run only."""
    audit.coalesce(1).write.mode("overwrite").parquet(path)


def append_audit(audit: DataFrame, path: str) -> None:
    audit.coalesce(1).write.mode("append").parquet(path)


def read_audit(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return unless_missing(lambda: spark.read.schema(schema).parquet(path), lambda: spark.createDataFrame([], schema))


def replace_audit_months(spark: SparkSession, audit: DataFrame, path: str, months: Iterable[int], schema: T.StructType) -> None:
    """Replace the audit rows of the given months, keeping the others, without duplicates.

    The kept rows are read from the table being replaced, so the union is first written to a new
    folder below the shared checkpoint root; the final write then no longer depends on the
    files it removes.
    """
    wanted = [str(m) for m in months]
    kept = read_audit(spark, path, schema).where(~F.col("file_number").isin(wanted))
    union = kept.unionByName(audit.select(*schema.fieldNames()))
    write_audit(materialize(union, f"{new_run_dir(spark, 'audit-rewrite')}/audit"), path)
