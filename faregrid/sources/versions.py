"""A merged table that keeps its earlier versions.

Below the table's root:

* ``data/<run>/month=N/`` - the rows that a run published, each written once; nothing here is ever replaced
* ``differing/<run>/``    - hashes of the rows that may differ from the version before
* ``log/<run>/``          - the rows that a version added, removed or repeated another number of times
* ``versions/version=V/`` - one small file with the months of the version and the folder that holds each of them

A version exists once its last file is in place.  It is written in one step after all data, so readers see a version
whole or not at all; a run that stops earlier leaves folders that no version names.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faregrid.sources.parquet_months import read_months, write_months
from faregrid.sources.workspace import materialize, unless_missing

_MONTHS = "month int, run string, log string"
#: Up to so many hashes of differing rows are sent to every task (some 100 MB); more are joined.
MOST_HASHES_SENT = 2_000_000


def row_changes(before: DataFrame, after: DataFrame, work_dir: str) -> DataFrame:
    """The distinct rows that two tables of equal columns hold in different numbers, with ``copies_before`` and ``copies_after``.

    Null equals null and NaN equals NaN.  Most rows are expected to be the same, so only 128-bit hashes of all rows
    move between tasks, and equal hashes stand for equal rows; whole rows move where the hashes differ, and those are
    compared by their values."""
    names = before.columns
    values = [*names, *(F.col(c).isNull() for c in names)]  # a hash passes over nulls, wherever they stand
    sides = before.withColumns({"_b": F.lit(1), "_a": F.lit(0)}).unionAll(after.withColumns({"_b": F.lit(0), "_a": F.lit(1)}))
    sides = sides.withColumn("_hash", F.xxhash64(*values))
    hashes = sides.groupBy("_hash", F.xxhash64(F.lit(1), *values).alias("_other")).agg(F.sum(F.col("_a") - F.col("_b")).alias("_more"))
    differing = materialize(hashes.where("_more <> 0").select("_hash"), work_dir)
    if differing.count() <= MOST_HASHES_SENT:
        differing = F.broadcast(differing)
    copies = sides.join(differing, "_hash", "left_semi").groupBy(*names).agg(F.sum("_b").alias("copies_before"), F.sum("_a").alias("copies_after"))
    return copies.where("copies_before <> copies_after")


class VersionedMonths:
    """The versions of a month-partitioned table below ``root``, numbered from 1 on."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema

    def latest(self) -> int:
        """The number of the newest version, 0 if there is none."""
        versions = unless_missing(lambda: self.spark.read.schema(f"{_MONTHS}, version int").parquet(f"{self.root}/versions"), None)
        return (versions.agg(F.max("version")).first()[0] or 0) if versions else 0

    def _months(self, version: int) -> list[T.Row]:
        return self.spark.read.schema(_MONTHS).parquet(f"{self.root}/versions/version={version}").collect()

    def read(self, version: int | None = None) -> DataFrame:
        """The rows of a version, by default the newest; without any version, no rows."""
        version = self.latest() if version is None else version
        folders = defaultdict(list)
        for row in self._months(version) if version else ():
            if row.month is not None:
                folders[row.run].append(row.month)
        parts = [self._published(run, months) for run, months in sorted(folders.items())]
        return reduce(DataFrame.unionAll, parts) if parts else self.spark.createDataFrame([], self.schema)

    def _published(self, run: str, months: list[int] | None = None) -> DataFrame:
        return read_months(self.spark, f"{self.root}/data/{run}", self.schema, months).select(*self.schema.fieldNames())

    def changes(self, version: int) -> DataFrame:
        """What a version changed: the table's columns, ``copies_before`` and ``copies_after``.  The first one has no log."""
        schema = T.StructType([*self.schema.fields, T.StructField("copies_before", T.LongType()), T.StructField("copies_after", T.LongType())])
        return self.spark.read.schema(schema).parquet(f"{self.root}/log/{self._months(version)[0].log}")

    def publish(self, rows: DataFrame) -> int:
        """Make ``rows`` the newest version and return its number.

        Rows are compared with the version before by all columns, where null equals null and NaN equals NaN.  Months
        without a change stay as the versions before have them.  If nothing changed, there is a new version all the
        same, with an empty change log.

        All rows are written once, by the tasks that made them: bringing each month together first would move every
        row again.  A month thus has up to one file for each of those tasks."""
        before, run, names = self.latest(), uuid.uuid4().hex, self.schema.fieldNames()
        write_months(rows.select(*names), f"{self.root}/data/{run}", None, False)
        new = self._published(run)
        if before:
            log = materialize(row_changes(self.read(before), new, f"{self.root}/differing/{run}"), f"{self.root}/log/{run}")
        else:
            none = F.lit(0).cast("long")
            log = materialize(self.read(0).withColumns({"copies_before": none, "copies_after": none}), f"{self.root}/log/{run}")
        changed = [r.month for r in (log if before else new).select("month").distinct().collect()]
        kept = [(r.month, r.run, run) for r in (self._months(before) if before else ()) if r.month is not None and r.month not in changed]
        months = [*kept, *((m, run, run) for m in sorted(changed))] or [(None, None, run)]
        version = self.spark.createDataFrame(months, _MONTHS).coalesce(1)
        version.write.mode("error").parquet(f"{self.root}/versions/version={before + 1}")
        return before + 1
