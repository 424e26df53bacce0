"""Starting streams, committing their output exactly once and reading the results back.

Append-only results go to a Parquet file sink, whose commit log makes each micro-batch visible
exactly once.  Running aggregates are emitted in update mode: each micro-batch's changed rows
are written to a folder of their own with overwrite, so replaying a batch after a failure
replaces its own output; the current state of a key is its row from the latest batch.  After some
batches a new changelog begins with the state so far, so that readers never go through all batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from faregrid.feeds import FEEDS
from faregrid.sources.workspace import unless_missing


def stream_table(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the files of a stored table (new files are picked up as they land)."""
    if schema is None:
        spec = FEEDS.get(name)
        schema = spec.table_schema if spec is not None else spark.read.parquet(f"{tables_dir}/{name}.parquet").schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A one-character class makes the path a glob that matches the table's file or folder exactly.
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}.parque[t]")


def stream_folder(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def finish(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(f"stream {query.name} failed: {query.exception()}")
    return query


def append_to_parquet(df: DataFrame, path: str, checkpoint: str, partition_by: Sequence[str] = (),
                      available_now: bool = True, wait: bool = True) -> StreamingQuery:
    """Append the stream's rows to a Parquet table; with ``available_now`` process what has
    arrived and stop."""
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return finish(writer.start(path), wait and available_now)


def updates_to_changelog(agg: DataFrame, path: str, checkpoint: str, keys: Sequence[str], available_now: bool = True,
                         wait: bool = True, batches_per_log: int = 100) -> StreamingQuery:
    """Emit a running aggregate's changed rows per micro-batch into a changelog below ``path``.

    Each log holds up to ``batches_per_log`` batches and, before them, the state that the log before left.
    Older logs stay for readers that have begun on them, and may be deleted."""
    schema = agg.schema

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark, log = batch.sparkSession, batch_id // batches_per_log
        newest = _newest_log(spark, path)
        if newest is not None and newest < log:
            _state_of_log(spark, path, newest, schema, keys).write.mode("overwrite").parquet(f"{path}/changes-{log}/batch_id={batch_id - 1}")
        batch.write.mode("overwrite").parquet(f"{path}/changes-{log}/batch_id={batch_id}")
        if newest != log:
            # Two places in turn: while one is written, the other names a complete log.
            spark.range(log, log + 1).toDF("log").write.mode("overwrite").parquet(f"{path}/newest/place={log % 2}")

    writer = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return finish(writer.start(), wait and available_now)


def latest_state(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """Current value of every key: its row from the latest micro-batch that changed it."""
    newest = _newest_log(spark, path)
    # Without a log, no micro-batch has changed anything yet.
    return spark.createDataFrame([], schema) if newest is None else _state_of_log(spark, path, newest, schema, keys)


def _newest_log(spark: SparkSession, path: str) -> int | None:
    logs = spark.read.schema("log long").option("ignoreMissingFiles", True)
    return unless_missing(lambda: logs.parquet(f"{path}/newest").agg(F.max("log")).first()[0], None)


def _state_of_log(spark: SparkSession, path: str, log: int, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType(), True)])
    changes = spark.read.schema(full).parquet(f"{path}/changes-{log}")
    values = [c for c in schema.fieldNames() if c not in keys]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *(F.col(f"_v.{c}").alias(c) for c in values))
