"""Session settings for running the jobs on a large cluster.

The jobs never set these themselves; a caller applies them once per session, sized by the
amount of input a run reads.  Scan splits and shuffle partitions have one size, which grows with the
square root of the input: the blocks of a shuffle are then never too many or too small to move.
Adaptive execution coalesces small partitions and splits skewed ones, and streams keep their state
in RocksDB so join and dedup state can exceed executor memory.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

KIB, MIB = 1024, 1024 * 1024
#: Least mean size of a shuffle block, the part of a map task's output that one reduce task reads.
LEAST_BLOCK_BYTES = 10 * KIB


def partition_bytes_for(input_bytes: int, least: int = 256 * MIB) -> int:
    """Bytes in a scan split and in a shuffle partition."""
    return max(least, math.isqrt(input_bytes * LEAST_BLOCK_BYTES))


def shuffle_partitions_for(input_bytes: int, minimum: int = 200) -> int:
    return max(minimum, math.ceil(input_bytes / partition_bytes_for(input_bytes)))


def cluster_settings(input_bytes: int) -> dict[str, str]:
    """Settings for a run that reads ``input_bytes``, counted over the columns it needs."""
    size = str(partition_bytes_for(input_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * MIB),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.files.maxPartitionBytes": size,
        "spark.sql.shuffle.partitions": str(shuffle_partitions_for(input_bytes)),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def apply_cluster_settings(spark: SparkSession, input_bytes: int) -> None:
    for key, value in cluster_settings(input_bytes).items():
        spark.conf.set(key, value)
