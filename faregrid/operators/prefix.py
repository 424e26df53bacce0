"""Running (prefix) aggregates per key that stay spread out when one key is huge.

A window partitioned by the key alone puts all of a key's rows in one task.  Here each key's
timeline is cut into chunks (for example calendar hours); a per-chunk summary is aggregated
first, the prefix over chunk summaries runs per key (a key has at most one summary per chunk,
so that window is small), and the within-chunk prefix runs per key and chunk.  The two are
combined into the exact running value.

That moves the rows several times, and few keys need it: :func:`split_large_keys` sets those apart, and
plain windows over one shuffle do for the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faregrid.sources.workspace import materialize

#: Rows of one key that a single task may sort.
MOST_ROWS_OF_KEY = 1_000_000

_EARLIER = (Window.unboundedPreceding, -1)
_UP_TO_HERE = (Window.unboundedPreceding, Window.currentRow)


def split_large_keys(rows: DataFrame, key: str, work_dir: str) -> tuple[DataFrame, DataFrame | None]:
    """The rows of ordinary keys, and those of keys with more than ``MOST_ROWS_OF_KEY`` rows, None if there is no such key."""
    large = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > MOST_ROWS_OF_KEY).select(key)
    large = materialize(large, f"{work_dir}/large-keys")
    if large.isEmpty():
        return rows, None
    large = F.broadcast(large)  # a millionth of the rows at most
    return rows.join(large, key, "left_anti"), rows.join(large, key, "left_semi")


def chunked_running(
    df: DataFrame,
    keys: Sequence[str],
    chunk: str,
    order: str,
    value: str,
    out: str,
    how: str = "max",
    inclusive: bool = False,
) -> DataFrame:
    """Add ``out``: the ``how`` ('max' or 'sum') of ``value`` over the key's earlier rows by
    ``order`` (and the row itself when ``inclusive``).  ``order`` must be unique per key, and
    ``chunk`` must not decrease as ``order`` grows.  Null when there is no earlier row ('max')."""
    agg = {"max": F.max, "sum": F.sum}[how]
    summaries = df.groupBy(*keys, chunk).agg(agg(value).alias("_chunk_value"))
    carry = summaries.select(
        *keys, chunk,
        agg("_chunk_value").over(Window.partitionBy(*keys).orderBy(chunk).rowsBetween(*_EARLIER)).alias("_carry"),
    )
    frame = _UP_TO_HERE if inclusive else _EARLIER
    local = agg(value).over(Window.partitionBy(*keys, chunk).orderBy(order).rowsBetween(*frame))
    joined = df.join(carry, [*keys, chunk], "inner").withColumn("_local", local)
    if how == "max":
        combined: Column = F.greatest("_carry", "_local")
    else:
        combined = F.coalesce(F.col("_carry"), F.lit(0)) + F.coalesce(F.col("_local"), F.lit(0))
    return joined.withColumn(out, combined).drop("_carry", "_local")
