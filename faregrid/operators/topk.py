"""Top-k per group with ties, without sending a whole group to one task.

``rank <= k`` needs every member of a group in one window partition when done directly, which
puts a large group (a month's vehicles at scale) into a single task.  Here the members are
first ranked within the part of them that one task holds; each part keeps its own
``rank <= k`` (ties included), and only those candidates meet in the final per-group window.

This is exact: a member whose group rank is at most ``k`` has at most ``k - 1`` members strictly
above it, so its rank inside its part is at most ``k`` too; and every member strictly above a
kept candidate is itself a candidate, so ranks among candidates equal ranks in the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(
    df: DataFrame,
    group_cols: Sequence[str],
    id_col: str,
    value_col: str,
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows of ``df`` (one per group and id) whose rank by descending ``value_col`` is at most
    ``k``, where rank is 1 plus the number of rows of the group with a strictly greater value."""
    order = F.col(value_col).desc()
    local = (
        df.withColumn("_bucket", F.spark_partition_id())
        .withColumn("_local_rank", F.rank().over(Window.partitionBy(*group_cols, "_bucket").orderBy(order)))
        .where(F.col("_local_rank") <= k)
        .drop("_bucket", "_local_rank")
    )
    ranked = local.withColumn(rank_col, F.rank().over(Window.partitionBy(*group_cols).orderBy(order)))
    return ranked.where(F.col(rank_col) <= k)
