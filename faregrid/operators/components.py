"""Connected components of an edge table, in a number of rounds that grows with the logarithm
of the longest chain.

Every edge is kept as (node, parent) with ``parent < node``.  One round is a large-star step
(each node hands its larger neighbours to its smallest neighbour) and a small-star step (each
node hands its smaller neighbours to the smallest of them).  The rounds end when every component
is a star around its smallest node.  The minima and the edges of each step are written below the
shared checkpoint folder: lineage stays short, a lost executor costs one step, and the joins read
plain tables, so adaptive execution can split a hub that holds a large share of all edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregrid.sources.workspace import materialize, new_run_dir


def _fingerprint(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count(F.lit(1)).alias("n"), F.expr("bit_xor(xxhash64(node, parent))").alias("x")).first()
    return row.n, row.x or 0


def connected_components(edges: DataFrame, left: str, right: str, work_dir: str | None = None) -> DataFrame:
    """One row (node, component) for every node that is not the smallest of its component.

    ``left`` and ``right`` name two columns of one orderable type.  Nulls, self links and repeated
    links are ignored; an edge-free table gives no rows.  A node missing from the result is its
    own component's smallest node."""
    spark = edges.sparkSession
    work = work_dir or new_run_dir(spark, "components")
    a, b = F.col(left), F.col(right)
    start = edges.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("parent")).distinct()
    current = materialize(start, f"{work}/edges-0")
    seen, step = _fingerprint(current), 0
    while seen[0]:
        step += 1
        smallest = _smallest_parent(current, f"{work}/large-minima-{step}")
        large = materialize(
            current.join(smallest, F.col("parent") == F.col("_of"), "left")
            .select("node", F.coalesce("_smallest", "parent").alias("parent")),
            f"{work}/large-{step}",
        )
        smallest = _smallest_parent(large, f"{work}/small-minima-{step}")
        handed = large.join(smallest, F.col("node") == F.col("_of")).select(
            F.explode(F.array(F.struct(F.col("node"), F.col("_smallest").alias("parent")),
                              F.struct(F.col("parent").alias("node"), F.col("_smallest").alias("parent")))).alias("e")
        )
        current = materialize(handed.select("e.*").where("node != parent").distinct(), f"{work}/edges-{step}")
        before, seen = seen, _fingerprint(current)
        if seen == before:
            break
    return current.select("node", F.col("parent").alias("component"))


def _smallest_parent(edges: DataFrame, path: str) -> DataFrame:
    return materialize(edges.groupBy(F.col("node").alias("_of")).agg(F.min("parent").alias("_smallest")), path)
