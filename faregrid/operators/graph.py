"""Connected groups of vehicles and drivers that share trips.

Vehicles and drivers are the two node types of a bipartite graph; every trip links its vehicle
to its driver.  A component is named by its smallest vehicle id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregrid.operators.components import connected_components
from faregrid.sources.workspace import materialize, new_run_dir


def vehicle_driver_components(
    trips: DataFrame, left: str = "medallion", right: str = "hack_license", work_dir: str | None = None
) -> DataFrame:
    """(node_type, node_id, component, component_size) for every vehicle and driver."""
    work = work_dir or new_run_dir(trips.sparkSession, "vehicle-driver")
    # The mark in front keeps the types apart and puts vehicles before drivers.
    edges = materialize(trips.select(F.concat(F.lit("0"), left).alias("v"), F.concat(F.lit("1"), right).alias("d")).distinct(), f"{work}/edges")
    labels = connected_components(edges, "v", "d", f"{work}/rounds")
    nodes = edges.select(F.explode(F.array("v", "d")).alias("node")).distinct().join(labels, "node", "left")
    nodes = materialize(nodes.select("node", F.coalesce("component", "node").alias("component")), f"{work}/nodes")
    # Written too, so that the join can split a component that holds a large share of all nodes.
    sizes = materialize(nodes.groupBy("component").agg(F.count(F.lit(1)).alias("component_size")), f"{work}/sizes")
    return nodes.join(sizes, "component").select(
        F.when(F.col("node").startswith("0"), left).otherwise(right).alias("node_type"),
        F.substr("node", F.lit(2)).alias("node_id"), F.substr("component", F.lit(2)).alias("component"), "component_size",
    )
