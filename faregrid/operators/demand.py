"""Where and when demand moves: days on which an area's demand changes its level, and where passengers take vehicles.

Both work on cells of 0.01 degrees inside the service area, of which there are a few thousand however many trips there
are.  Trips are counted by Spark first; what follows sees a cell's counts by day, or the counts between cells.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregrid.operators.reports import area_cell, count_rows, in_service_area
from faregrid.sources.workspace import materialize, new_run_dir

#: Chance that a vehicle follows a passenger; otherwise it moves to any cell.
FOLLOW = 0.85


def level_changes(days: np.ndarray, trips: np.ndarray, calendar: int) -> list[int]:
    """The days, numbered from 0, on which a new stretch begins in the cheapest split of a calendar of so many days.

    A stretch of d days with x trips costs x * ln(d / x), and each one after the first 2 * ln(calendar) more.  Of equal
    splits the one with fewest stretches counts, then the one whose first differing change is earlier.  A change
    within days without trips is never cheapest, so only days with trips and those after them are tried."""
    starts = np.unique(np.concatenate([[0, calendar], days, days + 1]))
    before = np.zeros(len(starts))
    before[np.searchsorted(starts, days) + 1] = trips
    before = np.cumsum(before)
    last, extra = len(starts) - 1, 2 * math.log(calendar)
    # The best split of the rest from each start on, found from the end: its cost, its stretches and its first change.
    cost, stretches, change = np.zeros(last + 1), np.zeros(last + 1, int), np.zeros(last + 1, int)
    for at in range(last - 1, -1, -1):
        x, d = before[at + 1 :] - before[at], starts[at + 1 :] - starts[at]
        total = np.where(x > 0, x * np.log(d / np.maximum(x, 1)), 0.0) + cost[at + 1 :] + extra
        total[-1] -= extra
        equal = np.flatnonzero(total <= total.min() + 1e-9 * max(1.0, before[-1]))
        best = equal[stretches[at + 1 :][equal].argmin()]
        cost[at], stretches[at], change[at] = total[best], stretches[at + 1 + best] + 1, at + 1 + best
    found, at = [], change[0]
    while at < last:
        found.append(int(starts[at]))
        at = change[at]
    return found


def demand_change_points(trips: DataFrame) -> DataFrame:
    """(cell_lon, cell_lat, change_date, daily_before, daily_after) for each day on which the trips a day that begin in a
    cell move to another level; the means are those of the whole stretches before and after it."""
    day = F.col("pickup_datetime").cast("date")
    daily = trips.where(in_service_area()).groupBy(*area_cell("pickup"), day.alias("day")).agg(count_rows().alias("trips"))
    daily = materialize(daily, new_run_dir(trips.sparkSession, "daily-demand"))
    span = daily.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
    columns = "cell_lon int, cell_lat int, change_date date, daily_before double, daily_after double"
    if span.first is None:
        return trips.sparkSession.createDataFrame([], columns)
    first, calendar = span.first, (span.last - span.first).days + 1

    def changes(cell: tuple, counts: pd.DataFrame) -> pd.DataFrame:
        counts = counts.sort_values("number")
        days, n = counts["number"].to_numpy(), counts["trips"].to_numpy()
        at = level_changes(days, n, calendar)
        bounds = np.array([0, *at, calendar])
        sums = np.diff(np.append(0, np.cumsum(n))[np.searchsorted(days, bounds)])
        means = sums / np.diff(bounds)
        dates = [first + pd.Timedelta(days=d).to_pytimedelta() for d in at]
        return pd.DataFrame({"cell_lon": cell[0], "cell_lat": cell[1], "change_date": pd.Series(dates, dtype=object), "daily_before": means[:-1], "daily_after": means[1:]})

    numbered = daily.select("cell_lon", "cell_lat", F.date_diff("day", F.lit(first)).alias("number"), "trips")
    return numbered.groupBy("cell_lon", "cell_lat").applyInPandas(changes, columns)


def zone_flow_rank(trips: DataFrame, tolerance: float = 1e-13, most_rounds: int = 300) -> DataFrame:
    """(cell_lon, cell_lat, trips_out, trips_in, flow_rank): where vehicles gather that follow the passengers of their cell.

    Trips with both ends in the service area count.  Each round moves the shares of all vehicles along the counted flows
    and ends when they stay put.  A share per cell goes to the tasks and back, which the area bounds; the flows stay
    where they are."""
    spark, work = trips.sparkSession, new_run_dir(trips.sparkSession, "flows")
    inside = trips.where(in_service_area() & in_service_area("dropoff_longitude", "dropoff_latitude"))
    ends = inside.select(F.struct(*area_cell("pickup")).alias("start"), F.struct(*area_cell("dropoff")).alias("end"))
    flows = materialize(ends.groupBy("start", "end").agg(count_rows().alias("n")), f"{work}/flows")
    end = lambda column, out, in_: flows.select(F.col(column).alias("cell"), out.alias("trips_out"), in_.alias("trips_in"))
    none = F.lit(0).cast("long")
    cells = end("start", F.col("n"), none).unionAll(end("end", none, F.col("n"))).groupBy("cell").agg(F.sum("trips_out").alias("trips_out"), F.sum("trips_in").alias("trips_in"))
    cells = materialize(cells, f"{work}/cells")
    out = {tuple(r.cell): r.trips_out for r in cells.collect()}
    share, schema = dict.fromkeys(out, 1 / max(1, len(out))), "lon int, lat int, per_trip double"
    for _ in range(most_rounds if out else 0):
        leaving = spark.createDataFrame([(*c, share[c] / n) for c, n in out.items() if n], schema)
        same = (F.col("start.cell_lon") == F.col("lon")) & (F.col("start.cell_lat") == F.col("lat"))
        arrived = flows.join(F.broadcast(leaving), same).groupBy("end").agg(F.sum(F.col("n") * F.col("per_trip")).alias("share"))
        moved = {tuple(r.end): FOLLOW * r.share for r in arrived.collect()}
        anywhere = (1 - math.fsum(moved.values())) / len(out)
        new = {c: moved.get(c, 0.0) + anywhere for c in out}
        moved_by, share = math.fsum(abs(new[c] - share[c]) for c in out), new
        if moved_by < tolerance:
            break
    ranks = spark.createDataFrame([(*c, s) for c, s in share.items()], "cell_lon int, cell_lat int, flow_rank double")
    return cells.select("cell.*", "trips_out", "trips_in").join(F.broadcast(ranks), ["cell_lon", "cell_lat"])
