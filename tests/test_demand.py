"""Utilisation, demand changes and flow ranks against plain versions and their laws."""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from faregrid.operators import demand, quality, shifts
from faregrid.operators.reports import in_service_area
from faregrid.queries import demand as queries
from faregrid.queries import graphs
from tests.oracle import diff, duck_connection


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_utilisation_matches_sql(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    problem = diff(queries.hourly_utilisation(spark, tables), duck_connection(tables), queries.HOURLY_UTILISATION_SQL)
    assert problem is None, problem


def test_utilisation_adds_up_to_shifts(spark, sf001):
    hours = queries.hourly_utilisation(spark, sf001)
    length = (F.col("shift_end") - F.col("shift_start")).cast("interval second").cast("decimal(18,0)")
    on_duty = graphs.shifts_of_drivers(spark, sf001).agg(F.sum(length)).first()[0]
    assert hours.agg(F.sum("duty_secs")).first()[0] == on_duty and hours.where("busy_secs > duty_secs").count() == 0
    trips = quality.clean_trips(spark.read.parquet(f"{sf001}/trip_data.parquet"))
    again = shifts.fleet_utilisation(trips.unionAll(trips))
    assert {tuple(r) for r in again.collect()} == {tuple(r) for r in hours.collect()}


def plain_changes(trips):
    """The best of all splits of a short calendar; ``trips`` has a count for each day."""
    size = len(trips)
    stretch = lambda a, b: sum(trips[a:b]) * math.log((b - a) / sum(trips[a:b])) if sum(trips[a:b]) else 0.0
    splits = [c for n in range(size) for c in combinations(range(1, size), n)]
    cost = lambda c: sum(stretch(a, b) for a, b in zip((0, *c), (*c, size))) + 2 * math.log(size) * len(c)
    least = min(map(cost, splits))
    return list(min((c for c in splits if cost(c) <= least + 1e-9), key=lambda c: (len(c), c)))


@pytest.mark.parametrize("seed", range(40))
def test_changes_are_the_cheapest_split(seed):
    rng = random.Random(seed)
    trips = [rng.choice((0, 0, 1, 2)) * rng.choice((1, 20)) if rng.random() < 0.5 else 30 * (day > 4) for day in range(rng.randint(1, 11))]
    if not any(trips):
        trips[-1] = 1
    days = np.flatnonzero(trips)
    assert demand.level_changes(days, np.array(trips)[days], len(trips)) == plain_changes(trips)


def test_changes_of_stored_demand(spark, sf001, odd_dir):
    trips = quality.clean_trips(spark.read.parquet(f"{sf001}/trip_data.parquet"))
    at = lambda day: F.lit("2013-01-01").cast("timestamp_ntz") + F.make_dt_interval(days=day)
    # Made-up trips in a cell of their own: ten a day, from 10 July on thirty.
    planted = spark.range(400).select(F.explode(F.sequence(F.lit(1), F.when(F.col("id") < 190, 10).otherwise(30))), at(F.pmod("id", F.lit(365)).cast("int")).alias("pickup_datetime"))
    planted = planted.where("pickup_datetime < '2014-01-01'").crossJoin(F.broadcast(trips.limit(1).drop("pickup_datetime"))).withColumns(
        {"pickup_longitude": F.lit("-74.295").cast("decimal(9,6)"), "pickup_latitude": F.lit("40.405").cast("decimal(9,6)")})
    found = demand.demand_change_points(trips.unionByName(planted.select(trips.columns))).where("cell_lon = -7430 and cell_lat = 4040").collect()
    assert dt.date(2013, 7, 10) in {r.change_date for r in found}
    assert demand.demand_change_points(trips.limit(0)).count() == 0
    assert queries.changes_of_demand(spark, odd_dir).where("daily_before = daily_after").count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_flow_ranks_solve_the_equations(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    rows = queries.areas_by_flow(spark, tables).collect()
    trips = spark.read.parquet(f"{tables}/trip_data.parquet").where(quality.all_present([c for c in quality.TRIP.required]))
    trips = trips.where(in_service_area() & in_service_area("dropoff_longitude", "dropoff_latitude"))
    cell = lambda lon, lat: (math.floor(lon * 100), math.floor(lat * 100))
    cells = {(r.cell_lon, r.cell_lat): k for k, r in enumerate(rows)}
    flow = np.zeros((len(rows), len(rows)))
    for t in trips.select("pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude").collect():
        flow[cells[cell(t[2], t[3])], cells[cell(t[0], t[1])]] += 1
    assert [(r.trips_out, r.trips_in) for r in rows] == [(int(flow[:, k].sum()), int(flow[k].sum())) for k in range(len(rows))]
    out = flow.sum(axis=0)
    steps = np.where(out > 0, demand.FOLLOW * flow / np.maximum(out, 1) + (1 - demand.FOLLOW) / len(rows), 1 / len(rows))
    rank = np.array([r.flow_rank for r in rows])
    assert abs(rank.sum() - 1) < 1e-12 and np.abs(steps @ rank - rank).max() < 1e-12


def test_flow_ranks_do_not_change_with_repeats(spark, sf0001):
    trips = spark.read.parquet(f"{sf0001}/trip_data.parquet").where(quality.all_present(quality.TRIP.required))
    once, twice = ({(r.cell_lon, r.cell_lat): r.flow_rank for r in demand.zone_flow_rank(t).collect()} for t in (trips, trips.unionAll(trips)))
    assert once.keys() == twice.keys() and max(abs(once[c] - twice[c]) for c in once) < 1e-12
    assert demand.zone_flow_rank(trips.limit(0)).count() == 0
