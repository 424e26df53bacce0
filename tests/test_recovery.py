"""Recovered pairs, near keys and previous trips against plain versions over all rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from faregrid.queries import recovery as queries
from tests.oracle import diff, duck_connection

TRIP = "medallion string, hack_license string, vendor_id string, pickup_datetime timestamp_ntz, trip_time_in_secs int, pickup_time string, month int"
FARE = "medallion string, hack_license string, vendor_id string, pickup_datetime timestamp_ntz, fare_amount float, tip_amount float, total_amount float, month int"
AT = dt.datetime(2013, 3, 1, 8, 0, 0)


def canonical(text):
    return text.strip().upper()


def differences(trip, fare):
    """How many of pickup, month and key texts differ, or None if the two can't belong together."""
    if any(canonical(a) != canonical(b) for a, b in zip(trip[:3], fare[:3])) or abs(trip[3] - fare[3]) > dt.timedelta(seconds=1):
        return None
    return (trip[3] != fare[3]) + (trip[-1] != fare[-1]) + (trip[:3] != fare[:3])


def check_pairs(trips, fares, pairs):
    """No row twice, and each possible pair left out has a side whose pair is as good or better."""
    of_trip, of_fare = {}, {}
    for trip, fare, d in pairs:
        assert trip in trips and fare in fares and differences(trip, fare) == d
        assert trip not in of_trip and fare not in of_fare
        of_trip[trip] = of_fare[fare] = d
    by_key = defaultdict(list)
    for fare in fares:
        by_key[tuple(map(canonical, fare[:3]))].append(fare)
    for trip in trips:
        for fare in by_key[tuple(map(canonical, trip[:3]))]:
            if (d := differences(trip, fare)) is not None:
                assert min(of_trip.get(trip, 9), of_fare.get(fare, 9)) <= d, (trip, fare)


def split(rows, n_trip):
    return [(tuple(r[:n_trip]), (*r[n_trip : n_trip + 4], *r[n_trip + 4 : -1]), r[-1]) for r in map(tuple, rows)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_one_to_one_on_stored_tables(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    trips, fares = queries._clean(spark, tables)
    no_nan = lambda df: df.replace(float("nan"), -1.0)  # NaN equals nothing in Python
    pairs = queries.pairs_for_totals(spark, tables)
    assert pairs.columns == [*trips.columns, "fare_medallion", "fare_hack_license", "fare_vendor_id", "fare_pickup_datetime",
                             "fare_amount", "tip_amount", "total_amount", "fare_month", "differences"]
    check_pairs({tuple(r) for r in no_nan(trips).collect()}, {tuple(r) for r in no_nan(fares).collect()}, split(no_nan(pairs).collect(), len(trips.columns)))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_previous_trips_match_sql(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    problem = diff(queries.last_trips_before_lone_fares(spark, tables), duck_connection(tables), queries.LAST_TRIPS_BEFORE_LONE_FARES_SQL)
    assert problem is None, problem
