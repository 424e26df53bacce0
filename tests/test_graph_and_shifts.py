"""Components and shifts against brute-force versions, on built rows and on the stored tables."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from faregrid.operators.graph import vehicle_driver_components
from faregrid.operators.shifts import driver_shifts
from faregrid.queries import graphs, staging


def union_find_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for v, d in edges:
        a, b = find(("medallion", v)), find(("hack_license", d))
        if a != b:
            parent[a] = b
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    out = {}
    for nodes in members.values():
        name = min(n[1] for n in nodes if n[0] == "medallion")
        for n in nodes:
            out[n] = (name, len(nodes))
    return out


def test_components_match_union_find_on_a_chain(spark):
    # A long chain v0-d0-v1-d1-... plus a separate pair; vehicle ids sort against chain order.
    edges = [(f"v{9 - i}", f"d{i}") for i in range(10)] + [(f"v{9 - i - 1}", f"d{i}") for i in range(9)]
    edges += [("z1", "dz"), ("z1", "dz")]
    df = spark.createDataFrame(edges, "medallion string, hack_license string")
    got = {(r.node_type, r.node_id): (r.component, r.component_size) for r in vehicle_driver_components(df).collect()}
    assert got == union_find_components(edges)


def test_chain_of_a_thousand_vehicles_settles_in_few_rounds(spark, monkeypatch):
    from faregrid.operators import components

    rounds, real = [], components._fingerprint
    monkeypatch.setattr(components, "_fingerprint", lambda edges: rounds.append(1) or real(edges))
    edges = [(f"v{i * 7919 % 1000:03}", f"d{i}") for i in range(1000)] + [(f"v{(i + 1) * 7919 % 1000:03}", f"d{i}") for i in range(999)]
    out = vehicle_driver_components(spark.createDataFrame(edges, "medallion string, hack_license string"))
    assert {(r.component, r.component_size) for r in out.collect()} == {("v000", 2000)} and len(rounds) < 25


def test_components_on_stored_trips(spark, sf001):
    edges = [(r.medallion, r.hack_license) for r in staging.complete_trips(spark, sf001).collect()]
    got = {(r.node_type, r.node_id): (r.component, r.component_size)
           for r in graphs.shared_trip_components(spark, sf001).collect()}
    assert got == union_find_components(edges)


def brute_shifts(rows, gap=dt.timedelta(hours=6)):
    by_driver = defaultdict(list)
    for d, t, secs in rows:
        by_driver[d].append((t, t + dt.timedelta(seconds=max(secs, 0)), max(secs, 0)))
    out = {}
    for d, trips in by_driver.items():
        trips.sort()
        shift, latest_end, seen = 0, None, []
        for t in sorted({x[0] for x in trips}):
            earlier = [e for (p, e, _) in trips if p < t]
            prev = max(earlier) if earlier else None
            if prev is None or t > prev + gap:
                shift += 1
            group = [x for x in trips if x[0] == t]
            cur = out.setdefault((d, shift), [t, None, 0, 0])
            for _, e, s in group:
                cur[1] = e if cur[1] is None or e > cur[1] else cur[1]
                cur[2] += 1
                cur[3] += s
            seen.append(t)
    return {k: tuple(v) for k, v in out.items()}


def test_shifts_on_built_rows(spark):
    t0 = dt.datetime(2013, 1, 1, 8, 0)
    rows = [
        ("a", t0, 600),
        ("a", t0, -5),                                            # negative duration counts as zero
        ("a", t0 + dt.timedelta(hours=6, minutes=10), 60),        # exactly 6h after the latest end: same shift
        ("a", t0 + dt.timedelta(hours=12, minutes=12), 60),       # more than 6h later: new shift
        ("b", t0 + dt.timedelta(days=40), 100),
        ("c", t0, 30 * 3600),                                     # a day-long trip keeps the next one in shift
        ("c", t0 + dt.timedelta(hours=35), 60),
        ("c", t0 + dt.timedelta(hours=45), 60),                   # new shift
    ]
    df = spark.createDataFrame(rows, "hack_license string, pickup_datetime timestamp_ntz, trip_time_in_secs int")
    got = {(r.hack_license, r.shift_no): (r.shift_start, r.shift_end, r.trips, r.drive_secs) for r in driver_shifts(df).collect()}
    assert got == brute_shifts(rows)


def test_shifts_on_stored_trips(spark, sf001):
    clean = staging.complete_trips(spark, sf001).collect()
    rows = [(r.hack_license, r.pickup_datetime, r.trip_time_in_secs) for r in clean]
    got = {(r.hack_license, r.shift_no): (r.shift_start, r.shift_end, r.trips, r.drive_secs)
           for r in graphs.shifts_of_drivers(spark, sf001).collect()}
    assert got == brute_shifts(rows)


def test_shifts_with_one_driver_holding_most_trips(spark):
    import random

    rng = random.Random(4)
    t0 = dt.datetime(2013, 1, 1)
    rows = []
    # A placeholder driver key with most of the trips, spread over many hours, plus a few others.
    for i in range(3000):
        rows.append(("HOT", t0 + dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 20)), rng.choice([-1, 0, 300, 7200])))
    for d in ("x", "y"):
        for i in range(50):
            rows.append((d, t0 + dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 5)), 600))
    df = spark.createDataFrame(rows, "hack_license string, pickup_datetime timestamp_ntz, trip_time_in_secs int")
    got = {(r.hack_license, r.shift_no): (r.shift_start, r.shift_end, r.trips, r.drive_secs)
           for r in driver_shifts(df).collect()}
    assert got == brute_shifts(rows)


def test_top_k_with_one_dominant_group(spark):
    from faregrid.operators.topk import top_k_with_ties

    rows = [("big", f"id{i}", float(i % 37)) for i in range(5000)] + [("small", "a", 1.0), ("small", "b", 1.0)]
    df = spark.createDataFrame(rows, "g string, id string, v double")
    got = {(r.g, r.id, r.rank) for r in top_k_with_ties(df, ["g"], "id", "v", 3).collect()}
    want = set()
    for g in ("big", "small"):
        vals = [(i, v) for gg, i, v in rows if gg == g]
        for i, v in vals:
            rank = 1 + sum(1 for _, w in vals if w > v)
            if rank <= 3:
                want.add((g, i, rank))
    assert got == want
