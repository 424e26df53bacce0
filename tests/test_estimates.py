"""Approximate and sampled queries checked against exact brute-force answers."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from faregrid.queries import merging, profiles, staging


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_heavy_hitters_bounds(spark, tables):
    trips = spark.read.parquet(f"{tables}/trip_data.parquet").select("month", "medallion").collect()
    per_month = Counter(r.month for r in trips if r.medallion is not None)
    per_key = Counter((r.month, r.medallion) for r in trips if r.medallion is not None)
    got = {(r.month, r.medallion): r.est_rows for r in profiles.heavy_hitter_vehicles(spark, tables).collect()}
    for (m, k), n in per_key.items():
        share = n / per_month[m]
        if share >= 0.025:
            assert (m, k) in got
        if share < 0.015:
            assert (m, k) not in got
    for key, est in got.items():
        assert abs(est - per_key[key]) <= 0.005 * per_month[key[0]]


def test_distinct_estimates_within_five_percent(spark, tables):
    clean = staging.complete_trips(spark, tables).collect()
    for r in profiles.distinct_vehicles_drivers(spark, tables).collect():
        rows = [c for c in clean if c.month == r.month]
        assert r.row_count == len(rows)
        for col, est in (("medallion", r.vehicles), ("hack_license", r.drivers)):
            exact = len({getattr(c, col) for c in rows})
            assert abs(est - exact) <= max(1, 0.05 * exact)


def test_quantiles_within_rank_error(spark, tables):
    merged = merging.merged_trips(spark, tables).select("pickup_time", "fare_amount").collect()
    groups: dict[str, list[float]] = {}
    for r in merged:
        if not math.isnan(r.fare_amount):
            groups.setdefault(r.pickup_time, []).append(r.fare_amount)
    for r in profiles.slot_fare_quantiles(spark, tables).collect():
        vals = sorted(groups[r.pickup_time])
        assert r.n == len(vals)
        for q, est in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * len(vals))
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(vals) + 1e-9


def test_sample_is_reproducible_sub_multiset_of_expected_size(spark, tables):
    clean = staging.complete_trips(spark, tables)
    a = profiles.sampled_clean_trips(spark, tables, seed=11)
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    b = profiles.sampled_clean_trips(spark, tables, seed=11)
    b = spark.createDataFrame(b.collect(), b.schema)
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.exceptAll(clean).count() == 0
    sizes = Counter(r.month for r in a.select("month").collect())
    for r in clean.groupBy("month").count().collect():
        n = r["count"]
        assert abs(sizes.get(r.month, 0) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
