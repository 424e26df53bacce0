"""Answers from monthly summaries against exact ones, and the replacement of single months."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from faregrid.operators import month_summaries
from faregrid.queries import merging, recovery


def check(answers, rows):
    """``rows``: (month, medallion, fare) of all merged rows."""
    months = sorted({m for m, _, _ in rows})
    assert sorted((a.first_month, a.last_month) for a in answers) == [(a, b) for a in months for b in months if a <= b]
    for a in answers:
        inside = [r for r in rows if a.first_month <= r[0] <= a.last_month]
        vehicles, fares = len({m for _, m, _ in inside}), sorted(f for _, _, f in inside if not math.isnan(f))
        assert a.merged_rows == len(inside) and abs(a.vehicles - vehicles) <= max(1, 0.05 * vehicles)
        for q, value in ((0.5, a.fare_p50), (0.9, a.fare_p90)):
            if not fares:
                assert value is None
                continue
            ranks = [i for i, f in enumerate(fares, 1) if f == value]
            assert ranks and min(abs(r - math.ceil(q * len(fares))) for r in ranks) <= 0.01 * len(fares) + 1


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_ranges_on_stored_tables(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    check(recovery.month_range_answers(spark, tables).collect(), [tuple(r) for r in merging.merged_trips(spark, tables).select("month", "medallion", "fare_amount").collect()])


def test_a_month_run_again_replaces_only_its_summary(spark, sf001, scratch):
    merged = merging.merged_trips(spark, sf001)
    month_summaries.store_summaries(merged, f"{scratch}/s")
    again = merged.where("month = 5").limit(10).withColumn("fare_amount", F.lit(float("nan")).cast("float"))
    month_summaries.store_summaries(again, f"{scratch}/s", [5, 6])
    left = merged.where("month not in (5, 6)").select("month", "medallion", "fare_amount").unionAll(again.select("month", "medallion", "fare_amount"))
    check(month_summaries.month_ranges(spark, f"{scratch}/s").collect(), [tuple(r) for r in left.collect()])


def test_summaries_do_not_grow_with_trips(spark, sf001, scratch):
    merged = merging.merged_trips(spark, sf001).where("month = 1")
    many = spark.range(3_000_000).select(F.lit(1).alias("month"), F.col("id").cast("string").alias("medallion"), F.rand(1).cast("float").alias("fare_amount"))
    for rows in (merged.select("month", "medallion", "fare_amount"), many):
        size = month_summaries.summarize_months(rows).select(F.octet_length("vehicles") + F.octet_length("fares")).first()[0]
        assert size < 60_000
