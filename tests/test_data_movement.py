"""Steps that see every trip move it to another task once, and give the same rows for keys with very many trips."""

from __future__ import annotations

import pytest

from faregrid.models import learn
from faregrid.operators import prefix
from faregrid.operators.overlaps import overlapping_trips
from faregrid.operators.shifts import driver_shifts
from faregrid.queries import staging


def shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


@pytest.mark.parametrize("find", [overlapping_trips, driver_shifts])
def test_trips_move_once_unless_a_key_is_large(spark, sf0001, monkeypatch, find):
    trips = staging.complete_trips(spark, sf0001)
    found = find(trips)
    assert shuffles(found) == 1
    monkeypatch.setattr(prefix, "MOST_ROWS_OF_KEY", 3)  # some keys are now large, and others not
    spread = find(trips)
    assert shuffles(spread) > 1
    assert found.count() > 0 and found.exceptAll(spread).count() == 0 and spread.exceptAll(found).count() == 0


def test_training_rows_are_spread_by_number(spark, monkeypatch):
    """A table that is read by one task is still trained on by many."""
    seen = []
    monkeypatch.setattr(learn, "ROWS_PER_TASK", 10)
    monkeypatch.setattr(learn.Pipeline, "fit", lambda self, rows: seen.append(rows.rdd.getNumPartitions()) or learn.VectorAssembler(inputCols=["x"], outputCol="_features"))
    rows = spark.range(1000).selectExpr("double(id) x", "double(id) y").coalesce(1)
    learn._gbt_regression(rows, rows, ["x"], "y", "z")
    assert seen == [100]
