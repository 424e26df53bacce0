"""Properties of cleaning, auditing and merging on generated feeds with few distinct keys, so
repeats, nulls, NaN and cross-month keys are common.  All values are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from faregrid.feeds import FARE, TRIP
from faregrid.operators.quality import audit_counts, clean_fares, clean_trips, null_audit
from faregrid.plans.monthly import merge_feeds

T0 = dt.datetime(2013, 3, 10, 1, 50)



def maybe(strategy):
    return st.one_of(st.none(), strategy)


key_text = st.sampled_from(["A", "B", "a", "A ", ""])
times = st.integers(0, 4).map(lambda i: T0 + dt.timedelta(minutes=13 * i))
floats = st.sampled_from([0.0, 1.5, -2.0, float("nan")])

trip_row = st.tuples(
    maybe(key_text), maybe(st.sampled_from(["h1", "h2"])), maybe(st.sampled_from(["CMT", "VTS"])),
    maybe(st.integers(1, 5)), maybe(st.sampled_from(["Y", "N"])), maybe(times), maybe(times),
    maybe(st.integers(0, 6)), maybe(st.integers(-5, 4000)), maybe(floats),
    maybe(st.sampled_from([Decimal("-73.980000"), Decimal("0.000000")])),
    maybe(st.sampled_from([Decimal("40.750000"), Decimal("0.000000")])),
    st.none(), st.none(), st.integers(1, 3),
)
fare_row = st.tuples(
    maybe(key_text), maybe(st.sampled_from(["h1", "h2"])), maybe(st.sampled_from(["CMT", "VTS"])), maybe(times),
    maybe(st.sampled_from(["CRD", "csh"])), maybe(floats), maybe(floats), maybe(floats), maybe(floats), maybe(floats),
    maybe(floats), st.integers(1, 3),
)


def frames(spark, trips, fares):
    return (spark.createDataFrame(trips, TRIP.table_schema), spark.createDataFrame(fares, FARE.table_schema))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(trips=st.lists(trip_row, max_size=25), fares=st.lists(fare_row, max_size=25))
def test_clean_merge_and_audit_laws(spark, trips, fares):
    t, f = frames(spark, trips, fares)
    ct, cf = clean_trips(t), clean_fares(f)

    # kept plus flagged rows equal the input, per month
    kept = Counter(r.month for r in ct.collect())
    flagged = Counter(r.month for r in audit_counts(t, TRIP, None).collect() for _ in range(r.rows_removed))
    assert kept + flagged == Counter(r[-1] for r in trips)

    # merged rows equal the sum over keys of trip count times fare count
    def key(r):
        return (r.month, r.medallion, r.hack_license, r.vendor_id, r.pickup_datetime)

    tk, fk = Counter(key(r) for r in ct.collect()), Counter(key(r) for r in cf.collect())
    merged = merge_feeds(t, f)
    assert merged.count() == sum(n * fk.get(k, 0) for k, n in tk.items())

    # a run over all months equals the union of single-month runs
    union = None
    for m in (1, 2, 3):
        part = merge_feeds(t.where(t.month == m), f.where(f.month == m))
        union = part if union is None else union.unionByName(part)
    assert merged.exceptAll(union).count() == 0 and union.exceptAll(merged).count() == 0

    # audit: counts only rows with a medallion; percentage guarded
    for r in null_audit(t, f).collect():
        assert r.rows_removed <= r.total_rows
        assert r.removed_pct == (0.0 if r.rows_removed == 0 else r.rows_removed / r.total_rows * 100.0)
        assert not math.isnan(r.removed_pct)
