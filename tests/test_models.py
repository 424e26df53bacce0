"""Laws of the model-backed queries: finite predictions that beat a constant baseline, a useful
classifier, nearest-centre zone assignment, anomaly scores that rank a planted outlier first and
a forecast that covers the week after the data."""

from __future__ import annotations

import datetime as dt
import math
import statistics

import pytest
from pyspark.sql import functions as F

from faregrid.models import learn, scores
from faregrid.operators import quality
from faregrid.operators.reports import in_service_area
from faregrid.queries import learning, merging, staging


def test_fare_regression_beats_training_median(spark, sf001):
    merged = merging.merged_trips(spark, sf001).where(~F.isnan("trip_distance") & ~F.isnan("fare_amount"))
    train = [r.fare_amount for r in merged.where(F.col("month") <= 10).select("fare_amount").collect()]
    median = statistics.median(train)
    out = learning.fare_predictions(spark, sf001).collect()
    assert out and len(out) == merged.where(F.col("month") >= 11).count()
    assert all(math.isfinite(r.predicted_fare) for r in out)
    mae = sum(abs(r.fare_amount - r.predicted_fare) for r in out) / len(out)
    assert mae < sum(abs(r.fare_amount - median) for r in out) / len(out)


def test_duration_model_beats_training_median(spark, sf001):
    out = learning.duration_predictions(spark, sf001).collect()
    clean = staging.complete_trips(spark, sf001).where(~F.isnan("trip_distance") & (F.col("trip_time_in_secs") > 0))
    median = statistics.median(r.trip_time_in_secs for r in clean.where(F.col("month") <= 10).collect())
    assert out and all(math.isfinite(r.predicted_secs) and r.predicted_secs >= 0 for r in out)
    mae = sum(abs(r.trip_time_in_secs - r.predicted_secs) for r in out) / len(out)
    assert mae < sum(abs(r.trip_time_in_secs - median) for r in out) / len(out)


def auc(pairs):
    pos = [p for p, y in pairs if y]
    neg = [p for p, y in pairs if not y]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_tip_classifier_auc(spark, sf001):
    out = learning.tip_probabilities(spark, sf001).collect()
    assert out and all(0.0 <= r.tip_prob <= 1.0 for r in out)
    tipped = sum(r.label for r in out)
    spread = math.sqrt((len(out) + 1) / (12 * tipped * (len(out) - tipped)))
    assert auc([(r.tip_prob, r.label) for r in out]) >= 0.5 - 4 * spread


def test_tip_classifier_learns_a_planted_rule(spark, sf001):
    fares = spark.read.parquet(f"{sf001}/trip_fare.parquet")
    out = learn.tip_classifier(fares.withColumn("tip_amount", (F.col("fare_amount") > 10).cast("float"))).collect()
    assert auc([(r.tip_prob, r.label) for r in out]) >= 0.9


def test_zones_assign_nearest_centre(spark, sf001):
    trips = quality.clean_trips(spark.read.parquet(f"{sf001}/trip_data.parquet"))
    zones, assigned = learn.pickup_zones(trips, in_service_area(), k=5)
    centres = {r.zone: (r.center_longitude, r.center_latitude) for r in zones.collect()}
    rows = assigned.collect()
    assert sum(r.trips for r in zones.collect()) == len(rows) == trips.where(in_service_area()).count()
    for r in rows:
        best = min(centres.values(), key=lambda c: (c[0] - r.lon) ** 2 + (c[1] - r.lat) ** 2)
        d_best = (best[0] - r.lon) ** 2 + (best[1] - r.lat) ** 2
        c = centres[r.zone]
        assert (c[0] - r.lon) ** 2 + (c[1] - r.lat) ** 2 == pytest.approx(d_best, abs=1e-12)


def test_planted_fare_anomaly_scores_highest(spark):
    t0 = dt.datetime(2013, 1, 1, 9, 0)
    # Made-up merged trips: forty similar one-mile rides, one of them charged a hundredfold.
    rows = [("M%d" % i, "H", "CMT", t0 + dt.timedelta(minutes=i), 600, 1.0, "09:00", 7.0 + (i % 3) * 0.5, 1)
            for i in range(40)]
    rows.append(("OUT", "H", "CMT", t0, 600, 1.0, "09:00", 700.0, 1))
    df = spark.createDataFrame(rows, "medallion string, hack_license string, vendor_id string, "
                               "pickup_datetime timestamp_ntz, trip_time_in_secs int, trip_distance float, "
                               "pickup_time string, fare_amount float, month int")
    top = scores.fare_anomaly_scores(df).orderBy(F.desc("anomaly_score")).first()
    assert top.medallion == "OUT"


def test_planted_fare_without_peers_scores_high(spark, sf001, scratch):
    merged = merging.merged_trips(spark, sf001)
    # Made-up: a fare of 3,000 dollars for a trip that no other one is like.
    planted = merged.limit(1).withColumns({"medallion": F.lit("OUT"), "trip_distance": F.lit(61.3).cast("float"),
                                           "trip_time_in_secs": F.lit(40_000), "fare_amount": F.lit(3000).cast("float")})
    scored = scores.fare_anomaly_scores(merged.unionByName(planted), f"{scratch}/work")
    assert scored.count() == merged.where(~F.isnan("fare_amount")).count() + 1
    assert scored.agg(F.min("peers")).first()[0] >= scores.LEAST_PEERS
    assert "OUT" in {r.medallion for r in scored.orderBy(F.desc("anomaly_score")).limit(5).collect()}


def test_models_run_after_a_job_that_writes_months(spark, sf0001):
    """Writing months leaves an observer in the session, which no task can take along."""
    assert merging.monthly_job(spark, sf0001).count()
    for query in (learning.tip_probabilities, learning.pickup_zone_centres, learning.fare_predictions):
        assert query(spark, sf0001).collect()


def test_forecast_covers_the_next_week(spark, sf001):
    out = learning.demand_forecast(spark, sf001).collect()
    last = staging.complete_trips(spark, sf001).agg(F.max(F.col("pickup_datetime").cast("date"))).first()[0]
    assert {r.forecast_date for r in out} == {last + dt.timedelta(days=i) for i in range(1, 8)}
    assert all(r.predicted_trips >= 0 for r in out)


def test_wrong_dates_do_not_move_the_forecast(spark):
    rows = [(dt.datetime(2013, 5, d, 9), "09:00") for d in range(1, 15) for _ in range(200)]
    rows += [(dt.datetime(2093, 5, 1, 9), "09:00"), (dt.datetime(1970, 1, 1), "00:00")]
    out = scores.slot_demand_forecast(spark.createDataFrame(rows, "pickup_datetime timestamp_ntz, pickup_time string")).collect()
    assert {(r.forecast_date, r.pickup_time): r.predicted_trips for r in out if r.predicted_trips} == {(dt.date(2013, 5, d), "09:00"): 200 for d in range(15, 22)}
    assert len(out) == 7 * 96


def test_forecast_beats_a_flat_forecast_on_a_held_out_week(spark, data_dir):
    tables = f"{data_dir}/sf0.1"
    clean = staging.complete_trips(spark, tables)
    last = clean.agg(F.max(F.col("pickup_datetime").cast("date"))).first()[0]
    cut = last - dt.timedelta(days=7)
    train = clean.where(F.col("pickup_datetime").cast("date") <= F.lit(cut))
    held = clean.where(F.col("pickup_datetime").cast("date") > F.lit(cut))
    predicted = {(r.forecast_date, r.pickup_time): r.predicted_trips for r in scores.slot_demand_forecast(train).collect()}
    actual = {}
    for r in held.groupBy(F.col("pickup_datetime").cast("date").alias("d"), "pickup_time").count().collect():
        actual[(r.d, r.pickup_time)] = r["count"]
    days = {cut + dt.timedelta(days=i) for i in range(1, 8)}
    assert {k[0] for k in predicted} == days
    slots = {k[1] for k in predicted}
    flat = sum(actual.values()) / (len(days) * len(slots))
    # The flat forecast is given the held-out mean itself, an advantage the model does not have.
    mae = sum(abs(predicted[k] - actual.get(k, 0)) for k in predicted) / len(predicted)
    mae_flat = sum(abs(flat - actual.get(k, 0)) for k in predicted) / len(predicted)
    assert mae < mae_flat
