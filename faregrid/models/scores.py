"""Unsupervised scores and a forecast built from grouped statistics.

* Fare anomaly score: a merged trip's fare against the median and spread of fares of trips
  like it (same distance band, duration band and pickup hour, or a wider group if these are few).  The median and the median
  absolute deviation come from ``percentile_approx``, a mergeable sketch, so a crowded group
  is summarised without collecting its rows.
* Demand forecast: clean trips per day and pickup slot for the seven days after the data, as
  the mean daily count of the same weekday and slot over the observed weeks.  Days with hardly any
  trips next to a usual day are taken for wrong dates and do not count as observed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregrid.sources.workspace import materialize

# Band widths for comparing like with like: half a mile and five minutes.
DISTANCE_BAND_MILES = 0.5
DURATION_BAND_SECS = 300
# Scale that makes the median absolute deviation comparable to a standard deviation.
MAD_TO_SIGMA = 1.4826
# Floor of the spread in dollars, so groups of identical fares do not give infinite scores.
MIN_SPREAD = 1.0
# Trips that a fare is compared with at least, itself included.
LEAST_PEERS = 5
# A day with less than this share of a usual day's trips holds wrong dates only.
LEAST_OF_USUAL_DAY = 0.01


def _peer_groups(distance: str, duration: str, hour: str) -> list[Column]:
    """The groups that a trip belongs to, from the closest peers to all trips."""
    group = lambda level, *parts: F.struct(F.lit(level).alias("level"), *(
        (F.col(p) if isinstance(p, str) else p).cast("long").alias(name) for p, name in zip([*parts, *[F.lit(-9)] * 3], "abc")))
    doubled = F.when(F.col(distance) < 0, -1).otherwise(F.floor(F.log2(F.col(distance) + 1.0)))
    return [group(0, distance, duration, hour), group(1, distance, duration), group(2, doubled), group(3)]


def fare_anomaly_scores(merged: DataFrame, work_dir: str | None = None) -> DataFrame:
    """Score every merged trip.

    A trip is compared with those of its distance band, duration band and hour.  If these are fewer than ``LEAST_PEERS``,
    the hour no longer counts, then any duration and up to double the distance will do, and at last all trips.
    ``peers`` counts the trips compared, itself included.

    The banded rows feed several aggregations and joins, so unless ``work_dir`` is None they are written once as Parquet
    below it and read back from there.  So are the figures of each group: a join of plain tables broadcasts a small one
    and splits a crowded group."""
    keep = (lambda df, name: df) if work_dir is None else (lambda df, name: materialize(df, f"{work_dir}/{name}"))
    rows = merged.where(~F.isnan("fare_amount")).select(
        "medallion", "hack_license", "vendor_id", "pickup_datetime", "month", "pickup_time",
        "trip_distance", "trip_time_in_secs", "fare_amount",
        F.when(F.isnan("trip_distance"), F.lit(-1))
        .otherwise(F.floor(F.greatest(F.col("trip_distance"), F.lit(0.0)) / DISTANCE_BAND_MILES)).cast("long").alias("distance_band"),
        F.floor(F.greatest(F.col("trip_time_in_secs"), F.lit(0)) / DURATION_BAND_SECS).cast("long").alias("duration_band"),
        F.substring("pickup_time", 1, 2).cast("int").alias("slot_hour"),
    )
    rows = keep(rows, "banded")
    bands = ["distance_band", "duration_band", "slot_hour"]
    levels = _peer_groups(*bands)
    counts = keep(rows.groupBy(*bands).agg(F.count(F.lit(1)).alias("n")), "counts")
    sizes = counts.select("n", F.explode(F.array(*levels)).alias("group")).groupBy("group").agg(F.sum("n").alias("peers"))
    enough = counts.select(*bands, F.explode(F.array(*levels)).alias("group")).join(sizes, "group").where(
        (F.col("peers") >= LEAST_PEERS) | (F.col("group.level") == len(levels) - 1))
    chosen = keep(enough.groupBy(*bands).agg(F.min(F.struct("group", "peers")).alias("c")).select(*bands, "c.*"), "chosen")
    # Wide groups take all their trips, also those that have closer peers; groups that nobody needs are left out.
    wanted = keep(chosen.select("group").distinct(), "wanted")
    members = rows.select("fare_amount", F.explode(F.array(*levels)).alias("group")).join(wanted, "group")
    med = keep(members.groupBy("group").agg(F.percentile_approx(F.col("fare_amount").cast("double"), 0.5, 1000).alias("expected_fare")), "medians")
    off = F.abs(F.col("fare_amount") - F.col("expected_fare"))
    mad = members.join(med, "group").groupBy("group").agg(F.first("expected_fare").alias("expected_fare"), F.percentile_approx(off, 0.5, 1000).alias("_mad"))
    figures = keep(chosen.join(mad, "group").drop("group"), "spreads")
    spread = F.greatest(F.col("_mad") * MAD_TO_SIGMA, F.lit(MIN_SPREAD))
    return rows.join(figures, bands).select(
        "medallion", "hack_license", "vendor_id", "pickup_datetime", "month", "pickup_time",
        "trip_distance", "trip_time_in_secs", "fare_amount", "expected_fare", "peers", (off / spread).alias("anomaly_score"))


def slot_demand_forecast(trips: DataFrame, horizon_days: int = 7) -> DataFrame:
    """(forecast_date, pickup_time, predicted_trips) for every quarter-hour slot of the days after the data."""
    day = F.col("pickup_datetime").cast("date")
    totals = trips.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("trips"))
    usual = totals.agg(F.percentile_approx("trips", 0.5)).first()[0] or 0
    observed = totals.where(F.col("trips") >= LEAST_OF_USUAL_DAY * usual)
    span = observed.agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    daily = trips.groupBy(day.alias("day"), "pickup_time").agg(F.count(F.lit(1)).alias("trips")).join(F.broadcast(observed.select("day")), "day")
    # Weeks observed per weekday, so a weekday with no trips in a slot counts as zero that week.
    days = span.select(F.explode(F.sequence("first_day", "last_day")).alias("day"))
    weeks = days.groupBy(F.weekday("day").alias("weekday")).agg(F.count(F.lit(1)).alias("weeks"))
    profile = (
        daily.groupBy(F.weekday("day").alias("weekday"), "pickup_time").agg(F.sum("trips").alias("total"))
        .join(F.broadcast(weeks), "weekday")
        .select("weekday", "pickup_time", (F.col("total") / F.col("weeks")).alias("predicted_trips"))
    )
    slots = [f"{minute // 60:02}:{minute % 60:02}" for minute in range(0, 1440, 15)]
    future = span.select(
        F.explode(F.sequence(F.date_add("last_day", 1), F.date_add("last_day", horizon_days))).alias("forecast_date")
    ).select("forecast_date", F.weekday("forecast_date").alias("weekday"), F.explode(F.lit(slots)).alias("pickup_time"))
    return future.join(profile, ["weekday", "pickup_time"], "left").select(
        "forecast_date", "pickup_time", F.coalesce("predicted_trips", F.lit(0.0)).alias("predicted_trips"))
