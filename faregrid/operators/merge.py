"""The trip-to-fare merge and the reconciliation of what it matches and loses.

Trips and fares are paired on month and the trip identity, compared exactly: case, spaces and a
one-second difference all count, and a null key never matches.  Repeated keys pair m x n and
unmatched rows vanish.  ``month`` is a join key, so equal keys in different month files never
match and a month filter on either side prunes partitions of both.

At scale both sides are large and grow together, so no broadcast is forced: Spark shuffles both
on the five keys and runs a sort-merge join; adaptive execution splits skewed partitions.  The
keys include the pickup time, so a placeholder vehicle with a large share of rows still spreads
over many join keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregrid.feeds import FARE_MEASURES, JOIN_KEYS, TRIP_KEYS
from faregrid.operators.profiles import canonical


def join_trip_fare(trips: DataFrame, fares: DataFrame) -> DataFrame:
    """Inner join on month and trip identity: every trip column once, then the fare measures,
    then ``month``.  Trip columns keep their order; fare keys are dropped after matching."""
    trip_cols = [c for c in trips.columns if c != "month"]
    right = fares.select(*JOIN_KEYS, *FARE_MEASURES)
    return trips.join(right, list(JOIN_KEYS), "inner").select(*trip_cols, *FARE_MEASURES, "month")


def unmatched(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows of ``left`` (repeats kept) with no row of ``right`` on month and trip identity."""
    return left.join(right.select(*JOIN_KEYS), list(JOIN_KEYS), "left_anti").select(*left.columns)


def late_fares(clean_trips: DataFrame, clean_fares: DataFrame) -> DataFrame:
    """Fares without a trip of equal key whose pickup is one second off a trip's, with the number of trips
    one second before and after.  Each trip key is moved by one second either way, so this is a join on
    equality."""
    second = F.expr("INTERVAL 1 SECOND")
    off = lambda step, before, after: F.struct((F.col("pickup_datetime") + step).alias("pickup_datetime"), before.alias("trips_before"), after.alias("trips_after"))
    keys, none = [k for k in JOIN_KEYS if k != "pickup_datetime"], F.lit(0).cast("long")
    moved = key_counts(clean_trips, "n").select(*keys, F.explode(F.array(off(second, F.col("n"), none), off(-second, none, F.col("n")))).alias("m"))
    near = moved.select(*keys, "m.*").groupBy(*JOIN_KEYS).agg(F.sum("trips_before").alias("trips_before"), F.sum("trips_after").alias("trips_after"))
    return unmatched(clean_fares, clean_trips).join(near, list(JOIN_KEYS)).select(*clean_fares.columns, "trips_before", "trips_after")


def recovered_merge(clean_trips: DataFrame, clean_fares: DataFrame) -> DataFrame:
    """The merged rows, and pairs of unmatched trips and fares whose key texts are equal in canonical form and
    whose pickups are at most one second apart, in any months.

    ``fare_month``, ``text_differs`` and ``fare_delay_secs`` say what kept a pair from matching.  A fare is
    filed under each of the three pickup times it may belong to, so this too is a join on equality."""
    texts = [k for k in TRIP_KEYS if k != "pickup_datetime"]
    exact = join_trip_fare(clean_trips, clean_fares).withColumns(
        {"fare_month": F.col("month"), "text_differs": F.lit(False), "fare_delay_secs": F.lit(0)})
    trips = unmatched(clean_trips, clean_fares).withColumns({f"_{k}": canonical(F.col(k)) for k in texts} | {"_at": F.col("pickup_datetime")})
    fares = unmatched(clean_fares, clean_trips).select(
        *(canonical(F.col(k)).alias(f"_{k}") for k in texts), *(F.col(k).alias(f"_fare_{k}") for k in texts), *FARE_MEASURES,
        "pickup_datetime", F.col("month").alias("fare_month"), F.explode(F.array(*map(F.lit, (-1, 0, 1)))).alias("fare_delay_secs"),
    ).withColumn("_at", F.col("pickup_datetime") - F.make_dt_interval(secs=F.col("fare_delay_secs"))).drop("pickup_datetime")
    differs = reduce(lambda a, b: a | b, (F.col(k) != F.col(f"_fare_{k}") for k in texts))
    pairs = trips.join(fares, [*(f"_{k}" for k in texts), "_at"]).withColumn("text_differs", differs)
    return exact.unionByName(pairs.select(exact.columns))


def key_counts(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy(*JOIN_KEYS).agg(F.count(F.lit(1)).alias(name))


def duplicate_keys(clean_trips: DataFrame, clean_fares: DataFrame) -> DataFrame:
    """Keys held by more than one clean trip or clean fare, with the fan-out they cause."""
    t = key_counts(clean_trips, "trip_rows")
    f = key_counts(clean_fares, "fare_rows")
    return (
        t.join(f, list(JOIN_KEYS), "full")
        .fillna(0, ["trip_rows", "fare_rows"])
        .where((F.col("trip_rows") > 1) | (F.col("fare_rows") > 1))
        .select(*JOIN_KEYS, "trip_rows", "fare_rows", (F.col("trip_rows") * F.col("fare_rows")).alias("merged_rows"))
    )


def cross_month_fares(clean_trips: DataFrame, clean_fares: DataFrame) -> DataFrame:
    """Clean fare keys that have no clean trip in their own month but do in another month.

    Each side is reduced to one row per trip identity first; the trip side keeps the set of
    months the identity occurs in, which is bounded by the calendar, so one join decides both
    "not in its own month" and "in which other months"."""
    fare_keys = (
        clean_fares.groupBy(*TRIP_KEYS, F.col("month").alias("fare_month"))
        .agg(F.count(F.lit(1)).alias("fares"))
    )
    trip_months = clean_trips.groupBy(*TRIP_KEYS).agg(F.collect_set("month").alias("_trip_months"))
    return (
        fare_keys.join(trip_months, list(TRIP_KEYS), "inner")
        .where(~F.array_contains("_trip_months", F.col("fare_month")))
        .select(*TRIP_KEYS, "fare_month", F.explode("_trip_months").alias("trip_month"), "fares")
    )


def reconciliation(clean_trips: DataFrame, clean_fares: DataFrame) -> DataFrame:
    """Per month: clean trips, clean fares, merged rows and the rows each side loses.

    Both sides are reduced to one row per key first, so one full outer join of key counts gives
    every figure: a key with both sides present contributes t x f merged rows, a key with one
    side missing contributes its rows to that side's losses.
    """
    t = key_counts(clean_trips, "t")
    f = key_counts(clean_fares, "f")
    j = t.join(f, list(JOIN_KEYS), "full").fillna(0, ["t", "f"])
    return (
        j.groupBy("month")
        .agg(
            F.sum("t").alias("clean_trips"),
            F.sum("f").alias("clean_fares"),
            F.sum(F.col("t") * F.col("f")).alias("merged_rows"),
            F.sum(F.when(F.col("f") == 0, F.col("t")).otherwise(0)).alias("unmatched_trips"),
            F.sum(F.when(F.col("t") == 0, F.col("f")).otherwise(0)).alias("unmatched_fares"),
        )
        .select(
            "month",
            *(F.col(c).cast("bigint").alias(c) for c in
              ("clean_trips", "clean_fares", "merged_rows", "unmatched_trips", "unmatched_fares")),
        )
    )
