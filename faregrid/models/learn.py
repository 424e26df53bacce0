"""Supervised models and clustering, trained and applied as distributed Spark ML pipelines.

Training data is every qualifying row of the training months (no sampling); features are built
with Spark expressions and a ``VectorAssembler``.  Gradient-boosted trees with absolute loss are
used for the regressions, so a few extreme fares or durations do not pull the fit the way they
would pull a least-squares line.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregrid.sources.workspace import materialize, new_run_dir

TRAIN_MONTHS = tuple(range(1, 11))
TEST_MONTHS = (11, 12)
#: Training rows that one task holds and reads again for every level of every tree.
ROWS_PER_TASK = 500_000


def slot_minute_of_day(label: str = "pickup_time") -> Column:
    """Minutes after midnight of an ``HH:mm`` slot label, as a numeric feature."""
    c = F.col(label)
    return (F.substring(c, 1, 2).cast("int") * 60 + F.substring(c, 4, 2).cast("int")).cast("double")


def _gbt_regression(train: DataFrame, test: DataFrame, features: Sequence[str], label: str, out: str,
                    seed: int = 7) -> DataFrame:
    by_task = train.groupBy(F.spark_partition_id().alias("task")).agg(F.count(F.lit(1)).alias("n"))
    most, total = by_task.agg(F.max("n"), F.sum("n")).first()
    if most and most > ROWS_PER_TASK:
        tasks = max(train.sparkSession.sparkContext.defaultParallelism, math.ceil(total / ROWS_PER_TASK))
        train = train.select(*features, label).repartition(tasks)
    assembler = VectorAssembler(inputCols=list(features), outputCol="_features", handleInvalid="keep")
    model = GBTRegressor(featuresCol="_features", labelCol=label, predictionCol=out, lossType="absolute",
                         maxIter=30, maxDepth=5, seed=seed)
    fitted = Pipeline(stages=[assembler, model]).fit(train)
    return fitted.transform(test).drop("_features")


def fare_regression(merged: DataFrame) -> DataFrame:
    """Predict the metered fare of months 11-12 from distance, duration and pickup slot, trained
    on months 1-10."""
    rows = merged.where(~F.isnan("trip_distance") & ~F.isnan("fare_amount")).select(
        "medallion", "hack_license", "vendor_id", "pickup_datetime", "month", "fare_amount",
        F.col("trip_distance").cast("double").alias("f_distance"),
        F.col("trip_time_in_secs").cast("double").alias("f_secs"),
        slot_minute_of_day().alias("f_slot"),
        F.col("fare_amount").cast("double").alias("label"),
    )
    rows = materialize(rows, new_run_dir(merged.sparkSession, "fare-features"))  # so that training does not join again
    train = rows.where(F.col("month").isin(list(TRAIN_MONTHS)))
    test = rows.where(F.col("month").isin(list(TEST_MONTHS)))
    scored = _gbt_regression(train, test, ["f_distance", "f_secs", "f_slot"], "label", "predicted_fare")
    return scored.select(
        "medallion", "hack_license", "vendor_id", "pickup_datetime", "month", "fare_amount", "predicted_fare"
    )


def trip_duration_model(trips: DataFrame) -> DataFrame:
    """Predict the duration of months 11-12 trips from distance, pickup position, hour and
    weekday, trained on months 1-10; predictions are clipped at zero."""
    t = F.col("pickup_datetime")
    rows = trips.where(~F.isnan("trip_distance") & (F.col("trip_time_in_secs") > 0)).select(
        "medallion", "hack_license", "pickup_datetime", "month", "trip_time_in_secs",
        F.col("trip_distance").cast("double").alias("f_distance"),
        F.col("pickup_longitude").cast("double").alias("f_lon"),
        F.col("pickup_latitude").cast("double").alias("f_lat"),
        F.hour(t).cast("double").alias("f_hour"),
        F.weekday(t).cast("double").alias("f_weekday"),
        F.col("trip_time_in_secs").cast("double").alias("label"),
    )
    train = rows.where(F.col("month").isin(list(TRAIN_MONTHS)))
    test = rows.where(F.col("month").isin(list(TEST_MONTHS)))
    scored = _gbt_regression(train, test, ["f_distance", "f_lon", "f_lat", "f_hour", "f_weekday"], "label", "_pred")
    return scored.select(
        "medallion", "hack_license", "pickup_datetime", "month", "trip_time_in_secs",
        F.greatest(F.col("_pred"), F.lit(0.0)).alias("predicted_secs"),
    )


#: (strength, share of L1) of the penalties tried for the tip model; the last leaves only the intercept.
TIP_PENALTIES = ((0.0, 0.0), (0.01, 0.0), (0.01, 1.0), (10.0, 1.0))


def tip_classifier(fares: DataFrame) -> DataFrame:
    """Probability that a card fare of months 11-12 carries a tip, from fare, surcharge and
    pickup hour, trained on months 1-10.

    The penalty is the one whose model of months 1-8 gives months 9-10 the least log loss.  Where tips do
    not depend on the features, that is a strong one, and the probabilities stay close to the tip rate."""
    payment = F.upper(F.regexp_replace(F.col("payment_type"), r"^\s+|\s+$", ""))
    rows = fares.where(
        (payment == "CRD") & F.col("fare_amount").isNotNull() & ~F.isnan("fare_amount")
        & F.col("tip_amount").isNotNull() & ~F.isnan("tip_amount")
    ).select(
        "medallion", "hack_license", "pickup_datetime", "month",
        (F.col("tip_amount") > 0).alias("label"),
        F.col("fare_amount").cast("double").alias("f_fare"),
        F.nanvl(F.coalesce(F.col("surcharge").cast("double"), F.lit(0.0)), F.lit(0.0)).alias("f_surcharge"),
        F.coalesce(F.hour("pickup_datetime"), F.lit(-1)).cast("double").alias("f_hour"),
    ).withColumn("_y", F.col("label").cast("double"))
    rows = materialize(rows, new_run_dir(fares.sparkSession, "tip-features"))
    train = rows.where(F.col("month").isin(list(TRAIN_MONTHS)))
    test = rows.where(F.col("month").isin(list(TEST_MONTHS)))

    features = ["f_fare", "f_surcharge", "f_hour"]
    vectors = VectorAssembler(inputCols=features, outputCol="_features")

    def tipped(rows: DataFrame, strength: float, l1_share: float) -> Column:
        """The probability by a model of ``rows``, as an expression: a fitted model holds its session, which tasks can't take."""
        model = LogisticRegression(featuresCol="_features", labelCol="_y", regParam=strength, elasticNetParam=l1_share, maxIter=50)
        fitted = model.fit(vectors.transform(rows))
        logit = sum((F.col(f) * float(c) for f, c in zip(features, fitted.coefficients)), F.lit(float(fitted.intercept)))
        return 1 / (1 + F.exp(-logit))

    fit_months, check_months = TRAIN_MONTHS[:-2], TRAIN_MONTHS[-2:]
    fit, check = (train.where(F.col("month").isin(list(m))) for m in (fit_months, check_months))

    def loss(penalty: tuple[float, float]) -> float:
        p = tipped(fit, *penalty)
        found = check.agg(-F.avg(F.log(F.greatest(F.when(F.col("label"), p).otherwise(1 - p), F.lit(1e-12))))).first()[0]
        return math.inf if found is None else found

    best = min(TIP_PENALTIES, key=loss)
    return test.select("medallion", "hack_license", "pickup_datetime", "month", "label", tipped(train, *best).alias("tip_prob"))


def pickup_zones(trips: DataFrame, in_area: Column, k: int = 12, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """k-means demand zones over clean pickup positions inside the service area.

    Returns ``(zones, assigned)``: one row per zone with its centre and trip count, and every
    clustered trip with its zone."""
    pts = trips.where(in_area).select(
        "medallion", "hack_license", "pickup_datetime", "month",
        F.col("pickup_longitude").cast("double").alias("lon"),
        F.col("pickup_latitude").cast("double").alias("lat"),
    )
    assembler = VectorAssembler(inputCols=["lon", "lat"], outputCol="_features")
    model = Pipeline(stages=[assembler, KMeans(featuresCol="_features", predictionCol="zone", k=k, seed=seed)]).fit(pts)
    assigned = model.transform(pts).drop("_features")
    centres = model.stages[-1].clusterCenters()
    spark = trips.sparkSession
    centre_df = spark.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(centres)],
        "zone int, center_longitude double, center_latitude double",
    )
    counts = assigned.groupBy("zone").agg(F.count(F.lit(1)).alias("trips"))
    zones = centre_df.join(counts, "zone", "left").fillna(0, ["trips"])
    return zones, assigned
