"""Data-quality profiles of the delivered feeds: repeats, nulls, key spellings, skew, totals and
implausible values, plus the approximate summaries used at scale.

Exact repeats are counted by grouping on every column; Spark's grouping treats two nulls in a
column as equal and normalises NaN, so NaN equals NaN.  Map-side partial aggregation collapses a
large group of identical rows before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregrid.operators.reports import AREA_LAT, AREA_LON, count_rows, strip_space
from faregrid.operators.topk import top_k_with_ties

KEY_TEXT_COLUMNS = ("medallion", "hack_license", "vendor_id")


def exact_duplicate_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Per month: all rows, distinct rows and the rows that repeat another row."""
    groups = df.groupBy(*df.columns).agg(count_rows().alias("_n"))
    return (
        groups.groupBy("month")
        .agg(F.sum("_n").alias("row_count"), count_rows().alias("distinct_rows"))
        .select(
            F.lit(table_name).alias("table_name"),
            "month",
            F.col("row_count").cast("bigint").alias("row_count"),
            "distinct_rows",
            (F.col("row_count") - F.col("distinct_rows")).cast("bigint").alias("repeated"),
        )
    )


def drop_exact_repeats(df: DataFrame) -> DataFrame:
    """One row per distinct row over all columns; values unchanged."""
    return df.distinct()


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per month and column (other than month): rows and nulls, from one aggregation pass."""
    cols = [c for c in df.columns if c != "month"]
    wide = df.groupBy("month").agg(
        count_rows().alias("row_count"), *(F.count_if(F.col(c).isNull()).alias(c) for c in cols)
    )
    long = wide.unpivot(["month", "row_count"], cols, "column_name", "nulls")
    return long.select(F.lit(table_name).alias("table_name"), "month", "column_name", "row_count", "nulls")


def canonical(text: Column) -> Column:
    """Key text without surrounding white space and in upper case."""
    return F.upper(strip_space(text))


def key_text_variants(df: DataFrame, table_name: str, columns=KEY_TEXT_COLUMNS) -> DataFrame:
    """Raw key values that differ from their trimmed, upper-cased form, with their row counts."""
    differs = reduce(lambda a, b: a | b, (F.col(c) != canonical(F.col(c)) for c in columns))
    pairs = F.explode(
        F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in columns))
    ).alias("p")
    return (
        df.where(differs)
        .select(pairs)
        .select("p.column_name", "p.raw_value")
        .where(F.col("raw_value") != canonical(F.col("raw_value")))
        .groupBy("column_name", "raw_value")
        .agg(count_rows().alias("row_count"))
        .select(
            F.lit(table_name).alias("table_name"),
            "column_name",
            "raw_value",
            canonical(F.col("raw_value")).alias("canonical_value"),
            "row_count",
        )
    )


def hot_keys(df: DataFrame, table_name: str, k: int = 5, key: str = "medallion") -> DataFrame:
    """Keys with the largest row counts (rank at most ``k``, ties included) and their share of
    all rows, nulls included in the total."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(count_rows().alias("row_count"))
    # The table's row count is a scalar subquery: computed once and used as a constant.
    total = df.agg(count_rows()).scalar()
    top = top_k_with_ties(counts, [], key, "row_count", k, "size_rank")
    return top.select(
        F.lit(table_name).alias("table_name"),
        F.col(key).alias(key),
        "row_count",
        (F.col("row_count") / total).cast("double").alias("share"),
        F.col("size_rank").cast("int").alias("size_rank"),
    )


def heavy_hitters(df: DataFrame, min_share: float = 0.02, key: str = "medallion") -> DataFrame:
    """Per month, keys holding at least ``min_share`` of the month's rows with a non-null key.

    Counts are exact: a grouped count with map-side combine costs one shuffle of partial counts,
    so there is no need to trade accuracy for memory as a streaming sketch would.
    """
    rows = df.where(F.col(key).isNotNull())
    counts = rows.groupBy("month", key).agg(count_rows().alias("est_rows"))
    totals = rows.groupBy("month").agg(count_rows().alias("_month_rows"))
    return (
        counts.join(F.broadcast(totals), "month")
        .where(F.col("est_rows") >= F.lit(min_share) * F.col("_month_rows"))
        .select("month", key, "est_rows")
    )


FARE_PARTS = ("fare_amount", "surcharge", "mta_tax", "tip_amount", "tolls_amount")


def sum_of_parts() -> Column:
    """What a fare's total should be, as double."""
    return reduce(lambda a, b: a + b, (F.col(c).cast("double") for c in FARE_PARTS))


def fare_total_mismatches(fares: DataFrame, tolerance: float = 0.01) -> DataFrame:
    ok = reduce(lambda a, b: a & b, (F.col(c).isNotNull() & ~F.isnan(c) for c in (*FARE_PARTS, "total_amount")))
    parts = sum_of_parts()
    return (
        fares.where(ok)
        .select("medallion", "hack_license", "vendor_id", "pickup_datetime", "month", "total_amount",
                parts.alias("parts"))
        .withColumn("diff", F.col("total_amount").cast("double") - F.col("parts"))
        .where(F.abs("diff") > tolerance)
    )


def implausible_flags(trips: DataFrame, max_distance: float = 100.0, max_speed: float = 100.0) -> DataFrame:
    """Clean trips with at least one physically implausible value and every flag as a boolean."""
    dist, secs = F.col("trip_distance"), F.col("trip_time_in_secs")
    lon, lat = F.col("pickup_longitude"), F.col("pickup_latitude")
    zero_position = (lon == 0) & (lat == 0)
    inside = lon.between(F.lit(AREA_LON[0]), F.lit(AREA_LON[1])) & lat.between(F.lit(AREA_LAT[0]), F.lit(AREA_LAT[1]))
    speed = dist.cast("double") / (secs.cast("double") / 3600.0)
    flags = {
        "zero_distance": dist == 0,
        "bad_distance": F.isnan(dist) | (dist > max_distance),
        "zero_duration": secs <= 0,
        "zero_position": zero_position,
        "outside_area": ~zero_position & ~inside,
        "too_fast": (secs > 0) & ~F.isnan(dist) & (speed > max_speed),
    }
    flagged = trips.select(
        "medallion", "hack_license", "vendor_id", "pickup_datetime", "month",
        *(F.coalesce(cond, F.lit(False)).alias(name) for name, cond in flags.items()),
    )
    return flagged.where(reduce(lambda a, b: a | b, (F.col(n) for n in flags)))


def approx_distinct_per_month(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct vehicles and drivers per month, exact row counts."""
    return trips.groupBy("month").agg(
        count_rows().alias("row_count"),
        F.approx_count_distinct("medallion", rsd).alias("vehicles"),
        F.approx_count_distinct("hack_license", rsd).alias("drivers"),
    )


def fare_quantiles(merged: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of the fare per slot (rank error at most n/accuracy)."""
    rows = merged.where(~F.isnan("fare_amount"))
    q = F.percentile_approx("fare_amount", [0.5, 0.9], accuracy)
    return rows.groupBy("pickup_time").agg(count_rows().alias("n"), q.alias("_q")).select(
        "pickup_time", "n", F.col("_q")[0].cast("float").alias("p50"), F.col("_q")[1].cast("float").alias("p90")
    )


def bernoulli_sample(scan: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each row of a Parquet scan independently with probability ``fraction``.

    A row's draw depends on the seed, its file and its place in the file, so the same files and seed give
    the same rows however the scan is split."""
    draw = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return scan.where(F.pmod(draw, F.lit(1_000_000_000)) < round(fraction * 1_000_000_000)).select(scan.columns)
