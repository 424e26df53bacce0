"""Queries around the trip-to-fare merge: the join itself, the monthly job and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faregrid.feeds import TRIP
from faregrid.operators import merge, quality
from faregrid.plans.monthly import merge_feeds, run_monthly
from faregrid.queries.sql_parts import CLEAN_FARES, CLEAN_TRIPS, MERGED, TRIP_ALL, TRIP_KEPT
from faregrid.sources.tables import read_fares, read_trips
from faregrid.sources.workspace import new_run_dir

_KEYS_EQ = (
    "t.month = f.month AND t.medallion = f.medallion AND t.hack_license = f.hack_license "
    "AND t.vendor_id = f.vendor_id AND t.pickup_datetime = f.pickup_datetime"
)


def staged_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged trips joined to staged fares on month and trip identity, without cleaning."""
    trips = quality.prune(read_trips(spark, tables_dir), TRIP)
    return merge.join_trip_fare(trips, read_fares(spark, tables_dir))


STAGED_JOIN_SQL = f"""
SELECT {', '.join('t.' + c.strip() for c in TRIP_KEPT.split(','))},
       f.fare_amount, f.tip_amount, f.total_amount, t.month
FROM trip_data t JOIN trip_fare f ON {_KEYS_EQ}
"""


def full_trip_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip column once, then the three fare measures, then month."""
    return merge.join_trip_fare(read_trips(spark, tables_dir), read_fares(spark, tables_dir))


FULL_TRIP_JOIN_SQL = f"""
SELECT {', '.join('t.' + c.strip() for c in TRIP_ALL.split(','))},
       f.fare_amount, f.tip_amount, f.total_amount, t.month
FROM trip_data t JOIN trip_fare f ON {_KEYS_EQ}
"""


def merged_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged rows of the monthly job, lazily (no tables written)."""
    return merge_feeds(read_trips(spark, tables_dir), read_fares(spark, tables_dir))


MERGED_TRIPS_SQL = MERGED


def monthly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the monthly job into a new folder under the shared checkpoint root; return the merged
    table as read back from its month-partitioned Parquet."""
    out = run_monthly(spark, read_trips(spark, tables_dir), read_fares(spark, tables_dir), new_run_dir(spark, "monthly"))
    return out.read_merged(spark)


def _clean(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return quality.clean_trips(read_trips(spark, tables_dir)), quality.clean_fares(read_fares(spark, tables_dir))


def trips_without_fare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean trips with no clean fare of equal month and identity (the merge loses them)."""
    trips, fares = _clean(spark, tables_dir)
    return merge.unmatched(trips, fares)


TRIPS_WITHOUT_FARE_SQL = f"""
SELECT t.* FROM ({CLEAN_TRIPS}) t
WHERE NOT EXISTS (SELECT 1 FROM ({CLEAN_FARES}) f WHERE {_KEYS_EQ})
"""


def fares_without_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean fares with no clean trip of equal month and identity."""
    trips, fares = _clean(spark, tables_dir)
    return merge.unmatched(fares, trips)


FARES_WITHOUT_TRIP_SQL = f"""
SELECT f.* FROM ({CLEAN_FARES}) f
WHERE NOT EXISTS (SELECT 1 FROM ({CLEAN_TRIPS}) t WHERE {_KEYS_EQ})
"""


def fares_one_second_off(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean fares that miss a clean trip only by one second of pickup time, to size what exact matching loses."""
    return merge.late_fares(*_clean(spark, tables_dir))


_ONE_SECOND_OFF = "t.month = f.month AND t.medallion = f.medallion AND t.hack_license = f.hack_license AND t.vendor_id = f.vendor_id AND t.pickup_datetime = f.pickup_datetime"
FARES_ONE_SECOND_OFF_SQL = f"""
WITH t AS ({CLEAN_TRIPS}),
     u AS (SELECT f.*, (SELECT count(*) FROM t WHERE {_ONE_SECOND_OFF} - INTERVAL 1 SECOND) AS trips_before,
                  (SELECT count(*) FROM t WHERE {_ONE_SECOND_OFF} + INTERVAL 1 SECOND) AS trips_after
           FROM ({FARES_WITHOUT_TRIP_SQL}) f)
SELECT * FROM u WHERE trips_before + trips_after > 0
"""


def merge_with_recovered_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged table completed with pairs that differ in key spelling, by one second or in file month."""
    return merge.recovered_merge(*_clean(spark, tables_dir))


_CANONICAL_EQ = " AND ".join(f"upper(regexp_replace(t.{c}, '^\\s+|\\s+$', '', 'g')) = upper(regexp_replace(f.{c}, '^\\s+|\\s+$', '', 'g'))"
                             for c in ("medallion", "hack_license", "vendor_id"))
MERGE_WITH_RECOVERED_PAIRS_SQL = f"""
SELECT *, month AS fare_month, false AS text_differs, CAST(0 AS INTEGER) AS fare_delay_secs FROM ({MERGED_TRIPS_SQL})
UNION ALL
SELECT t.* EXCLUDE (month), f.fare_amount, f.tip_amount, f.total_amount, t.month, f.month,
       t.medallion <> f.medallion OR t.hack_license <> f.hack_license OR t.vendor_id <> f.vendor_id,
       CAST(date_diff('second', t.pickup_datetime, f.pickup_datetime) AS INTEGER)
FROM ({TRIPS_WITHOUT_FARE_SQL}) t JOIN ({FARES_WITHOUT_TRIP_SQL}) f
  ON {_CANONICAL_EQ} AND f.pickup_datetime BETWEEN t.pickup_datetime - INTERVAL 1 SECOND AND t.pickup_datetime + INTERVAL 1 SECOND
"""


def merge_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month in either feed: clean rows of each side, merged rows and each side's losses."""
    trips_raw, fares_raw = read_trips(spark, tables_dir), read_fares(spark, tables_dir)
    months = trips_raw.select("month").union(fares_raw.select("month")).distinct()
    rec = merge.reconciliation(quality.clean_trips(trips_raw), quality.clean_fares(fares_raw))
    cols = ["clean_trips", "clean_fares", "merged_rows", "unmatched_trips", "unmatched_fares"]
    return months.join(rec, "month", "left").fillna(0, cols).select("month", *cols)


_KEY_COLS = "month, medallion, hack_license, vendor_id, pickup_datetime"
MERGE_RECONCILIATION_SQL = f"""
WITH t AS (SELECT {_KEY_COLS}, count(*) AS n FROM ({CLEAN_TRIPS}) GROUP BY ALL),
     f AS (SELECT {_KEY_COLS}, count(*) AS n FROM ({CLEAN_FARES}) GROUP BY ALL),
     j AS (SELECT coalesce(t.month, f.month) AS month, coalesce(t.n, 0) AS tn, coalesce(f.n, 0) AS fn
           FROM t FULL JOIN f ON {_KEYS_EQ}),
     r AS (SELECT month, sum(tn) AS clean_trips, sum(fn) AS clean_fares, sum(tn * fn) AS merged_rows,
                  sum(CASE WHEN fn = 0 THEN tn ELSE 0 END) AS unmatched_trips,
                  sum(CASE WHEN tn = 0 THEN fn ELSE 0 END) AS unmatched_fares
           FROM j GROUP BY month),
     m AS (SELECT month FROM trip_data UNION SELECT month FROM trip_fare)
SELECT m.month,
       CAST(coalesce(r.clean_trips, 0) AS BIGINT) AS clean_trips,
       CAST(coalesce(r.clean_fares, 0) AS BIGINT) AS clean_fares,
       CAST(coalesce(r.merged_rows, 0) AS BIGINT) AS merged_rows,
       CAST(coalesce(r.unmatched_trips, 0) AS BIGINT) AS unmatched_trips,
       CAST(coalesce(r.unmatched_fares, 0) AS BIGINT) AS unmatched_fares
FROM m LEFT JOIN r ON m.month = r.month
"""


def repeated_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip identities held by more than one clean trip or clean fare, with their fan-out."""
    trips, fares = _clean(spark, tables_dir)
    return merge.duplicate_keys(trips, fares)


REPEATED_KEYS_SQL = f"""
WITH t AS (SELECT {_KEY_COLS}, count(*) AS n FROM ({CLEAN_TRIPS}) GROUP BY ALL),
     f AS (SELECT {_KEY_COLS}, count(*) AS n FROM ({CLEAN_FARES}) GROUP BY ALL)
SELECT coalesce(t.month, f.month) AS month, coalesce(t.medallion, f.medallion) AS medallion,
       coalesce(t.hack_license, f.hack_license) AS hack_license,
       coalesce(t.vendor_id, f.vendor_id) AS vendor_id,
       coalesce(t.pickup_datetime, f.pickup_datetime) AS pickup_datetime,
       coalesce(t.n, 0) AS trip_rows, coalesce(f.n, 0) AS fare_rows,
       coalesce(t.n, 0) * coalesce(f.n, 0) AS merged_rows
FROM t FULL JOIN f ON {_KEYS_EQ}
WHERE coalesce(t.n, 0) > 1 OR coalesce(f.n, 0) > 1
"""


def fares_filed_elsewhere(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean fares whose trip identity has a clean trip only in another month."""
    trips, fares = _clean(spark, tables_dir)
    return merge.cross_month_fares(trips, fares)


FARES_FILED_ELSEWHERE_SQL = f"""
WITH f AS (SELECT medallion, hack_license, vendor_id, pickup_datetime, month AS fare_month, count(*) AS fares
           FROM ({CLEAN_FARES}) GROUP BY ALL),
     t AS (SELECT DISTINCT medallion, hack_license, vendor_id, pickup_datetime, month AS trip_month FROM ({CLEAN_TRIPS}))
SELECT f.medallion, f.hack_license, f.vendor_id, f.pickup_datetime, f.fare_month, t.trip_month, f.fares
FROM f JOIN t USING (medallion, hack_license, vendor_id, pickup_datetime)
WHERE t.trip_month <> f.fare_month
  AND NOT EXISTS (SELECT 1 FROM t t2 WHERE t2.medallion = f.medallion AND t2.hack_license = f.hack_license
                  AND t2.vendor_id = f.vendor_id AND t2.pickup_datetime = f.pickup_datetime
                  AND t2.trip_month = f.fare_month)
"""


def monthly_job_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the monthly job and return the removed-rows audit table it wrote."""
    out = run_monthly(spark, read_trips(spark, tables_dir), read_fares(spark, tables_dir), new_run_dir(spark, "monthly"))
    return out.read_audit(spark)
