"""SQL fragments shared by the SQL statements of several queries' results (DuckDB dialect)."""

TRIP_KEPT = (
    "medallion, hack_license, vendor_id, pickup_datetime, trip_time_in_secs, trip_distance, "
    "pickup_longitude, pickup_latitude"
)
FARE_KEPT = "medallion, hack_license, vendor_id, pickup_datetime, fare_amount, tip_amount, total_amount"
TRIP_ALL = (
    "medallion, hack_license, vendor_id, rate_code, store_and_fwd_flag, pickup_datetime, "
    "dropoff_datetime, passenger_count, trip_time_in_secs, trip_distance, pickup_longitude, "
    "pickup_latitude, dropoff_longitude, dropoff_latitude"
)

TRIP_INCOMPLETE = (
    "(medallion IS NULL OR hack_license IS NULL OR vendor_id IS NULL OR pickup_datetime IS NULL "
    "OR trip_time_in_secs IS NULL OR trip_distance IS NULL OR pickup_longitude IS NULL "
    "OR pickup_latitude IS NULL)"
)
FARE_INCOMPLETE = (
    "(medallion IS NULL OR hack_license IS NULL OR vendor_id IS NULL OR pickup_datetime IS NULL "
    "OR fare_amount IS NULL OR tip_amount IS NULL OR total_amount IS NULL)"
)

# Slot offset of the pickup minute: 0-7 -> 0, 8-20 -> 15, 21-35 -> 30, 36-50 -> 45, 51-59 -> 60.
SLOT_OFFSET = (
    "(CASE WHEN minute(pickup_datetime) <= 7 THEN 0 WHEN minute(pickup_datetime) <= 20 THEN 15 "
    "WHEN minute(pickup_datetime) <= 35 THEN 30 WHEN minute(pickup_datetime) <= 50 THEN 45 ELSE 60 END)"
)
SLOT_MINUTE_OF_DAY = f"((CAST(hour(pickup_datetime) AS INTEGER) * 60 + {SLOT_OFFSET}) % 1440)"
SLOT_LABEL = (
    f"CASE WHEN pickup_datetime IS NULL THEN NULL ELSE "
    f"printf('%02d:%02d', {SLOT_MINUTE_OF_DAY} // 60, {SLOT_MINUTE_OF_DAY} % 60) END"
)

CLEAN_TRIPS = f"SELECT {TRIP_KEPT}, {SLOT_LABEL} AS pickup_time, month FROM trip_data WHERE NOT {TRIP_INCOMPLETE}"
CLEAN_FARES = f"SELECT {FARE_KEPT}, month FROM trip_fare WHERE NOT {FARE_INCOMPLETE}"

MERGED = f"""
SELECT t.medallion, t.hack_license, t.vendor_id, t.pickup_datetime, t.trip_time_in_secs,
       t.trip_distance, t.pickup_longitude, t.pickup_latitude, t.pickup_time,
       f.fare_amount, f.tip_amount, f.total_amount, t.month
FROM ({CLEAN_TRIPS}) t
JOIN ({CLEAN_FARES}) f
  ON t.month = f.month AND t.medallion = f.medallion AND t.hack_license = f.hack_license
 AND t.vendor_id = f.vendor_id AND t.pickup_datetime = f.pickup_datetime
"""
