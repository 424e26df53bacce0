"""Each query that can be stated in SQL equals that SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from faregrid.queries import clock, feed_files, graphs, merging, profiles, reports, staging
from tests.oracle import diff, duck_connection

CASES = [
    (staging.pruned_trips, staging.PRUNED_TRIPS_SQL),
    (staging.pruned_fares, staging.PRUNED_FARES_SQL),
    (staging.flagged_trips, staging.FLAGGED_TRIPS_SQL),
    (staging.flagged_fares, staging.FLAGGED_FARES_SQL),
    (staging.kept_trips, staging.KEPT_TRIPS_SQL),
    (staging.trips_with_slot, staging.TRIPS_WITH_SLOT_SQL),
    (staging.complete_trips, staging.CLEAN_TRIPS_SQL),
    (staging.complete_fares, staging.CLEAN_FARES_SQL),
    (staging.counted_rows, staging.COUNTED_ROWS_SQL),
    (staging.flagged_counts, staging.FLAGGED_COUNTS_SQL),
    (staging.removed_percentages, staging.REMOVED_PERCENTAGES_SQL),
    (staging.rows_by_feed_month, staging.ROWS_BY_FEED_MONTH_SQL),
    (staging.removed_rows_audit, staging.REMOVED_ROWS_AUDIT_SQL),
    (staging.written_audit, staging.REMOVED_ROWS_AUDIT_SQL),
    (clock.trips_by_minute, clock.TRIPS_BY_MINUTE_SQL),
    (clock.trips_by_hour, clock.TRIPS_BY_HOUR_SQL),
    (clock.trips_by_clock_minute, clock.TRIPS_BY_CLOCK_MINUTE_SQL),
    (clock.slot_offsets_by_minute, clock.SLOT_OFFSETS_BY_MINUTE_SQL),
    (clock.trips_by_slot_start, clock.TRIPS_BY_SLOT_START_SQL),
    (merging.staged_join, merging.STAGED_JOIN_SQL),
    (merging.full_trip_join, merging.FULL_TRIP_JOIN_SQL),
    (merging.merged_trips, merging.MERGED_TRIPS_SQL),
    (merging.monthly_job, merging.MERGED_TRIPS_SQL),
    (merging.trips_without_fare, merging.TRIPS_WITHOUT_FARE_SQL),
    (merging.fares_without_trip, merging.FARES_WITHOUT_TRIP_SQL),
    (merging.merge_reconciliation, merging.MERGE_RECONCILIATION_SQL),
    (merging.repeated_keys, merging.REPEATED_KEYS_SQL),
    (merging.fares_filed_elsewhere, merging.FARES_FILED_ELSEWHERE_SQL),
    (merging.fares_one_second_off, merging.FARES_ONE_SECOND_OFF_SQL),
    (merging.merge_with_recovered_pairs, merging.MERGE_WITH_RECOVERED_PAIRS_SQL),
    (reports.slot_trips, reports.SLOT_TRIPS_SQL),
    (reports.slot_revenue, reports.SLOT_REVENUE_SQL),
    (reports.slot_tip_rate, reports.SLOT_TIP_RATE_SQL),
    (reports.daily_totals, reports.DAILY_TOTALS_SQL),
    (reports.weekday_hour_demand, reports.WEEKDAY_HOUR_DEMAND_SQL),
    (reports.vehicle_months, reports.VEHICLE_MONTHS_SQL),
    (reports.driver_months, reports.DRIVER_MONTHS_SQL),
    (reports.vendor_months, reports.VENDOR_MONTHS_SQL),
    (reports.top_vehicles_by_revenue, reports.TOP_VEHICLES_BY_REVENUE_SQL),
    (reports.payment_mix, reports.PAYMENT_MIX_SQL),
    (reports.pickup_grid, reports.PICKUP_GRID_SQL),
    (reports.late_filed, reports.LATE_FILED_SQL),
    (reports.area_slot_earnings, reports.AREA_SLOT_EARNINGS_SQL),
    (profiles.repeat_counts, profiles.REPEAT_COUNTS_SQL),
    (profiles.distinct_trips, profiles.DISTINCT_TRIPS_SQL),
    (profiles.column_nulls, profiles.COLUMN_NULLS_SQL),
    (profiles.key_spellings, profiles.KEY_SPELLINGS_SQL),
    (profiles.skew_report, profiles.SKEW_REPORT_SQL),
    (profiles.fare_total_mismatches, profiles.FARE_TOTAL_MISMATCHES_SQL),
    (profiles.implausible, profiles.IMPLAUSIBLE_SQL),
    (merging.monthly_job_audit, staging.REMOVED_ROWS_AUDIT_SQL),
    (feed_files.file_months, feed_files.FILE_MONTHS_SQL),
    (feed_files.month_check, feed_files.MONTH_CHECK_SQL),
    (feed_files.month_overwrite, feed_files.MONTH_OVERWRITE_SQL),
    (feed_files.single_month_scan, feed_files.SINGLE_MONTH_SCAN_SQL),
    (feed_files.appended_audit, staging.REMOVED_ROWS_AUDIT_SQL),
    (profiles.heavy_hitter_vehicles, profiles.HEAVY_HITTER_VEHICLES_SQL),
    (graphs.shifts_of_drivers, graphs.SHIFTS_OF_DRIVERS_SQL),
    (graphs.vehicle_overlaps, graphs.VEHICLE_OVERLAPS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_query_matches_sql(spark, data_dir, query, sql, scale):
    tables = f"{data_dir}/{scale}"
    problem = diff(query(spark, tables), duck_connection(tables), sql)
    assert problem is None, problem
