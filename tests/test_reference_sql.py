"""Each job against its reference SQL run by DuckDB over the same tables."""

import pytest

from helpers import assert_frames_match, duck
from wattline.operators import checks, devices, gaps, profile, reports, series
from wattline.plans import jobs, pipeline
from wattline.sources import halfhourly

CASES = {
    "ingest_halfhourly_csv": (jobs.ingest_halfhourly_csv, halfhourly.INGEST_HALFHOURLY_SQL),
    "ingest_daily_csv": (jobs.ingest_daily_csv, halfhourly.INGEST_DAILY_SQL),
    "drop_null_values": (jobs.drop_null_values, halfhourly.DROP_NULL_VALUES_SQL),
    "keep_half_hours": (jobs.keep_half_hours, halfhourly.KEEP_HALF_HOURS_SQL),
    "keep_years": (jobs.keep_years, halfhourly.KEEP_YEARS_SQL),
    "validate_halfhourly_text": (jobs.validate_halfhourly_text,
                                 halfhourly.VALIDATE_HALFHOURLY_TEXT_SQL),
    "reconcile_daily_totals": (jobs.reconcile_daily_totals,
                               halfhourly.RECONCILE_DAILY_TOTALS_SQL),
    "global_mean": (jobs.global_mean, profile.GLOBAL_MEAN_SQL),
    "participants": (jobs.participants, profile.PARTICIPANTS_SQL),
    "observed_years": (jobs.observed_years, profile.OBSERVED_YEARS_SQL),
    "calendar_hour_means": (jobs.calendar_hour_means, profile.CALENDAR_HOUR_MEANS_SQL),
    "standard_load_profile": (jobs.standard_load_profile, profile.STANDARD_LOAD_PROFILE_SQL),
    "with_next": (jobs.with_next, series.WITH_NEXT_SQL),
    "find_gaps": (jobs.find_gaps, gaps.FIND_GAPS_SQL),
    "gap_bounds": (jobs.gap_bounds, gaps.GAP_BOUNDS_SQL),
    "split_gaps_by_day": (jobs.split_gaps_by_day, gaps.SPLIT_GAPS_BY_DAY_SQL),
    "profile_hours_in_gaps": (jobs.profile_hours_in_gaps, gaps.PROFILE_HOURS_IN_GAPS_SQL),
    "fill_gaps": (jobs.fill_gaps, gaps.FILL_GAPS_SQL),
    "gap_fill_coverage": (jobs.gap_fill_coverage, gaps.GAP_FILL_COVERAGE_SQL),
    "gap_length_histogram": (jobs.gap_length_histogram, gaps.GAP_LENGTH_HISTOGRAM_SQL),
    "check_no_duplicates": (jobs.check_no_duplicates, gaps.CHECK_NO_DUPLICATES_SQL),
    "build_gap_filled_series": (jobs.build_gap_filled_series,
                                gaps.BUILD_GAP_FILLED_SERIES_SQL),
    "compact_timeseries": (jobs.compact_timeseries, series.COMPACT_TIMESERIES_SQL),
    "compact_changed_days": (jobs.compact_changed_days, series.COMPACT_TIMESERIES_SQL),
    "linear_midpoints": (jobs.linear_midpoints, series.LINEAR_MIDPOINTS_SQL),
    "serve_fleet_halfhourly": (jobs.serve_fleet_halfhourly, series.SERVE_FLEET_HALFHOURLY_SQL),
    "serve_meter_halfhourly": (jobs.serve_meter_halfhourly, series.SERVE_METER_HALFHOURLY_SQL),
    "gap_counts": (jobs.gap_counts, series.GAP_COUNTS_SQL),
    "gappiest_meters": (jobs.gappiest_meters, series.GAPPIEST_METERS_SQL),
    "fleet_halfhourly_total": (jobs.fleet_halfhourly_total, series.FLEET_HALFHOURLY_TOTAL_SQL),
    "synthetic_share_by_meter": (jobs.synthetic_share_by_meter,
                                 series.SYNTHETIC_SHARE_BY_METER_SQL),
    "superseded_fills": (jobs.superseded_fills, series.SUPERSEDED_FILLS_SQL),
    "check_series_gapless": (jobs.check_series_gapless, series.CHECK_SERIES_GAPLESS_SQL),
    "append_timeseries_run": (jobs.append_timeseries_run, series.APPEND_TIMESERIES_RUN_SQL),
    "quality_suite": (jobs.quality_suite, series.QUALITY_SUITE_SQL),
    "meter_series": (jobs.meter_series, series.METER_SERIES_SQL),
    "derive_devices": (jobs.derive_devices, devices.DERIVE_DEVICES_SQL),
    "device_names": (jobs.device_names, devices.DEVICE_NAMES_SQL),
    "to_measurements": (jobs.to_measurements, devices.TO_MEASUREMENTS_SQL),
    "insert_new_devices": (jobs.insert_new_devices, devices.INSERT_NEW_DEVICES_SQL),
    "series_by_device_name": (jobs.series_by_device_name, devices.SERIES_BY_DEVICE_NAME_SQL),
    "serve_device_halfhourly_by_name": (jobs.serve_device_halfhourly_by_name,
                                        devices.SERVE_DEVICE_HALFHOURLY_BY_NAME_SQL),
    "load_normalized_layout": (jobs.load_normalized_layout, devices.LOAD_NORMALIZED_LAYOUT_SQL),
    "check_constraints": (jobs.check_constraints, devices.CHECK_CONSTRAINTS_SQL),
    "storage_report": (jobs.storage_report, reports.STORAGE_REPORT_SQL),
    "load_summary": (jobs.load_summary, reports.LOAD_SUMMARY_SQL),
    "load_summary_by_year": (jobs.load_summary_by_year, reports.LOAD_SUMMARY_BY_YEAR_SQL),
    "latency_density": (jobs.latency_density, reports.LATENCY_DENSITY_SQL),
    "daily_energy_from_readings": (jobs.daily_energy_from_readings,
                                   reports.DAILY_ENERGY_FROM_READINGS_SQL),
    "meter_coverage": (jobs.meter_coverage, reports.METER_COVERAGE_SQL),
    "read_store_years": (jobs.read_store_years, reports.READ_STORE_YEARS_SQL),
    "load_store_readings": (jobs.load_store_readings, reports.LOAD_STORE_READINGS_SQL),
    "check_not_null": (jobs.check_not_null, checks.CHECK_NOT_NULL_SQL),
    "off_grid_readings": (jobs.off_grid_readings, checks.OFF_GRID_READINGS_SQL),
    "readings_key_conflicts": (jobs.readings_key_conflicts, checks.READINGS_KEY_CONFLICTS_SQL),
    "check_profile_gapless": (jobs.check_profile_gapless, checks.CHECK_PROFILE_GAPLESS_SQL),
    "run_pipeline": (jobs.run_pipeline, pipeline.RUN_PIPELINE_SQL),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, tables, name):
    job, sql = CASES[name]
    assert_frames_match(job(spark, tables), duck(tables).execute(sql).df())


@pytest.mark.parametrize("name", ["find_gaps", "fill_gaps", "build_gap_filled_series",
                                  "serve_fleet_halfhourly", "quality_suite"])
def test_larger_scale(spark, sf001, name):
    job, sql = CASES[name]
    assert_frames_match(job(spark, sf001), duck(sf001).execute(sql).df())
