"""Each job with a plain SQL statement returns the same rows as DuckDB running it."""

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pytest

from roadcast.plans import (
    feature_jobs,
    feature_sql,
    incident_jobs,
    profile_jobs,
    profile_sql,
    speed_jobs,
    speed_sql,
    weather_jobs,
    weather_sql,
)

CASES = {
    "parsed_speed_lines": (speed_jobs.parsed_speed_lines, speed_sql.PARSED_SPEED_LINES_SQL),
    "speed_line_rejects": (speed_jobs.speed_line_rejects, speed_sql.SPEED_LINE_REJECTS_SQL),
    "speed_export_quality": (speed_jobs.speed_export_quality, speed_sql.SPEED_EXPORT_QUALITY_SQL),
    "hourly_speeds_long": (speed_jobs.hourly_speeds_long, speed_sql.HOURLY_SPEEDS_LONG_SQL),
    "hourly_speeds_wall_clock": (speed_jobs.hourly_speeds_wall_clock, speed_sql.HOURLY_SPEEDS_WALL_CLOCK_SQL),
    "daily_mean_speed": (speed_jobs.daily_mean_speed, speed_sql.DAILY_MEAN_SPEED_SQL),
    "matched_segments": (speed_jobs.matched_segments, speed_sql.MATCHED_SEGMENTS_SQL),
    "first_n_segments": (speed_jobs.first_n_segments, speed_sql.FIRST_N_SEGMENTS_SQL),
    "segment_list_entries": (speed_jobs.segment_list_entries, speed_sql.SEGMENT_LIST_ENTRIES_SQL),
    "listed_segment_coverage": (speed_jobs.listed_segment_coverage, speed_sql.LISTED_SEGMENT_COVERAGE_SQL),
    "daily_speed_panel": (speed_jobs.daily_speed_panel, speed_sql.DAILY_SPEED_PANEL_SQL),
    "series_cv": (speed_jobs.series_cv, speed_sql.SERIES_CV_SQL),
    "flat_series_screen": (speed_jobs.flat_series_screen, speed_sql.FLAT_SERIES_SCREEN_SQL),
    "forecast_frame": (speed_jobs.forecast_frame, speed_sql.FORECAST_FRAME_SQL),
    "weekday_trend_forecast": (speed_jobs.weekday_trend_forecast, speed_sql.WEEKDAY_TREND_FORECAST_SQL),
    "weekday_trend_scores": (speed_jobs.weekday_trend_scores, speed_sql.WEEKDAY_TREND_SCORES_SQL),
    "weekday_trend_scores_propagate": (speed_jobs.weekday_trend_scores_propagate,
                                       speed_sql.WEEKDAY_TREND_SCORES_PROPAGATE_SQL),
    "weekday_trend_error_histogram": (speed_jobs.weekday_trend_error_histogram,
                                      speed_sql.WEEKDAY_TREND_ERROR_HISTOGRAM_SQL),
    "speed_extract_validation": (speed_jobs.speed_extract_validation, feature_sql.SPEED_EXTRACT_VALIDATION_SQL),
    "extract_daily_panel": (speed_jobs.extract_daily_panel, feature_sql.EXTRACT_DAILY_PANEL_SQL),
    "clean_weather_reports": (weather_jobs.clean_weather_reports, weather_sql.CLEAN_WEATHER_REPORTS_SQL),
    "weather_report_rejects": (weather_jobs.weather_report_rejects, weather_sql.WEATHER_REPORT_REJECTS_SQL),
    "hourly_weather": (weather_jobs.hourly_weather, weather_sql.HOURLY_WEATHER_SQL),
    "hourly_weather_readback": (weather_jobs.hourly_weather_readback, weather_sql.HOURLY_WEATHER_SQL),
    "hourly_weather_filled": (weather_jobs.hourly_weather_filled, weather_sql.HOURLY_WEATHER_FILLED_SQL),
    "daily_weather_covariates": (weather_jobs.daily_weather_covariates, weather_sql.DAILY_WEATHER_COVARIATES_SQL),
    "daily_crash_counts": (incident_jobs.daily_crash_counts, weather_sql.DAILY_CRASH_COUNTS_SQL),
    "incident_date_rejects": (incident_jobs.incident_date_rejects, weather_sql.INCIDENT_DATE_REJECTS_SQL),
    "daily_counts_readback": (incident_jobs.daily_counts_readback, weather_sql.DAILY_CRASH_COUNTS_SQL),
    "daily_covariates": (feature_jobs.daily_covariates, weather_sql.DAILY_COVARIATES_SQL),
    "daily_feature_panel": (feature_jobs.daily_feature_panel, feature_sql.DAILY_FEATURE_PANEL_SQL),
    "segment_weekly_profile": (profile_jobs.segment_weekly_profile, profile_sql.SEGMENT_WEEKLY_PROFILE_SQL),
    "segment_daily_crashes": (profile_jobs.segment_daily_crashes, profile_sql.SEGMENT_DAILY_CRASHES_SQL),
    "segment_crash_speed": (profile_jobs.segment_crash_speed, profile_sql.SEGMENT_CRASH_SPEED_SQL),
}

TABLES = ["speed_exports", "segment_lists", "weather_reports", "incidents", "model_grid"]


def norm(v, digits=6):
    if isinstance(v, float):
        return None if math.isnan(v) else (round(v, digits) if digits is not None else v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat(sep=" ") if isinstance(v, dt.datetime) else v.isoformat()
    return v


def bag(rows):
    return Counter(tuple(norm(x) for x in r) for r in rows)


def exact_part(row):
    return tuple(v for v in row if not isinstance(v, float))


def close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(got, want):
    """Equal as multisets, floats compared with a relative tolerance."""
    a, b = bag(got), bag(want)
    if a == b:
        return True
    groups = {}
    for row in [tuple(norm(x, None) for x in r) for r in got]:
        groups.setdefault(exact_part(row), [[], []])[0].append(row)
    for row in [tuple(norm(x, None) for x in r) for r in want]:
        groups.setdefault(exact_part(row), [[], []])[1].append(row)
    for g, w in groups.values():
        if len(g) != len(w):
            return False
        key = lambda r: tuple((v is None, v if v is not None else 0) if not isinstance(v, tuple) else (False, 0) for v in r)
        if not all(close(x, y) for x, y in zip(sorted(g, key=key), sorted(w, key=key))):
            return False
    return True


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_dir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, tables_dir, name):
    job, sql = CASES[name]
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    want = con.sql(sql)
    cols = want.columns
    got = job(spark, tables_dir).select(*cols).collect()
    assert same_rows(got, want.fetchall())
