"""Every job with reference SQL must return exactly the SQL's rows.

The reference SQL runs in DuckDB over the same Parquet tables, registered as
views under their table names.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from tarmac.jobs import checks, ingest, publish, reports, stage
from tarmac.operators import quality_sql, reports_sql, stage_sql
from tarmac.sources import ingest_sql

TABLES = ["departures_raw", "departure_payloads", "weather_raw", "weather_payloads", "stations", "airport_lines"]

PAIRS = {
    "daily_metrics": (stage.daily_metrics, stage_sql.DAILY_METRICS_SQL),
    "departures_validated": (stage.departures_validated, stage_sql.DEPARTURES_VALIDATED_SQL),
    "departures_quarantine": (stage.departures_quarantine, stage_sql.DEPARTURES_QUARANTINE_SQL),
    "departures_cleaned": (stage.departures_cleaned, stage_sql.DEPARTURES_CLEANED_SQL),
    "weather_cleaned": (stage.weather_cleaned, stage_sql.WEATHER_CLEANED_SQL),
    "airports_csv_parse": (stage.airports_csv_parse, stage_sql.AIRPORTS_CSV_PARSE_SQL),
    "airports_cleaned": (stage.airports_cleaned, stage_sql.AIRPORTS_CLEANED_SQL),
    "route_median_delay": (stage.route_median_delay, stage_sql.ROUTE_MEDIAN_DELAY_SQL),
    "imputed_departures": (stage.imputed_departures, stage_sql.IMPUTED_DEPARTURES_SQL),
    "cancelled_departures": (stage.cancelled_departures, stage_sql.CANCELLED_DEPARTURES_SQL),
    "departures_with_weather": (stage.departures_with_weather, stage_sql.DEPARTURES_WITH_WEATHER_SQL),
    "delay_by_local_hour": (reports.delay_by_local_hour, reports_sql.DELAY_BY_LOCAL_HOUR_SQL),
    "weekend_performance": (reports.weekend_performance, reports_sql.WEEKEND_PERFORMANCE_SQL),
    "delay_by_weekday": (reports.delay_by_weekday, reports_sql.DELAY_BY_WEEKDAY_SQL),
    "day_night_performance": (reports.day_night_performance, reports_sql.DAY_NIGHT_PERFORMANCE_SQL),
    "weather_delay_impact": (reports.weather_delay_impact, reports_sql.WEATHER_DELAY_IMPACT_SQL),
    "daily_weather_summary": (reports.daily_weather_summary, reports_sql.DAILY_WEATHER_SUMMARY_SQL),
    "weather_impact_scores": (reports.weather_impact_scores, reports_sql.WEATHER_IMPACT_SCORES_SQL),
    "airline_delay_rank": (reports.airline_delay_rank, reports_sql.AIRLINE_DELAY_RANK_SQL),
    "on_time_rolling_7d": (reports.on_time_rolling_7d, reports_sql.ON_TIME_ROLLING_7D_SQL),
    "delay_breakdown": (reports.delay_breakdown, reports_sql.DELAY_BREAKDOWN_SQL),
    "on_time_trend": (reports.on_time_trend, reports_sql.ON_TIME_TREND_SQL),
    "peak_delay_days": (reports.peak_delay_days, reports_sql.PEAK_DELAY_DAYS_SQL),
    "metrics_filtered": (reports.metrics_filtered, reports_sql.METRICS_FILTERED_SQL),
    "metrics_reconciliation": (checks.metrics_reconciliation, reports_sql.METRICS_RECONCILIATION_SQL),
    "weather_delay_correlation": (reports.weather_delay_correlation, reports_sql.WEATHER_DELAY_CORRELATION_SQL),
    "extreme_weather_departures": (reports.extreme_weather_departures, reports_sql.EXTREME_WEATHER_DEPARTURES_SQL),
    "daily_flight_counts": (reports.daily_flight_counts, reports_sql.DAILY_FLIGHT_COUNTS_SQL),
    "delay_by_airline": (reports.delay_by_airline, reports_sql.DELAY_BY_AIRLINE_SQL),
    "flights_per_airport_day": (reports.flights_per_airport_day, reports_sql.FLIGHTS_PER_AIRPORT_DAY_SQL),
    "top_delayed_routes": (reports.top_delayed_routes, reports_sql.TOP_DELAYED_ROUTES_SQL),
    "route_delay_stats": (reports.route_delay_stats, reports_sql.ROUTE_DELAY_STATS_SQL),
    "report_cube": (publish.report_cube, reports_sql.REPORT_CUBE_SQL),
    "delay_histogram": (reports.delay_histogram, reports_sql.DELAY_HISTOGRAM_SQL),
    "hourly_departure_load": (reports.hourly_departure_load, reports_sql.HOURLY_DEPARTURE_LOAD_SQL),
    "departures_per_airport_cap": (reports.departures_per_airport_cap, reports_sql.DEPARTURES_PER_AIRPORT_CAP_SQL),
    "unknown_airport_codes": (reports.unknown_airport_codes, reports_sql.UNKNOWN_AIRPORT_CODES_SQL),
    "flight_status_comparison": (checks.flight_status_comparison, reports_sql.FLIGHT_STATUS_COMPARISON_SQL),
    "check_airline_not_null": (checks.check_airline_not_null, reports_sql.CHECK_AIRLINE_NOT_NULL_SQL),
    "check_not_empty": (checks.check_not_empty, reports_sql.CHECK_NOT_EMPTY_SQL),
    "check_excessive_delays": (checks.check_excessive_delays, reports_sql.CHECK_EXCESSIVE_DELAYS_SQL),
    "check_freshness": (checks.check_freshness, reports_sql.CHECK_FRESHNESS_SQL),
    "check_key_constraints": (checks.check_key_constraints, quality_sql.CHECK_KEY_CONSTRAINTS_SQL),
    "airline_directory": (publish.airline_directory, quality_sql.AIRLINE_DIRECTORY_SQL),
    "airline_name_conflicts": (checks.airline_name_conflicts, quality_sql.AIRLINE_NAME_CONFLICTS_SQL),
    "late_departure_days": (checks.late_departure_days, quality_sql.LATE_DEPARTURE_DAYS_SQL),
    "weather_latest_per_hour": (checks.weather_latest_per_hour, quality_sql.WEATHER_LATEST_PER_HOUR_SQL),
    "extreme_weather_hours": (checks.extreme_weather_hours, quality_sql.EXTREME_WEATHER_HOURS_SQL),
    "weather_hour_gaps": (checks.weather_hour_gaps, quality_sql.WEATHER_HOUR_GAPS_SQL),
    "check_schema": (checks.check_schema, quality_sql.CHECK_SCHEMA_SQL),
    "departures_json_ingest": (ingest.departures_json_ingest, ingest_sql.DEPARTURES_JSON_INGEST_SQL),
    "departure_payload_quarantine": (
        ingest.departure_payload_quarantine,
        ingest_sql.DEPARTURE_PAYLOAD_QUARANTINE_SQL,
    ),
    "weather_json_ingest": (ingest.weather_json_ingest, ingest_sql.WEATHER_JSON_INGEST_SQL),
    "weather_station_days": (ingest.weather_station_days, ingest_sql.WEATHER_STATION_DAYS_SQL),
    "weather_payload_quarantine": (ingest.weather_payload_quarantine, ingest_sql.WEATHER_PAYLOAD_QUARANTINE_SQL),
    "departures_extract_window": (ingest.departures_extract_window, ingest_sql.DEPARTURES_EXTRACT_WINDOW_SQL),
    "route_delay_trend": (reports.route_delay_trend, reports_sql.ROUTE_DELAY_TREND_SQL),
    "airline_punctuality_ranking": (
        reports.airline_punctuality_ranking,
        reports_sql.AIRLINE_PUNCTUALITY_RANKING_SQL,
    ),
    "weather_station_coverage": (checks.weather_station_coverage, quality_sql.WEATHER_STATION_COVERAGE_SQL),
    "departures_validation_by_day": (
        checks.departures_validation_by_day,
        quality_sql.DEPARTURES_VALIDATION_BY_DAY_SQL,
    ),
}
# Jobs also checked on the table copy with nulls, repeated rows and keys.
ODD_CHECKED = [
    "daily_metrics",
    "departures_validated",
    "departures_quarantine",
    "weather_cleaned",
    "airports_csv_parse",
    "departures_with_weather",
    "delay_breakdown",
    "report_cube",
    "airline_directory",
    "route_delay_stats",
    "weather_latest_per_hour",
    "check_key_constraints",
]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def _duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(folder, t)}.parquet'")
    return con


def _compare(spark, folder, name):
    job, sql = PAIRS[name]
    got = job(spark, folder)
    cur = _duck(folder).execute(sql)
    assert got.columns == [c[0] for c in cur.description]
    assert _rows(got.collect()) == _rows(cur.fetchall())


@pytest.mark.parametrize("name", list(PAIRS))
def test_job_matches_reference_sql(spark, small_dir, name):
    _compare(spark, small_dir, name)


@pytest.mark.parametrize("name", ODD_CHECKED)
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    _compare(spark, odd_dir, name)
