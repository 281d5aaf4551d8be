"""Job names for the command line, each mapped to its function."""

from __future__ import annotations

from tarmac.jobs import checks, ingest, models, pipeline, publish, reports, stage

JOBS = {
    **{n: getattr(stage, n) for n in (
        "daily_metrics", "departures_validated", "departures_cleaned", "weather_cleaned",
        "airports_csv_parse", "airports_cleaned", "departures_with_weather",
        "departures_enriched", "departures_quarantine", "imputed_departures",
        "cancelled_departures", "route_median_delay",
    )},
    **{n: getattr(reports, n) for n in (
        "delay_by_local_hour", "on_time_rolling_7d", "airline_delay_rank",
        "weekend_performance", "delay_breakdown", "peak_delay_days", "on_time_trend",
        "weather_delay_impact", "weather_delay_correlation", "daily_weather_summary",
        "day_night_performance", "delay_by_weekday", "weather_impact_scores",
        "metrics_filtered", "extreme_weather_departures", "daily_flight_counts",
        "delay_by_airline", "flights_per_airport_day", "top_delayed_routes",
        "route_delay_stats", "route_delay_percentiles_approx", "distinct_routes_approx",
        "delay_histogram", "hourly_departure_load", "departures_per_airport_cap",
        "unknown_airport_codes", "route_delay_trend", "airline_punctuality_ranking",
        "delay_by_destination", "delay_propagation", "weather_disruption_episodes",
        "dashboard_refresh",
    )},
    **{n: getattr(checks, n) for n in (
        "check_airline_not_null", "check_schema", "check_freshness", "check_not_empty",
        "check_excessive_delays", "check_key_constraints", "table_profiles",
        "metrics_reconciliation", "airline_name_conflicts", "late_departure_days",
        "flight_status_comparison", "weather_latest_per_hour", "extreme_weather_hours",
        "weather_hour_gaps", "weather_station_coverage", "departures_validation_report",
        "departures_validation_by_day", "table_previews",
    )},
    **{n: getattr(ingest, n) for n in (
        "departures_json_ingest", "departure_payload_quarantine", "departures_extract_window",
        "weather_json_ingest", "weather_payload_quarantine", "weather_station_days",
        "refetch_plan",
    )},
    **{n: getattr(models, n) for n in ("delay_weather_regression", "on_time_risk_model")},
    **{n: getattr(pipeline, n) for n in (
        "layer_tables_create", "raw_layer_load", "full_refresh", "metrics_backfill",
        "metrics_history", "selective_rerun", "landing_to_gold_incremental",
        "departures_merge", "departure_versions", "departures_incremental_ingest", "weather_incremental_ingest",
    )},
    # These also store their result as a warehouse table or log counts, and so replace the jobs above.
    **{n: getattr(publish, n) for n in (
        "daily_metrics", "departures_validated", "departures_cleaned",
        "departures_quarantine", "weather_cleaned", "weather_latest_per_hour",
        "airports_csv_parse", "airports_cleaned", "departures_with_weather",
        "departures_enriched", "daily_flight_counts", "delay_by_airline",
        "flights_per_airport_day", "top_delayed_routes", "weather_impact_scores",
        "extreme_weather_departures", "departure_payload_quarantine",
        "departures_json_ingest", "weather_json_ingest", "table_profiles",
        "airline_directory",
    )},
}
