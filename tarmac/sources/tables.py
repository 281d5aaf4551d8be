"""Landed tables stored as Parquet, one folder or file per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Landed inputs and their declared schemas (read without inference).
SOURCE_SCHEMAS = {
    "departures_raw": (
        "flight_number STRING, flight_date STRING, icao24 STRING, est_departure_icao STRING, "
        "est_arrival_icao STRING, scheduled_time STRING, estimated_time STRING, "
        "actual_time STRING, airline STRING, airline_icao STRING, airline_iata STRING, "
        "created_at TIMESTAMP, source_timestamp STRING"
    ),
    "departure_payloads": (
        "response_id BIGINT, airport_code STRING, date_from DATE, date_to DATE, "
        "fetched_at TIMESTAMP, body STRING"
    ),
    "weather_raw": (
        "timestamp TIMESTAMP_NTZ, temperature DOUBLE, wind_speed DOUBLE, precipitation DOUBLE, "
        "lat DOUBLE, lon DOUBLE, created_at TIMESTAMP, source_timestamp STRING, iata STRING"
    ),
    "weather_payloads": (
        "fetch_id BIGINT, lat DOUBLE, lon DOUBLE, day DATE, fetched_at TIMESTAMP, payload STRING"
    ),
    "stations": "iata STRING, lat DOUBLE, lon DOUBLE",
    "airport_lines": "line_no BIGINT, line STRING",
    "aircraft_assignments": (
        "assignment_id BIGINT, flight_number STRING, flight_date DATE, registration STRING, "
        "recorded_at TIMESTAMP"
    ),
}
SOURCE_TABLES = tuple(SOURCE_SCHEMAS)


def source_path(source_dir: str, name: str) -> str:
    """Path of table ``name`` under ``source_dir`` (``name.parquet``)."""
    return os.path.join(source_dir, f"{name}.parquet")


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Lazily scan a landed Parquet table with its declared schema; filters and
    projections push down. Tables without a declared schema are inferred."""
    reader = spark.read
    if name in SOURCE_SCHEMAS:
        reader = reader.schema(SOURCE_SCHEMAS[name])
    return reader.parquet(source_path(source_dir, name))
