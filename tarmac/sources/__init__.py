"""Readers and parsers for landed data: Parquet tables, JSON responses, CSV lines."""

from tarmac.sources.airports_csv import AIRPORT_COLUMNS, parse_airport_lines, read_airport_file
from tarmac.sources.departures_json import (
    departure_payload_faults,
    departures_from_payloads,
    extract_window,
)
from tarmac.sources.jdbc import read_jdbc_table, write_jdbc_table
from tarmac.sources.tables import SOURCE_SCHEMAS, read_source
from tarmac.sources.weather_json import (
    hourly_weather_from_payloads,
    station_day_weather,
    weather_payload_faults,
)

__all__ = [
    "AIRPORT_COLUMNS",
    "departure_payload_faults",
    "departures_from_payloads",
    "extract_window",
    "hourly_weather_from_payloads",
    "parse_airport_lines",
    "read_airport_file",
    "read_jdbc_table",
    "read_source",
    "SOURCE_SCHEMAS",
    "station_day_weather",
    "weather_payload_faults",
    "write_jdbc_table",
]
