"""Incremental ingest of newly landed responses."""

from tarmac.streaming.ingest import (
    DEPARTURE_PAYLOADS_SCHEMA,
    WEATHER_PAYLOADS_SCHEMA,
    ingest_departures,
    ingest_weather,
)

__all__ = [
    "DEPARTURE_PAYLOADS_SCHEMA",
    "WEATHER_PAYLOADS_SCHEMA",
    "ingest_departures",
    "ingest_weather",
]
