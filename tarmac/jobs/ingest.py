"""Ingest jobs: landed responses and files into raw-layer rows."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tarmac.session import DEFAULT_AS_OF, configure, parse_as_of
from tarmac.sources import departures_json, refetch, weather_json
from tarmac.sources.tables import read_source

AsOf = str | dt.datetime | None


def departures_json_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed departure responses flattened into the 13 raw columns."""
    configure(spark)
    return departures_json.departures_from_payloads(read_source(spark, source_dir, "departure_payloads"))


def departure_payload_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Departure responses and records that cannot give a raw row, with the reason."""
    configure(spark)
    return departures_json.departure_payload_faults(
        read_source(spark, source_dir, "departure_payloads")
    )


def departures_extract_window(
    spark: SparkSession,
    source_dir: str,
    as_of: AsOf = DEFAULT_AS_OF,
    airports: Sequence[str] | None = None,
    days_back: int = 30,
    end_offset: int = 4,
) -> DataFrame:
    """Raw departures from the requested origins dated 30 to 4 days before the run."""
    configure(spark)
    raw = read_source(spark, source_dir, "departures_raw")
    codes = airports if airports is not None else read_source(spark, source_dir, "stations").select("iata")
    return departures_json.extract_window(
        raw, codes, parse_as_of(as_of).date(), days_back, end_offset
    )


def weather_json_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed weather responses expanded into hourly rows."""
    configure(spark)
    return weather_json.hourly_weather_from_payloads(read_source(spark, source_dir, "weather_payloads"))


def weather_payload_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weather responses that give no or incomplete hourly rows, with the reason."""
    configure(spark)
    return weather_json.weather_payload_faults(read_source(spark, source_dir, "weather_payloads"))


def weather_station_days(
    spark: SparkSession, source_dir: str, as_of: AsOf = DEFAULT_AS_OF, days_back: int = 31
) -> DataFrame:
    """Hourly weather for every station over the last 31 days."""
    configure(spark)
    return weather_json.station_day_weather(
        read_source(spark, source_dir, "stations"),
        read_source(spark, source_dir, "weather_payloads"),
        parse_as_of(as_of).date(),
        days_back,
    )


def refetch_plan(spark: SparkSession, source_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Station days whose departures or weather must be requested again."""
    configure(spark)
    tables = [read_source(spark, source_dir, t) for t in ("stations", "departure_payloads", "weather_payloads")]
    return refetch.refetch_plan(*tables, parse_as_of(as_of))
