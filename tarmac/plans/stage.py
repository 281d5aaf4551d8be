"""The stage chain over landed tables, built once per run as lazy plans.

``StagePlan`` names each intermediate of the run (validated, cleaned,
weather, airports, flight rows) so jobs and reports share one definition and
one ``as_of``. Nothing is computed until an action runs.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import airports as airports_ops
from tarmac.operators import cleaning, enrichment, metrics, validation, weather
from tarmac.session import DEFAULT_AS_OF, LOCAL_TZ, configure, parse_as_of
from tarmac.sources.airports_csv import parse_airport_lines
from tarmac.sources.tables import read_source


@dataclass
class StagePlan:
    """Raw tables in, stage tables and flight rows out."""

    departures_raw: DataFrame
    weather_raw: DataFrame
    airport_lines: DataFrame | None
    as_of: dt.datetime
    local_tz: str = LOCAL_TZ
    airports_parsed: DataFrame | None = None
    stored_cleaned: DataFrame | None = None
    stored_weather: DataFrame | None = None
    stored_airports: DataFrame | None = None
    tagged: DataFrame | None = None
    landings: DataFrame | None = None

    @classmethod
    def from_sources(
        cls, spark: SparkSession, source_dir: str, as_of: str | dt.datetime | None = DEFAULT_AS_OF
    ) -> "StagePlan":
        configure(spark)
        return cls(
            departures_raw=read_source(spark, source_dir, "departures_raw"),
            weather_raw=read_source(spark, source_dir, "weather_raw"),
            airport_lines=read_source(spark, source_dir, "airport_lines"),
            as_of=parse_as_of(as_of),
        )

    @classmethod
    def from_warehouse(
        cls, spark: SparkSession, root: str, as_of: str | dt.datetime | None = DEFAULT_AS_OF
    ) -> "StagePlan":
        """Start from the stage tables a refresh stored under ``root``.

        Reports then read stored, column-pruned stage tables instead of
        re-running validation, imputation and weather cleaning.
        """
        from tarmac.plans.warehouse import Warehouse

        configure(spark)
        wh = Warehouse(spark, root)
        return cls(
            departures_raw=wh.read("raw.flights_raw"),
            weather_raw=wh.read("raw.weather_raw"),
            airport_lines=None,
            airports_parsed=wh.read("raw.airports"),
            as_of=parse_as_of(as_of),
            stored_cleaned=wh.read("stage.flights_cleaned"),
            stored_weather=wh.read("stage.weather_cleaned"),
            stored_airports=wh.read("stage.airports_cleaned"),
        )

    @cached_property
    def validated(self) -> DataFrame:
        if self.tagged is not None:
            return validation.validated_from_tagged(self.tagged, self.as_of)
        if self.landings is not None:
            return validation.validated_at(self.landings, self.as_of, self.local_tz)
        return validation.validated_departures(self.departures_raw, self.as_of, self.local_tz)

    @cached_property
    def cleaned_marked(self) -> DataFrame:
        return cleaning.cleaned_with_imputation(self.validated, self.as_of, self.local_tz)

    @cached_property
    def cleaned(self) -> DataFrame:
        if self.stored_cleaned is not None:
            return self.stored_cleaned.select(*cleaning.CLEANED_COLUMNS)
        return self.cleaned_marked.select(*cleaning.CLEANED_COLUMNS)

    @cached_property
    def weather(self) -> DataFrame:
        if self.stored_weather is not None:
            return self.stored_weather.select(*weather.WEATHER_CLEANED_COLUMNS)
        return weather.cleaned_weather(self.weather_raw, self.as_of)

    @cached_property
    def raw_airports(self) -> DataFrame:
        if self.airports_parsed is not None:
            return self.airports_parsed
        return parse_airport_lines(self.airport_lines)

    @cached_property
    def airports(self) -> DataFrame:
        if self.stored_airports is not None:
            return self.stored_airports.select(*airports_ops.AIRPORTS_CLEANED_COLUMNS)
        return airports_ops.cleaned_airports(self.raw_airports, self.as_of)

    @cached_property
    def flights(self) -> DataFrame:
        """Flight rows behind the gold table (departures + weather + airport name)."""
        return enrichment.flight_rows(self.cleaned, self.weather, self.airports)

    @cached_property
    def with_weather(self) -> DataFrame:
        return enrichment.departures_with_weather(self.cleaned, self.weather)

    @cached_property
    def enriched(self) -> DataFrame:
        return enrichment.departures_enriched(self.with_weather, self.raw_airports)

    @cached_property
    def gold(self) -> DataFrame:
        return metrics.daily_metrics(self.flights)
