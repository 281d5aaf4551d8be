"""Data-quality jobs over the raw and stage tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import quality as Q
from tarmac.operators import weather as W
from tarmac.plans.stage import StagePlan
from tarmac.session import DEFAULT_AS_OF, configure
from tarmac.sources.tables import read_source

AsOf = str | dt.datetime | None


def _plan(spark: SparkSession, source_dir: str, as_of: AsOf) -> StagePlan:
    return StagePlan.from_sources(spark, source_dir, as_of)


def check_airline_not_null(spark: SparkSession, source_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """No stage departure lacks an airline IATA code."""
    return Q.check_airline_not_null(_plan(spark, source_dir, as_of).cleaned)


def check_schema(
    spark: SparkSession, source_dir: str, as_of: AsOf = DEFAULT_AS_OF, allow_extra: bool = False
) -> DataFrame:
    """The stage departures table has exactly the expected columns."""
    cleaned = _plan(spark, source_dir, as_of).cleaned
    return Q.check_schema(spark, cleaned.columns, allow_extra=allow_extra)


def check_freshness(
    spark: SparkSession,
    source_dir: str,
    as_of: AsOf = DEFAULT_AS_OF,
    max_age: dt.timedelta = dt.timedelta(hours=24),
) -> DataFrame:
    """The latest scheduled departure is no older than ``max_age``."""
    p = _plan(spark, source_dir, as_of)
    return Q.check_freshness(p.cleaned, p.as_of, max_age)


def check_not_empty(spark: SparkSession, source_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """The stage departures table has a row."""
    return Q.check_not_empty(_plan(spark, source_dir, as_of).cleaned)


def check_excessive_delays(spark: SparkSession, source_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """No stage departure left more than a day late."""
    return Q.check_excessive_delays(_plan(spark, source_dir, as_of).cleaned)


def check_key_constraints(spark: SparkSession, source_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Breaches of the declared keys of airports, departures and weather."""
    p = _plan(spark, source_dir, as_of)
    parts = [
        Q.key_breaches(p.raw_airports, "airports", ["iata_code"]),
        Q.key_breaches(p.raw_airports, "airports", ["icao"]),
        Q.key_breaches(p.departures_raw, "departures", ["flight_number", "flight_date"]),
        Q.key_breaches(p.weather_raw, "weather", ["timestamp", "lat", "lon"]),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def table_profiles(spark: SparkSession, source_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Row counts and column lists of the raw and stage tables of a run."""
    p = _plan(spark, source_dir, as_of)
    tables = {
        "departures_raw": p.departures_raw,
        "weather_raw": p.weather_raw,
        "airports_raw": p.raw_airports,
        "departures_cleaned": p.cleaned,
        "weather_cleaned": p.weather,
        "airports_cleaned": p.airports,
        "departures_enriched": p.enriched,
    }
    out = None
    for name, df in tables.items():
        part = Q.table_profile(df, name)
        out = part if out is None else out.unionByName(part)
    return out


def table_previews(spark: SparkSession, source_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """The first five rows of each raw and stage table, ordered by its first
    columns, as (table_name, position, row as JSON text)."""
    p = _plan(spark, source_dir, as_of)
    tables = {
        "departures_raw": p.departures_raw,
        "weather_raw": p.weather_raw,
        "airports_raw": p.raw_airports,
        "departures_cleaned": p.cleaned,
        "weather_cleaned": p.weather,
        "airports_cleaned": p.airports,
        "departures_enriched": p.enriched,
    }
    out = None
    for name, df in tables.items():
        part = Q.table_preview_rows(df, name)
        out = part if out is None else out.unionByName(part)
    return out


def metrics_reconciliation(spark: SparkSession, source_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Gold totals add up to the flight rows and stage departures per day."""
    p = _plan(spark, source_dir, as_of)
    from tarmac.operators.metrics import daily_metrics_unsorted

    return Q.metrics_reconciliation(daily_metrics_unsorted(p.flights), p.flights, p.cleaned)


def airline_name_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Airline codes carrying more than one name in raw departures."""
    configure(spark)
    return Q.airline_name_conflicts(read_source(spark, source_dir, "departures_raw"))


def late_departure_days(spark: SparkSession, source_dir: str, cutoff_hours: float = 72) -> DataFrame:
    """UTC days with departures that landed after the cutoff (need a backfill)."""
    configure(spark)
    return Q.late_departure_days(read_source(spark, source_dir, "departures_raw"), cutoff_hours)


def flight_status_comparison(spark: SparkSession, source_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Completed, cancelled, pending and imputed departures per UTC day."""
    p = _plan(spark, source_dir, as_of)
    return Q.flight_status_comparison(p.validated, p.cleaned_marked, p.as_of)


def weather_latest_per_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest reading per station and hour, with the number of loads."""
    configure(spark)
    return W.weather_latest_per_hour(read_source(spark, source_dir, "weather_raw"))


def extreme_weather_hours(spark: SparkSession, source_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Hours of extreme weather per station and UTC day."""
    return W.extreme_weather_hours(_plan(spark, source_dir, as_of).weather)


def weather_hour_gaps(
    spark: SparkSession,
    source_dir: str,
    first_hour: dt.datetime = dt.datetime(2025, 3, 1, 0),
    last_hour: dt.datetime = dt.datetime(2025, 4, 11, 23),
) -> DataFrame:
    """Station hours without any weather row in the covered period."""
    configure(spark)
    return W.weather_hour_gaps(
        read_source(spark, source_dir, "stations"),
        read_source(spark, source_dir, "weather_raw"),
        first_hour,
        last_hour,
    )


def weather_station_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours with a (complete) reading per station and UTC day."""
    configure(spark)
    return W.weather_station_coverage(read_source(spark, source_dir, "weather_raw"))


def departures_validation_report(
    spark: SparkSession, source_dir: str, as_of: AsOf = DEFAULT_AS_OF
) -> DataFrame:
    """Where every raw departure went: rejected per rule, repeat or kept."""
    from tarmac.operators.validation import validation_report

    p = _plan(spark, source_dir, as_of)
    return validation_report(p.departures_raw, p.as_of, p.local_tz)


def departures_validation_by_day(
    spark: SparkSession, source_dir: str, as_of: AsOf = DEFAULT_AS_OF
) -> DataFrame:
    """Raw departures per UTC day and validation outcome, to watch feed quality."""
    from tarmac.operators.validation import validation_by_day

    p = _plan(spark, source_dir, as_of)
    return validation_by_day(p.departures_raw, p.as_of, p.local_tz)
