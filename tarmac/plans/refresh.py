"""Whole-pipeline runs: raw layer load, full refresh and day backfills."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.timefmt import utc_instant
from tarmac.operators import metrics, reports, validation
from tarmac.operators.enrichment import departures_enriched, departures_with_weather, flight_rows
from tarmac.operators.weather import is_extreme
from tarmac.plans.stage import StagePlan
from tarmac.plans.warehouse import GOLD_TABLE, Warehouse, WriteResult
from tarmac.sources.airports_csv import parse_airport_lines
from tarmac.operators.weather import weather_latest_per_hour
from tarmac.sources.departures_json import (
    departure_payload_faults,
    departures_from_payloads,
    extract_window,
)
from tarmac.sources.weather_json import station_day_weather, weather_payload_faults


def load_raw_layer(
    warehouse: Warehouse,
    departure_payloads: DataFrame,
    weather_payloads: DataFrame,
    stations: DataFrame,
    airport_lines: DataFrame,
    as_of: dt.datetime,
    airports: Sequence[str] | None = None,
) -> list[WriteResult]:
    """Flatten landed responses and the airport file into the three raw tables.

    Departures: every response flattened, then cut to the extract window
    (origins = ``airports`` or every station; 30 to 4 days before the run).
    Weather: each station's latest response per day over the last 31 days.
    Each table is replaced; an empty result keeps the old table.
    """
    run_date = as_of.date()
    flights = extract_window(
        departures_from_payloads(departure_payloads),
        airports if airports is not None else stations.select("iata"),
        run_date,
    )
    weather = station_day_weather(stations, weather_payloads, run_date)
    parsed = parse_airport_lines(airport_lines)
    return [
        warehouse.replace(flights, "raw.flights_raw"),
        warehouse.replace(weather, "raw.weather_raw"),
        warehouse.replace(parsed, "raw.airports"),
    ]


def write_results_frame(spark: SparkSession, results: Sequence[WriteResult]) -> DataFrame:
    """One row per written table: table_name, row_count, replaced."""
    rows = [(r.table_name.split(".", 1)[1], r.row_count, r.replaced) for r in results]
    return spark.createDataFrame(rows, "table_name STRING, row_count BIGINT, replaced BOOLEAN")


def _published(warehouse: Warehouse) -> DataFrame:
    """The stored gold table, in the column order of the gold figures."""
    return warehouse.read(GOLD_TABLE).select(*metrics.GOLD_COLUMNS)


def publish_metrics_tables(
    warehouse: Warehouse, cleaned: DataFrame, flights: DataFrame, with_weather: DataFrame
) -> list[WriteResult]:
    """The metrics-layer tables, each replaced."""
    extreme = with_weather.where(
        is_extreme(F.col("temperature_celsius"), F.col("wind_speed_kph"))
    )
    return [
        warehouse.replace(reports.daily_flight_counts(cleaned), "metrics.daily_flight_counts", keep_if_empty=False),
        warehouse.replace(reports.delay_by_airline(cleaned), "metrics.delay_by_airline", keep_if_empty=False),
        warehouse.replace(reports.flights_per_airport_day(cleaned), "metrics.flights_per_airport_day", keep_if_empty=False),
        warehouse.replace(reports.top_delayed_routes(cleaned), "metrics.top_delayed_routes", keep_if_empty=False),
        warehouse.replace(reports.weather_impact_scores(flights), "metrics.weather_impact_scores", keep_if_empty=False),
        warehouse.replace(extreme, "metrics.extreme_weather_flights", keep_if_empty=False),
    ]


def full_refresh(
    warehouse: Warehouse,
    departure_payloads: DataFrame,
    weather_payloads: DataFrame,
    stations: DataFrame,
    airport_lines: DataFrame,
    as_of: dt.datetime,
) -> DataFrame:
    """Landed responses -> raw -> stage -> gold (and metrics) in one run.

    Stage tables are computed from the raw tables just written, and the gold
    table from the stored stage tables, so each layer is computed once and
    later steps start from files rather than from a long lineage. Gold days
    present in the result are replaced; a rerun with the same input and
    ``as_of`` rewrites identical tables. Returns this run's gold rows.
    """
    warehouse.create_layers()
    load_raw_layer(warehouse, departure_payloads, weather_payloads, stations, airport_lines, as_of)
    warehouse.replace(
        departure_payload_faults(departure_payloads, with_text=True),
        "raw.departure_payload_quarantine",
        keep_if_empty=False,
    )
    warehouse.replace(
        weather_payload_faults(weather_payloads),
        "raw.weather_payload_quarantine",
        keep_if_empty=False,
    )
    raw_flights = warehouse.read("raw.flights_raw")
    # Raw departures are parsed and tagged once; the quarantine, the
    # validation report and the stage table all read the kept tagged rows.
    tagged = validation.tag_departures(raw_flights, as_of).persist(StorageLevel.MEMORY_AND_DISK)
    plan = StagePlan(
        departures_raw=raw_flights,
        weather_raw=warehouse.read("raw.weather_raw"),
        airport_lines=None,
        airports_parsed=warehouse.read("raw.airports"),
        as_of=as_of,
        tagged=tagged,
    )
    warehouse.replace(
        validation.rejected_from_tagged(tagged), "stage.flights_quarantine", keep_if_empty=False
    )
    warehouse.replace(
        validation.report_from_tagged(tagged, plan.validated), "stage.flights_validation_report", keep_if_empty=False
    )
    warehouse.replace(weather_latest_per_hour(plan.weather_raw), "stage.weather_latest", keep_if_empty=False)
    warehouse.replace(plan.cleaned, "stage.flights_cleaned", keep_if_empty=False)
    tagged.unpersist()
    warehouse.replace(plan.weather, "stage.weather_cleaned", keep_if_empty=False)
    warehouse.replace(plan.airports, "stage.airports_cleaned", keep_if_empty=False)
    cleaned = warehouse.read("stage.flights_cleaned")
    weather = warehouse.read("stage.weather_cleaned")
    airports = warehouse.read("stage.airports_cleaned")
    with_weather = departures_with_weather(cleaned, weather)
    # Rows carrying a temperature are counted while the wide table is written.
    warehouse.replace(
        departures_enriched(with_weather, plan.raw_airports),
        "stage.flights_enriched",
        keep_if_empty=False,
        extra_metrics={"weather_matched": F.count("temperature_celsius")},
    )
    flights = flight_rows(cleaned, weather, airports)
    gold = metrics.daily_metrics_unsorted(flights)
    warehouse.replace_days(gold, GOLD_TABLE)
    publish_metrics_tables(warehouse, cleaned, flights, with_weather)
    return metrics.sort_gold(_published(warehouse).join(cleaned.select(metrics.flight_day().alias("flight_day")).distinct(), "flight_day", "left_semi"))


def backfill_days(
    warehouse: Warehouse,
    flights: DataFrame,
    first_day: dt.date,
    last_day: dt.date,
) -> DataFrame:
    """Rebuild the gold rows of ``first_day``..``last_day`` from flight rows.

    The flight rows must come from the full stage history (route medians and
    weather fills look back, and an hour past midnight of ``last_day`` can be
    the rounded hour of its last departures). Days of the range without rows
    end empty; other days keep their rows. Returns the range's gold rows.
    """
    day = metrics.flight_day()
    in_range = flights.where(day.between(F.lit(first_day), F.lit(last_day)))
    gold = metrics.daily_metrics_unsorted(in_range)
    warehouse.replace_days(gold, GOLD_TABLE, first_day, last_day)
    return metrics.sort_gold(_published(warehouse).where(F.col("flight_day").between(F.lit(first_day), F.lit(last_day))))


def stored_flights(warehouse: Warehouse, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Flight rows of a range of days, from the stored stage tables of a previous refresh.

    Stage departures already carry imputed times and flags computed over the
    full history, so only the range is read: the scheduled-time filter and the
    weather-hour filter (through 00:00 after ``last_day``, the latest rounded
    hour of the range) reach the Parquet scans as pushed filters.
    """
    start = dt.datetime.combine(first_day, dt.time())
    end = dt.datetime.combine(last_day + dt.timedelta(days=1), dt.time())
    cleaned = warehouse.read("stage.flights_cleaned").where(
        (F.col("scheduled_departure_time") >= utc_instant(start))
        & (F.col("scheduled_departure_time") < utc_instant(end))
    )
    weather = warehouse.read("stage.weather_cleaned").where(
        (F.col("observation_time") >= utc_instant(start))
        & (F.col("observation_time") <= utc_instant(end))
    )
    airports = warehouse.read("stage.airports_cleaned")
    return flight_rows(cleaned, weather, airports)


def backfill_from_stage(warehouse: Warehouse, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Rebuild gold days from the stored stage tables (see ``stored_flights``)."""
    return backfill_days(warehouse, stored_flights(warehouse, first_day, last_day), first_day, last_day)
