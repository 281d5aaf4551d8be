"""Jobs that store their result as a warehouse table and return the stored rows.

Each computes what the job of the same name in ``stage``, ``reports``, ``checks`` or
``ingest`` computes, replaces the table and reads it back, so whoever queries the
table sees exactly what the job returned. Row counts are logged from the write.
A run without rows empties its table; only landed data is kept in that case.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.jobs import checks, ingest, reports, stage
from tarmac.jobs.pipeline import open_warehouse
from tarmac.operators import airlines, cube, metrics
from tarmac.plans.stage import StagePlan
from tarmac.plans.warehouse import GOLD_TABLE
from tarmac.session import DEFAULT_AS_OF, configure
from tarmac.sources import departures_json
from tarmac.sources.tables import read_source

AsOf = str | dt.datetime | None
log = logging.getLogger(__name__)


def _stored(
    spark: SparkSession, source_dir: str, rows: DataFrame, table: str, warehouse: str | None, extra_metrics: dict | None = None
) -> DataFrame:
    wh = open_warehouse(spark, source_dir, warehouse)
    wh.create_layers([table])
    wh.replace(rows, table, keep_if_empty=False, extra_metrics=extra_metrics)
    return wh.read(table).select(*rows.columns)


def _log_counts(label: str, counts: DataFrame) -> None:
    """Log a small table of (name, rows)."""
    for name, rows in counts.collect():
        log.info("%s: %s %s", label, name, rows)


def daily_metrics(spark: SparkSession, source_dir: str, as_of: AsOf = DEFAULT_AS_OF, warehouse: str | None = None) -> DataFrame:
    """Gold table: each day of this run is replaced, other days stay; returns this run's days."""
    wh = open_warehouse(spark, source_dir, warehouse)
    wh.create_layers([GOLD_TABLE])
    gold = metrics.daily_metrics_unsorted(StagePlan.from_sources(spark, source_dir, as_of).flights)
    wh.replace_partitions(gold, GOLD_TABLE, extra_metrics={"days": F.collect_set("flight_day")})
    this_run = F.col("flight_day").isin(list(wh.last_metrics["days"] or []))
    return metrics.sort_gold(wh.read(GOLD_TABLE).where(this_run).select(*metrics.GOLD_COLUMNS))


def departures_validated(spark: SparkSession, source_dir: str, as_of: AsOf = DEFAULT_AS_OF, warehouse: str | None = None) -> DataFrame:
    """Validated departures; how many rows each rule dropped is stored as a report and logged."""
    report = checks.departures_validation_report(spark, source_dir, as_of)
    _log_counts("raw departures", _stored(spark, source_dir, report, "stage.flights_validation_report", warehouse))
    return stage.departures_validated(spark, source_dir, as_of)


def departures_cleaned(spark: SparkSession, source_dir: str, as_of: AsOf = DEFAULT_AS_OF, warehouse: str | None = None) -> DataFrame:
    """Stage departures."""
    return _stored(spark, source_dir, stage.departures_cleaned(spark, source_dir, as_of), "stage.flights_cleaned", warehouse)


def departures_quarantine(spark: SparkSession, source_dir: str, as_of: AsOf = DEFAULT_AS_OF, warehouse: str | None = None) -> DataFrame:
    """Raw departures rejected by validation, with the first failed rule."""
    return _stored(spark, source_dir, stage.departures_quarantine(spark, source_dir, as_of), "stage.flights_quarantine", warehouse)


def weather_cleaned(spark: SparkSession, source_dir: str, as_of: AsOf = DEFAULT_AS_OF, warehouse: str | None = None) -> DataFrame:
    """Stage weather."""
    return _stored(spark, source_dir, stage.weather_cleaned(spark, source_dir, as_of), "stage.weather_cleaned", warehouse)


def weather_latest_per_hour(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Latest reading per station and hour."""
    return _stored(spark, source_dir, checks.weather_latest_per_hour(spark, source_dir), "stage.weather_latest", warehouse)


def airports_csv_parse(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """The parsed airport file."""
    return _stored(spark, source_dir, stage.airports_csv_parse(spark, source_dir), "raw.airports", warehouse)


def airports_cleaned(spark: SparkSession, source_dir: str, as_of: AsOf = DEFAULT_AS_OF, warehouse: str | None = None) -> DataFrame:
    """Stage airports."""
    return _stored(spark, source_dir, stage.airports_cleaned(spark, source_dir, as_of), "stage.airports_cleaned", warehouse)


def departures_with_weather(spark: SparkSession, source_dir: str, as_of: AsOf = DEFAULT_AS_OF, warehouse: str | None = None) -> DataFrame:
    """Departures matched to their weather; how many have a temperature is counted while writing and logged."""
    matched = stage.departures_with_weather(spark, source_dir, as_of)
    with_temperature = {"weather_matched": F.count("temperature_celsius")}
    return _stored(spark, source_dir, matched, "stage.flights_with_weather", warehouse, with_temperature)


def departures_enriched(spark: SparkSession, source_dir: str, as_of: AsOf = DEFAULT_AS_OF, warehouse: str | None = None) -> DataFrame:
    """Weather-matched departures with airport attributes."""
    return _stored(spark, source_dir, stage.departures_enriched(spark, source_dir, as_of), "stage.flights_enriched", warehouse)


def daily_flight_counts(spark: SparkSession, source_dir: str, as_of: AsOf = DEFAULT_AS_OF, warehouse: str | None = None) -> DataFrame:
    """Stage departures per UTC day."""
    return _stored(spark, source_dir, reports.daily_flight_counts(spark, source_dir, as_of), "metrics.daily_flight_counts", warehouse)


def delay_by_airline(spark: SparkSession, source_dir: str, as_of: AsOf = DEFAULT_AS_OF, warehouse: str | None = None) -> DataFrame:
    """Mean delay per airline."""
    return _stored(spark, source_dir, reports.delay_by_airline(spark, source_dir, as_of), "metrics.delay_by_airline", warehouse)


def flights_per_airport_day(spark: SparkSession, source_dir: str, as_of: AsOf = DEFAULT_AS_OF, warehouse: str | None = None) -> DataFrame:
    """Stage departures per origin and UTC day."""
    return _stored(spark, source_dir, reports.flights_per_airport_day(spark, source_dir, as_of), "metrics.flights_per_airport_day", warehouse)


def top_delayed_routes(
    spark: SparkSession, source_dir: str, as_of: AsOf = DEFAULT_AS_OF, k: int = 10, warehouse: str | None = None
) -> DataFrame:
    """The k routes with the highest mean delay."""
    return _stored(spark, source_dir, reports.top_delayed_routes(spark, source_dir, as_of, k), "metrics.top_delayed_routes", warehouse)


def weather_impact_scores(spark: SparkSession, source_dir: str, as_of: AsOf = DEFAULT_AS_OF, warehouse: str | None = None) -> DataFrame:
    """Flight-weighted mean weather and mean delay per airline."""
    return _stored(spark, source_dir, reports.weather_impact_scores(spark, source_dir, as_of), "metrics.weather_impact_scores", warehouse)


def extreme_weather_departures(spark: SparkSession, source_dir: str, as_of: AsOf = DEFAULT_AS_OF, warehouse: str | None = None) -> DataFrame:
    """Departures that left in extreme weather."""
    rows = reports.extreme_weather_departures(spark, source_dir, as_of)
    return _stored(spark, source_dir, rows, "metrics.extreme_weather_flights", warehouse)


def airline_directory(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """One entry per airline; the raw departures are stored with the entry that each was assigned."""
    configure(spark)
    raw = read_source(spark, source_dir, "departures_raw")
    codes = airlines.airline_codes(raw)
    directory = _stored(spark, source_dir, airlines.airline_directory(codes), "stage.airline_directory", warehouse)
    _stored(spark, source_dir, airlines.with_directory(raw, codes, directory), "stage.flights_with_airline", warehouse)
    return directory


def report_cube(spark: SparkSession, source_dir: str, as_of: AsOf = DEFAULT_AS_OF, warehouse: str | None = None) -> DataFrame:
    """Additive figures from which ``report_from_cube`` makes dashboard reports."""
    plan = StagePlan.from_sources(spark, source_dir, as_of)
    return _stored(spark, source_dir, cube.report_cube(plan.flights, plan.local_tz), "metrics.report_cube", warehouse)


def report_from_cube(
    spark: SparkSession,
    source_dir: str,
    report: str = "delay_breakdown",
    first_day: dt.date | None = None,
    last_day: dt.date | None = None,
    airlines: Sequence[str] = (),
    airports: Sequence[str] = (),
    warehouse: str | None = None,
) -> DataFrame:
    """A dashboard report (a name in ``cube.REPORTS``) for a choice of days, airlines and origins, from the stored cube alone."""
    stored = open_warehouse(spark, source_dir, warehouse).read("metrics.report_cube")
    return cube.REPORTS[report](cube.chosen_cells(stored, first_day, last_day, airlines, airports))


def departure_payload_quarantine(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Faulty responses and records; the table also keeps their raw text."""
    configure(spark)
    faults = departures_json.departure_payload_faults(read_source(spark, source_dir, "departure_payloads"), with_text=True)
    return _stored(spark, source_dir, faults, "raw.departure_payload_quarantine", warehouse).select("response_id", "element_index", "reason")


def departures_json_ingest(spark: SparkSession, source_dir: str, warehouse: str | None = None, load: str | None = None) -> DataFrame:
    """Append the flattened departure responses to the raw table; faults are counted by reason in the log, while writing.

    Name the ``load`` to make it repeatable: a retry under the same name adds nothing.
    """
    wh = open_warehouse(spark, source_dir, warehouse)
    wh.create_layers(["raw.flights_raw"])
    records = departures_json.parsed_records(read_source(spark, source_dir, "departure_payloads"))
    counted, faults = departures_json.observed_faults(records)
    wh.append(departures_json.raw_departures(counted), "raw.flights_raw", load)
    for reason, rows in faults.get.items():
        log.info("faulty departure records: %s %s", reason, rows)
    return departures_json.raw_departures(records)


def weather_json_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly weather of the landed responses; responses that give none or too little are counted in the log."""
    _log_counts("faulty weather responses", ingest.weather_payload_quarantine(spark, source_dir).groupBy("reason").count())
    return ingest.weather_json_ingest(spark, source_dir)


def table_profiles(spark: SparkSession, source_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Row counts and columns of each table; its first five rows are logged."""
    for name, position, row in checks.table_previews(spark, source_dir, as_of).collect():
        log.info("%s %s: %s", name, position, row)
    return checks.table_profiles(spark, source_dir, as_of)
