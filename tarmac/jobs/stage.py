"""Jobs that build the stage tables and the gold table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import cleaning, validation
from tarmac.plans.stage import StagePlan
from tarmac.session import DEFAULT_AS_OF, configure
from tarmac.sources.airports_csv import parse_airport_lines
from tarmac.sources.tables import read_source

AsOf = str | dt.datetime | None


def daily_metrics(spark: SparkSession, source_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Gold table: daily punctuality and weather per departure airport and airline."""
    return StagePlan.from_sources(spark, source_dir, as_of).gold


def departures_validated(
    spark: SparkSession, source_dir: str, as_of: AsOf = DEFAULT_AS_OF
) -> DataFrame:
    """Validated, normalised and de-duplicated raw departures."""
    return StagePlan.from_sources(spark, source_dir, as_of).validated


def departures_cleaned(
    spark: SparkSession, source_dir: str, as_of: AsOf = DEFAULT_AS_OF
) -> DataFrame:
    """Stage departures: imputed, cancellations removed, flags, rounded hour."""
    return StagePlan.from_sources(spark, source_dir, as_of).cleaned


def weather_cleaned(spark: SparkSession, source_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Stage weather: one reading per station and hour, gaps filled forward."""
    return StagePlan.from_sources(spark, source_dir, as_of).weather


def airports_csv_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    """The airport file parsed into seven named columns."""
    configure(spark)
    return parse_airport_lines(read_source(spark, source_dir, "airport_lines"))


def airports_cleaned(spark: SparkSession, source_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Stage airports: six attributes with trimmed text and audit times."""
    return StagePlan.from_sources(spark, source_dir, as_of).airports


def departures_with_weather(
    spark: SparkSession, source_dir: str, as_of: AsOf = DEFAULT_AS_OF
) -> DataFrame:
    """Stage departures matched to the weather at their origin and hour."""
    return StagePlan.from_sources(spark, source_dir, as_of).with_weather


def departures_enriched(
    spark: SparkSession, source_dir: str, as_of: AsOf = DEFAULT_AS_OF
) -> DataFrame:
    """Weather-matched departures with origin and destination attributes."""
    return StagePlan.from_sources(spark, source_dir, as_of).enriched


def departures_quarantine(
    spark: SparkSession, source_dir: str, as_of: AsOf = DEFAULT_AS_OF
) -> DataFrame:
    """Raw departures rejected by validation, with the first failed rule."""
    plan = StagePlan.from_sources(spark, source_dir, as_of)
    return validation.rejected_departures(plan.departures_raw, plan.as_of, plan.local_tz)


def imputed_departures(
    spark: SparkSession, source_dir: str, as_of: AsOf = DEFAULT_AS_OF
) -> DataFrame:
    """Stage departures whose actual time was filled from the route median."""
    return cleaning.imputed_departures(StagePlan.from_sources(spark, source_dir, as_of).cleaned_marked)


def cancelled_departures(
    spark: SparkSession, source_dir: str, as_of: AsOf = DEFAULT_AS_OF
) -> DataFrame:
    """Validated departures removed as cancelled."""
    plan = StagePlan.from_sources(spark, source_dir, as_of)
    return cleaning.cancelled_departures(plan.validated, plan.as_of)


def route_median_delay(
    spark: SparkSession, source_dir: str, as_of: AsOf = DEFAULT_AS_OF
) -> DataFrame:
    """Exact median delay per route over observed validated departures."""
    from pyspark.sql import functions as F

    plan = StagePlan.from_sources(spark, source_dir, as_of)
    medians = cleaning.route_median_delay(plan.validated)
    return medians.select(
        *cleaning.ROUTE,
        "observed",
        (F.col("median_delay_us") / F.lit(60e6)).alias("median_delay_min"),
    )
