"""All dashboard reports for one choice of days, airlines and airports."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators import reports as R
from tarmac.operators.metrics import flight_day
from tarmac.operators.quality import flight_status_comparison
from tarmac.session import LOCAL_TZ


def chosen(
    departures: DataFrame,
    first_day: dt.date | None = None,
    last_day: dt.date | None = None,
    airlines: Sequence[str] = (),
    airports: Sequence[str] = (),
) -> DataFrame:
    """Departures in a range of UTC days, of some airlines and origins; what is empty or None filters nothing."""
    if first_day is not None:
        departures = departures.where(flight_day() >= F.lit(first_day))
    if last_day is not None:
        departures = departures.where(flight_day() <= F.lit(last_day))
    if airlines:
        departures = departures.where(F.col("airline_iata_code").isin(list(airlines)))
    if airports:
        departures = departures.where(F.col("departure_airport_icao").isin(list(airports)))
    return departures


def as_measures(report: DataFrame, name: str, keys: list[str]) -> DataFrame:
    """A report as rows (report, item, measure, value), ``item`` joining the texts of its ``keys``."""
    item = F.concat_ws("|", *[F.col(k).cast("string") for k in keys])
    values = [c for c in report.columns if c not in keys]
    rows = report.select(item.alias("item"), *[F.col(c).cast("double").alias(c) for c in values])
    return rows.unpivot("item", values, "measure", "value").select(F.lit(name).alias("report"), "item", "measure", "value")


def dashboard(
    flights: DataFrame, validated: DataFrame, cleaned_marked: DataFrame, as_of: dt.datetime, local_tz: str = LOCAL_TZ
) -> DataFrame:
    """Every dashboard report over the given departures, in one long table."""
    reports = [
        as_measures(R.delay_breakdown(flights, local_tz), "delay_breakdown", ["grouping", "value"]),
        as_measures(R.on_time_trend(flights), "on_time_trend", ["week_start", "dimension", "value"]),
        as_measures(R.weather_delay_impact(flights), "weather_delay_impact", ["condition"]),
        as_measures(R.daily_weather_summary(flights), "daily_weather_summary", ["flight_day"]),
        as_measures(flight_status_comparison(validated, cleaned_marked, as_of), "flight_status_comparison", ["flight_day"]),
        as_measures(R.day_night_performance(flights), "day_night_performance", ["airline_iata_code", "is_night_flight"]),
    ]
    return reduce(DataFrame.unionByName, reports)
