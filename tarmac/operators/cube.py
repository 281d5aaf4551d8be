"""One table of additive figures from which dashboard reports are made.

Departures are counted and their delays and weather readings summed once, by all
dimensions that the reports group by. Any report over any choice of days, airlines and
airports then only adds up the chosen rows, whose number doesn't grow with the flights.

Delays are whole microseconds. A reading's sum is exact to nine decimals, as long as it
has no more than fifteen digits; the reports' rounding relies on that.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.numeric import round2_mean, round2_ratio
from tarmac.functions.timefmt import MICROS_PER_MINUTE, local_clock
from tarmac.operators import measures as M
from tarmac.operators.metrics import flight_day
from tarmac.operators.weather import is_extreme
from tarmac.session import LOCAL_TZ

READINGS = {"temperature": "temperature_celsius", "wind": "wind_speed_kph", "precipitation": "precipitation_mm"}
_EXACT = "decimal(38,9)"


def report_cube(flights: DataFrame, local_tz: str = LOCAL_TZ) -> DataFrame:
    """Counts and sums of flight rows per day, origin, airline, local weekday, part of day and weather condition."""
    weekday = F.weekday(local_clock(F.col("scheduled_departure_time"), local_tz)) + 1
    extreme = is_extreme(F.col("temperature_celsius"), F.col("wind_speed_kph"))
    dimensions = [
        flight_day().alias("flight_day"),
        F.col("departure_airport_icao"),
        F.col("airline_iata_code"),
        weekday.cast("bigint").alias("weekday"),
        F.when(F.col("is_night_flight"), "night").when(F.col("is_morning_flight"), "morning").otherwise("later").alias("part_of_day"),
        F.when(~F.col("weather_matched"), "no_weather").when(extreme, "extreme").otherwise("normal").alias("condition"),
    ]
    sums = [M.total_flights().alias("total_flights"), M.completed_flights().alias("completed_flights"), M.on_time_count().alias("on_time_flights")]
    sums.append(F.coalesce(F.sum(M.delay_us()), F.lit(0)).alias("delay_sum_us"))
    for name, column in READINGS.items():
        sums.append(F.count(column).alias(f"{name}_count"))
        sums.append(F.coalesce(F.sum(F.col(column).cast(_EXACT)).cast("double"), F.lit(0.0)).alias(f"{name}_sum"))
    return flights.groupBy(*dimensions).agg(*sums)


def chosen_cells(
    cube: DataFrame,
    first_day: dt.date | None = None,
    last_day: dt.date | None = None,
    airlines: Sequence[str] = (),
    airports: Sequence[str] = (),
) -> DataFrame:
    """Rows for a range of days, some airlines and some origins; what is empty or None filters nothing."""
    if first_day is not None:
        cube = cube.where(F.col("flight_day") >= F.lit(first_day))
    if last_day is not None:
        cube = cube.where(F.col("flight_day") <= F.lit(last_day))
    if airlines:
        cube = cube.where(F.col("airline_iata_code").isin(list(airlines)))
    if airports:
        cube = cube.where(F.col("departure_airport_icao").isin(list(airports)))
    return cube


def _total() -> Column:
    return F.sum("total_flights").alias("total_flights")


def _completed() -> Column:
    return F.sum("completed_flights").alias("completed_flights")


def _avg_delay(name: str = "avg_delay_min") -> Column:
    return round2_mean(F.sum(F.col("delay_sum_us").cast("decimal(38,0)")), F.sum("completed_flights"), MICROS_PER_MINUTE).alias(name)


def _on_time() -> Column:
    return round2_ratio(F.sum("on_time_flights") * 100, F.sum("total_flights")).alias("on_time_percent")


def _avg_reading(reading: str, name: str) -> Column:
    scaled = (F.sum(F.col(f"{reading}_sum").cast(_EXACT)) * M.WEATHER_SCALE).cast("decimal(38,0)")
    return round2_mean(scaled, F.sum(f"{reading}_count"), M.WEATHER_SCALE).alias(name)


def delay_breakdown(cube: DataFrame) -> DataFrame:
    """Delay and punctuality by each dimension alone, and for the whole."""
    names = ["airline_iata_code", "departure_airport_icao", "flight_day", "weekday", "part_of_day"]
    pairs = [F.struct(F.lit(n).alias("grouping"), F.col(n).cast("string").alias("value")) for n in names]
    pairs.append(F.struct(F.lit("all").alias("grouping"), F.lit(None).cast("string").alias("value")))
    rows = cube.select("*", F.inline(F.array(*pairs)))
    return rows.groupBy("grouping", "value").agg(_total(), _avg_delay(), _on_time())


def peak_delay_days(cube: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` days with the highest rounded mean delay; of equal ones the earlier."""
    days = cube.groupBy("flight_day").agg(_total(), _avg_delay()).where("avg_delay_min is not null")
    order = [F.desc("avg_delay_min"), F.asc("flight_day")]
    rank = F.row_number().over(Window.orderBy(*order)).cast("bigint")
    return days.orderBy(*order).limit(k).select(rank.alias("rank"), "flight_day", "total_flights", "avg_delay_min")


def on_time_trend(cube: DataFrame) -> DataFrame:
    """Weekly on-time share per airline and per origin."""
    pairs = F.array(
        F.struct(F.lit("airline").alias("dimension"), F.col("airline_iata_code").alias("value")),
        F.struct(F.lit("airport").alias("dimension"), F.col("departure_airport_icao").alias("value")),
    )
    rows = cube.select("*", F.date_trunc("week", "flight_day").cast("date").alias("week_start"), F.inline(pairs))
    return rows.groupBy("week_start", "dimension", "value").agg(_total(), _on_time())


def delay_by_weekday(cube: DataFrame) -> DataFrame:
    """Delay and punctuality per local weekday and airline."""
    return cube.groupBy("weekday", "airline_iata_code").agg(_total(), _avg_delay(), _on_time())


def day_night_performance(cube: DataFrame) -> DataFrame:
    """Punctuality of night departures against the rest, per airline."""
    night = (F.col("part_of_day") == "night").alias("is_night_flight")
    return cube.groupBy("airline_iata_code", night).agg(_total(), _completed(), _avg_delay(), _on_time())


def weather_delay_impact(cube: DataFrame) -> DataFrame:
    """Delay and punctuality in extreme, normal and unmatched weather."""
    return cube.groupBy("condition").agg(_total(), _completed(), _avg_delay(), _on_time())


def daily_weather_summary(cube: DataFrame) -> DataFrame:
    """Flight-weighted mean weather per UTC day, with matched flight counts."""
    return cube.groupBy("flight_day").agg(
        _avg_reading("temperature", "avg_temperature_c"),
        _avg_reading("wind", "avg_wind_speed_kph"),
        _avg_reading("precipitation", "avg_precipitation_mm"),
        F.sum(F.when(F.col("condition") != "no_weather", F.col("total_flights")).otherwise(0)).alias("matched_flights"),
    )


def weather_impact_scores(cube: DataFrame) -> DataFrame:
    """Flight-weighted mean weather and mean delay per airline."""
    readings = [_avg_reading("temperature", "avg_temp"), _avg_reading("wind", "avg_wind"), _avg_reading("precipitation", "avg_precip")]
    return cube.groupBy("airline_iata_code").agg(*readings, _avg_delay("avg_delay"))


REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "delay_breakdown": delay_breakdown,
    "peak_delay_days": peak_delay_days,
    "on_time_trend": on_time_trend,
    "delay_by_weekday": delay_by_weekday,
    "day_night_performance": day_night_performance,
    "weather_delay_impact": weather_delay_impact,
    "daily_weather_summary": daily_weather_summary,
    "weather_impact_scores": weather_impact_scores,
}
