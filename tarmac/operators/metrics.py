"""The daily gold table and the metrics-layer tables.

The gold table holds, per UTC day, departure airport and airline, the number
of flights, completed flights, mean delay, on-time share, flights in extreme
weather, flight-weighted mean weather and night/day counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.numeric import round2_mean, round2_ratio
from tarmac.functions.timefmt import MICROS_PER_MINUTE
from tarmac.operators import measures as M
from tarmac.operators.weather import STAGE_MEASURES, is_extreme

GOLD_KEYS = [
    "flight_day",
    "airport_name",
    "departure_airport_icao_code",
    "airline_name",
    "airline_iata_code",
]
GOLD_COLUMNS = [
    *GOLD_KEYS,
    "total_flights",
    "completed_flights",
    "avg_delay_min",
    "on_time_percent",
    "extreme_weather_flights",
    "avg_temperature_c",
    "avg_wind_speed_kph",
    "avg_precipitation_mm",
    "night_flight_count",
    "day_flight_count",
]


def flight_day():
    """UTC calendar day of the scheduled departure."""
    return F.to_date("scheduled_departure_time")


def daily_metrics_unsorted(flights: DataFrame) -> DataFrame:
    """Gold rows from flight rows (see ``enrichment.flight_rows``).

    Flights of a key with the same weather readings are counted first, and only then
    are the readings turned into exact decimals: once per such group, not per flight.
    Both steps are hash aggregates with a partial step per task; NULL keys form groups.
    """
    alike = flights.groupBy(
        flight_day().alias("flight_day"),
        "airport_name",
        F.col("departure_airport_icao").alias("departure_airport_icao_code"),
        "airline_name",
        "airline_iata_code",
        *STAGE_MEASURES,
    ).agg(
        M.total_flights().alias("total"),
        M.completed_flights().alias("completed"),
        F.sum(M.delay_us().cast("decimal(38,0)")).alias("delay_sum"),
        F.count(M.delay_us()).alias("delays"),
        M.on_time_count().alias("on_time"),
        M.night_flights().alias("night"),
        M.day_flights().alias("day"),
    )
    extreme = is_extreme(F.col("temperature_celsius"), F.col("wind_speed_kph"))
    return (
        alike.groupBy(*GOLD_KEYS)
        .agg(
            F.sum("total").alias("total_flights"),
            F.sum("completed").alias("completed_flights"),
            round2_mean(F.sum("delay_sum"), F.sum("delays"), MICROS_PER_MINUTE).alias("avg_delay_min"),
            round2_ratio(F.sum("on_time") * F.lit(100), F.sum("total")).alias("on_time_percent"),
            F.sum(F.when(extreme, F.col("total")).otherwise(0)).alias("extreme_weather_flights"),
            M.avg_reading_of_groups("temperature_celsius", "total").alias("avg_temperature_c"),
            M.avg_reading_of_groups("wind_speed_kph", "total").alias("avg_wind_speed_kph"),
            M.avg_reading_of_groups("precipitation_mm", "total").alias("avg_precipitation_mm"),
            F.sum("night").alias("night_flight_count"),
            F.sum("day").alias("day_flight_count"),
        )
        .select(*GOLD_COLUMNS)
    )


def sort_gold(gold: DataFrame) -> DataFrame:
    """Ascending by the five keys, NULLs last."""
    return gold.orderBy(*[F.col(k).asc_nulls_last() for k in GOLD_KEYS])


def daily_metrics(flights: DataFrame) -> DataFrame:
    """The gold table, sorted by its keys."""
    return sort_gold(daily_metrics_unsorted(flights))
