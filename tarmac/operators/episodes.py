"""Spells of extreme weather and the departures they hit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.timefmt import MICROS_PER_MINUTE
from tarmac.operators import measures as M
from tarmac.operators.weather import is_extreme


def extreme_hours(weather: DataFrame) -> DataFrame:
    """Extreme hours of stage weather, each with the ``first_hour`` of its unbroken spell.

    Along a spell, the hour less its rank among the extreme hours stays the same.
    """
    hours = weather.where(is_extreme(F.col("temperature_celsius"), F.col("wind_speed_kph"))).select(
        "airport_iata_code", F.col("observation_time").alias("hour"), "temperature_celsius", "wind_speed_kph"
    )
    rank = F.row_number().over(Window.partitionBy("airport_iata_code").orderBy("hour"))
    spells = hours.withColumn("spell", F.unix_seconds("hour") - rank * 3600)
    first = F.min("hour").over(Window.partitionBy("airport_iata_code", "spell"))
    return spells.withColumn("first_hour", first).drop("spell")


def weather_disruption_episodes(cleaned: DataFrame, weather: DataFrame) -> DataFrame:
    """One row per spell: its weather, its departures and the airport's usual delay.

    Departures are summed per airport and spell before they meet the spells, so a
    busy airport is reduced before the shuffle. The usual delay is that of the
    airport's departures outside all spells. Figures are not rounded.
    """
    hours = extreme_hours(weather)
    episodes = hours.groupBy("airport_iata_code", "first_hour").agg(
        F.max("hour").alias("last_hour"),
        F.count(F.lit(1)).alias("hours"),
        F.max("wind_speed_kph").alias("max_wind_speed_kph"),
        F.min("temperature_celsius").alias("min_temperature_c"),
        F.max("temperature_celsius").alias("max_temperature_c"),
    )
    places = hours.select("airport_iata_code", F.col("hour").alias("rounded_scheduled_hour"), "first_hour")
    flights = cleaned.withColumnRenamed("departure_airport_icao", "airport_iata_code")
    delay = M.delay_us()
    hit = (
        flights.join(places, ["airport_iata_code", "rounded_scheduled_hour"], "left")
        .groupBy("airport_iata_code", "first_hour")
        .agg(
            M.total_flights().alias("total_flights"),
            (F.sum(delay) / F.count(delay) / MICROS_PER_MINUTE).alias("avg_delay_min"),
            (M.on_time_count() * 100 / F.count(F.lit(1))).alias("on_time_percent"),
        )
    )
    usual = hit.where("first_hour is null").select("airport_iata_code", F.col("avg_delay_min").alias("usual_delay_min"))
    found = episodes.join(hit, ["airport_iata_code", "first_hour"], "left").join(usual, "airport_iata_code", "left")
    return found.select(
        *episodes.columns,
        F.coalesce("total_flights", F.lit(0)).cast("bigint").alias("total_flights"),
        "avg_delay_min",
        "on_time_percent",
        "usual_delay_min",
    )
