"""Stage hourly weather and weather-only reports.

Weather has one row per station and hour, so per-station windows stay small
however large the flight tables grow: a station holds at most 24 rows a day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.numeric import nan_to_null
from tarmac.functions.text import trim_unicode
from tarmac.functions.timefmt import utc_instant

MEASURES = ["temperature", "wind_speed", "precipitation"]
STAGE_MEASURES = ["temperature_celsius", "wind_speed_kph", "precipitation_mm"]
# Wind readings above this (km/h) are sensor outliers and are erased.
WIND_OUTLIER_KPH = 50.0

# Thresholds of "extreme" weather: strong wind or a temperature out of range.
EXTREME_WIND_KPH = 25.0
EXTREME_COLD_C = -10.0
EXTREME_HEAT_C = 40.0

WEATHER_CLEANED_COLUMNS = [
    "observation_time",
    "temperature_celsius",
    "wind_speed_kph",
    "precipitation_mm",
    "latitude",
    "longitude",
    "created_at",
    "source_timestamp",
    "airport_iata_code",
    "updated_at",
]


def is_extreme(temperature, wind):
    """Strong wind or extreme temperature; NULL readings never qualify."""
    cond = (
        (wind > F.lit(EXTREME_WIND_KPH))
        | (temperature < F.lit(EXTREME_COLD_C))
        | (temperature > F.lit(EXTREME_HEAT_C))
    )
    return F.coalesce(cond, F.lit(False))


def latest_reading_per_hour(weather_raw: DataFrame, key) -> DataFrame:
    """One row per (key, timestamp): the latest load wins.

    Ties on ``created_at`` go to the greatest temperature (NULL lowest), then
    the other measures. Implemented as a hash aggregate of a struct, so the
    partial step runs before the shuffle and repeated loads of one hour never
    gather in a single sort.
    """
    clean = weather_raw.select(
        key.alias("k"),
        "timestamp",
        *[nan_to_null(F.col(c)).alias(c) for c in MEASURES],
        "lat",
        "lon",
        "created_at",
        "source_timestamp",
    )
    winner = F.max_by(
        F.struct(*MEASURES, "lat", "lon", "created_at", "source_timestamp"),
        F.struct("created_at", *MEASURES, "lat", "lon", "source_timestamp"),
    )
    return clean.groupBy("k", "timestamp").agg(
        winner.alias("w"), F.count(F.lit(1)).alias("loads")
    )


def weather_latest_per_hour(weather_raw: DataFrame) -> DataFrame:
    """Latest reading per (trimmed upper-case station code, hour) with load counts."""
    key = F.upper(trim_unicode(F.col("iata")))
    latest = latest_reading_per_hour(weather_raw, key)
    return latest.select(
        F.col("k").alias("iata"),
        "timestamp",
        *[F.col(f"w.{c}").alias(c) for c in MEASURES],
        "w.lat",
        "w.lon",
        "w.created_at",
        "loads",
    )


def cleaned_weather(weather_raw: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Stage weather: latest reading per (station code as stored, hour), wind
    outliers erased, then gaps filled forward per station in time order.

    Leading gaps stay NULL and missing hours are not created.
    """
    from tarmac.operators.validation import normalize_column_names

    named = normalize_column_names(weather_raw)
    latest = latest_reading_per_hour(named, F.col("iata"))
    wind = F.col("w.wind_speed")
    base = latest.select(
        F.col("k").alias("airport_iata_code"),
        F.col("timestamp").cast("timestamp").alias("observation_time"),
        F.col("w.temperature").alias("temperature_celsius"),
        F.when(wind <= F.lit(WIND_OUTLIER_KPH), wind).alias("wind_speed_kph"),
        F.col("w.precipitation").alias("precipitation_mm"),
        F.col("w.lat").alias("latitude"),
        F.col("w.lon").alias("longitude"),
        F.col("w.source_timestamp").alias("source_timestamp"),
    )
    upto_now = (
        Window.partitionBy("airport_iata_code")
        .orderBy("observation_time")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    stamp = utc_instant(as_of)
    filled = base.withColumns(
        {c: F.last(c, ignorenulls=True).over(upto_now) for c in STAGE_MEASURES}
    ).withColumns({"created_at": stamp, "updated_at": stamp})
    return filled.select(*WEATHER_CLEANED_COLUMNS)


def extreme_weather_hours(weather_cleaned: DataFrame) -> DataFrame:
    """Hours of extreme weather per station and UTC day."""
    t, w = F.col("temperature_celsius"), F.col("wind_speed_kph")
    return weather_cleaned.groupBy(
        "airport_iata_code", F.to_date("observation_time").alias("day")
    ).agg(
        F.count(F.lit(1)).alias("hours"),
        F.count_if(is_extreme(t, w)).alias("extreme_hours"),
        F.min(t).alias("min_temperature_c"),
        F.max(w).alias("max_wind_speed_kph"),
    )


def weather_hour_gaps(
    stations: DataFrame, weather_raw: DataFrame, first_hour: dt.datetime, last_hour: dt.datetime
) -> DataFrame:
    """Station hours in [first_hour, last_hour] with no weather row at all.

    The expected hours are generated per station with ``sequence`` (one row
    per station and hour, so the work grows with stations times period), then
    an anti join leaves the missing ones. ``missing_run`` is the length of the
    run of consecutive missing hours each belongs to (gaps and islands:
    hour minus its rank is constant along a run).
    """
    code = F.upper(trim_unicode(F.col("iata")))
    hours = stations.select(
        code.alias("iata"),
        F.explode(
            F.sequence(
                F.lit(first_hour.isoformat(sep=" ")).cast("timestamp_ntz"),
                F.lit(last_hour.isoformat(sep=" ")).cast("timestamp_ntz"),
                F.expr("INTERVAL 1 HOUR"),
            )
        ).alias("hour"),
    ).distinct()
    present = weather_raw.select(code.alias("iata"), F.col("timestamp").alias("hour")).distinct()
    missing = hours.join(present, ["iata", "hour"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("iata").orderBy("hour"))
    island = F.unix_seconds(F.col("hour").cast("timestamp")) / 3600 - rank
    with_island = missing.withColumn("island", island)
    run = F.count(F.lit(1)).over(Window.partitionBy("iata", "island"))
    return with_island.select("iata", "hour", run.alias("missing_run"))


def weather_station_coverage(weather_raw: DataFrame) -> DataFrame:
    """Per station (trimmed, upper-cased code) and UTC day: hours with any
    reading, hours whose latest reading has all three measures, and loads.

    Built on ``weather_latest_per_hour``, so reloaded hours count once.
    """
    latest = weather_latest_per_hour(weather_raw)
    complete = (
        F.col("temperature").isNotNull()
        & F.col("wind_speed").isNotNull()
        & F.col("precipitation").isNotNull()
    )
    return latest.groupBy("iata", F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("hours_present"),
        F.count_if(complete).alias("hours_complete"),
        F.sum("loads").cast("bigint").alias("loads"),
    )
