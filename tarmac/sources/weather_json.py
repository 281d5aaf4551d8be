"""Landed responses of the hourly weather service.

A response covers one place and one UTC day and holds three parallel hourly
arrays (temperature, wind, precipitation), position i being hour i of the
requested day. Responses are expanded into hourly rows with ``posexplode``
and ``get``, so the whole expansion runs inside Spark's generated code.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

HOURS_PER_DAY = 24

WEATHER_PAYLOAD = T.StructType(
    [
        T.StructField(
            "hourly",
            T.StructType(
                [
                    T.StructField("time", T.ArrayType(T.StringType())),
                    T.StructField("temperature_2m", T.ArrayType(T.DoubleType())),
                    T.StructField("windspeed_10m", T.ArrayType(T.DoubleType())),
                    T.StructField("precipitation", T.ArrayType(T.DoubleType())),
                ]
            ),
        )
    ]
)

HOURLY_COLUMNS = [
    "fetch_id",
    "timestamp",
    "temperature",
    "wind_speed",
    "precipitation",
    "lat",
    "lon",
    "created_at",
    "source_timestamp",
]


def hourly_weather_from_payloads(payloads: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Expand each response into at most 24 hourly rows.

    A payload without ``hourly.temperature_2m`` (error objects included) gives
    no rows. The hour is the requested day plus the array position, in UTC.
    Wind and precipitation are NULL where their arrays are shorter. ``lat`` and
    ``lon`` are the requested coordinates, ``created_at`` is ``fetched_at``,
    and ``source_timestamp`` is the hour as ``YYYY-MM-DDTHH:MM:SS`` text.
    ``extra`` names input columns to carry along (they come first).
    """
    extra = extra or []
    base = ["fetch_id", "lat", "lon", "day", "fetched_at"]
    carried = [c for c in extra if c not in base]
    hourly = F.from_json("payload", WEATHER_PAYLOAD)["hourly"]
    expanded = payloads.select(*carried, *base, hourly.alias("h")).select(
        *carried,
        *base,
        "h",
        F.posexplode(F.slice("h.temperature_2m", 1, HOURS_PER_DAY)).alias("pos", "temperature"),
    )
    hour = F.timestamp_add("HOUR", F.col("pos"), F.col("day").cast("timestamp_ntz"))
    return expanded.select(
        *extra,
        "fetch_id",
        hour.alias("timestamp"),
        "temperature",
        F.get("h.windspeed_10m", "pos").alias("wind_speed"),
        F.get("h.precipitation", "pos").alias("precipitation"),
        "lat",
        "lon",
        F.col("fetched_at").alias("created_at"),
        F.date_format(hour, "yyyy-MM-dd'T'HH:mm:ss").alias("source_timestamp"),
    )


def payload_fault() -> Column:
    """First reason why a response gives no or incomplete hourly rows, NULL if it is complete.

    ``no_hourly`` (no hourly object, error bodies included), ``no_temperature``,
    ``short_arrays`` (any of the three arrays under 24 entries, or absent), and
    ``null_values`` (a null entry in any of the three).
    """
    h = F.from_json("payload", WEATHER_PAYLOAD)["hourly"]
    arrays = [h["temperature_2m"], h["windspeed_10m"], h["precipitation"]]
    short = F.lit(False)
    has_null = F.lit(False)
    for a in arrays:
        short = short | F.coalesce(F.size(a) < HOURS_PER_DAY, F.lit(True))
        has_null = has_null | F.coalesce(F.exists(a, lambda x: x.isNull()), F.lit(False))
    return (
        F.when(h.isNull(), "no_hourly")
        .when(h["temperature_2m"].isNull(), "no_temperature")
        .when(short, "short_arrays")
        .when(has_null, "null_values")
    )


def weather_payload_faults(payloads: DataFrame) -> DataFrame:
    """Responses that give no or incomplete hourly rows, with the first reason."""
    return payloads.select("fetch_id", "lat", "lon", "day", payload_fault().alias("reason")).where(
        F.col("reason").isNotNull()
    )


def station_day_weather(
    stations: DataFrame, payloads: DataFrame, run_date: dt.date, days_back: int = 31
) -> DataFrame:
    """Hourly weather for each station over ``days_back`` days ending on ``run_date``.

    A station's responses are those whose requested (lat, lon) equal its
    coordinates. For each station and day only the latest response (highest
    ``fetched_at``, then ``fetch_id``) is expanded; a station-day without a
    usable response gives no rows. Rows are tagged with the station code and
    ``source_timestamp`` is the day as ``YYYY-MM-DD``.
    """
    first = run_date - dt.timedelta(days=days_back - 1)
    window = payloads.where(F.col("day").between(F.lit(first), F.lit(run_date)))
    s = stations.select("iata", F.col("lat").alias("s_lat"), F.col("lon").alias("s_lon"))
    matched = window.join(
        s, (window["lat"] == s["s_lat"]) & (window["lon"] == s["s_lon"]), "inner"
    )
    # Latest response per station and day, chosen by a partial/final aggregate
    # rather than a sort, so repeated fetches never pile up in one task.
    latest = (
        matched.groupBy("iata", "day")
        .agg(
            F.max_by(
                F.struct("fetch_id", "lat", "lon", "fetched_at", "payload"),
                F.struct("fetched_at", "fetch_id"),
            ).alias("w")
        )
        .select("iata", "day", "w.*")
    )
    hourly = hourly_weather_from_payloads(latest, extra=["iata", "day"])
    return hourly.select(
        "iata",
        "timestamp",
        "temperature",
        "wind_speed",
        "precipitation",
        "lat",
        "lon",
        "created_at",
        F.date_format("day", "yyyy-MM-dd").alias("source_timestamp"),
    )
