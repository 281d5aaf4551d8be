"""Joins of departures with weather and airport attributes.

All joins are equi-joins. Weather is matched on the rounded scheduled hour and
the origin code, so a missing hour is a miss and never falls back to a
neighbouring hour. Weather (stations x hours) and airports (one line per
airport) are small next to departures; Spark broadcasts them when their
measured size is under the broadcast threshold and otherwise shuffles both
sides, with adaptive execution splitting skewed origins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.cleaning import CLEANED_COLUMNS
from tarmac.operators.weather import STAGE_MEASURES

WITH_WEATHER_COLUMNS = [
    *[c for c in CLEANED_COLUMNS if c != "created_at"],
    *STAGE_MEASURES,
    "latitude",
    "longitude",
    "updated_at_weather",
]
AIRPORT_ATTRIBUTES = ["airport_name", "city", "country", "icao", "latitude", "longitude"]


def departures_with_weather(cleaned: DataFrame, weather: DataFrame) -> DataFrame:
    """Inner join of stage departures with the weather at their origin and
    rounded scheduled hour (codes compared upper-cased)."""
    w = weather.select(
        F.upper("airport_iata_code").alias("_w_code"),
        F.col("observation_time").alias("_w_hour"),
        *STAGE_MEASURES,
        "latitude",
        "longitude",
        F.col("updated_at").alias("updated_at_weather"),
    ).where(F.col("_w_code").isNotNull() & F.col("_w_hour").isNotNull())
    f = cleaned.select(*CLEANED_COLUMNS)
    # Missing keys match nothing, as the weather has none. Null-safe equality keeps the
    # optimizer from adding NOT NULL filters below the de-duplication of the departures,
    # which would then differ from the one that the route medians read and run twice.
    cond = F.upper(f["departure_airport_icao"]).eqNullSafe(w["_w_code"]) & f["rounded_scheduled_hour"].eqNullSafe(
        w["_w_hour"]
    )
    return f.join(w, cond, "inner").select(*WITH_WEATHER_COLUMNS)


def weather_match_count(with_weather: DataFrame) -> DataFrame:
    """Number of matched rows that carry a temperature."""
    return with_weather.agg(F.count("temperature_celsius").alias("weather_matched"))


def _airport_side(airports: DataFrame, suffix: str, rename_all: bool, clashes: set[str]) -> DataFrame:
    cols = []
    for c in AIRPORT_ATTRIBUTES:
        clash = rename_all or c in clashes
        cols.append(F.col(c).alias(f"{c}{suffix}" if clash else c))
    return airports.select(F.col("iata_code").alias(f"_code{suffix}"), *cols)


def departures_enriched(with_weather: DataFrame, raw_airports: DataFrame) -> DataFrame:
    """Weather-matched departures widened with origin and destination airport
    attributes from the raw (untrimmed) airport file.

    Origin attributes that clash with existing columns (latitude, longitude)
    get ``_departure_airport``; all destination attributes get
    ``_arrival_airport``. No match gives NULLs; a code listed twice
    multiplies the row. 34 columns.
    """
    existing = set(with_weather.columns)
    dep = _airport_side(raw_airports, "_departure_airport", False, existing)
    dep_cols = [c for c in dep.columns if not c.startswith("_code")]
    arr = _airport_side(raw_airports, "_arrival_airport", True, set())
    arr_cols = [c for c in arr.columns if not c.startswith("_code")]
    step = with_weather.join(
        dep, with_weather["departure_airport_icao"] == dep["_code_departure_airport"], "left"
    )
    step = step.join(arr, step["arrival_airport_icao"] == arr["_code_arrival_airport"], "left")
    return step.select(*with_weather.columns, *dep_cols, *arr_cols)


def flight_rows(cleaned: DataFrame, weather: DataFrame, airports: DataFrame) -> DataFrame:
    """Flight-level rows behind the gold table and the reports.

    Stage departures left-joined to stage weather on (rounded hour, origin as
    stored) and to stage airports on the origin code. Adds ``weather_matched``
    and the origin ``airport_name``; ``actual_imputed`` is carried along if present.
    """
    marked = [c for c in ("actual_imputed",) if c in cleaned.columns]
    w = weather.select(
        F.col("airport_iata_code").alias("_w_code"),
        F.col("observation_time").alias("_w_hour"),
        *STAGE_MEASURES,
        F.lit(True).alias("weather_matched"),
    )
    a = airports.select(F.col("iata_code").alias("_a_code"), "airport_name")
    f = cleaned.select(*CLEANED_COLUMNS, *marked)
    step = f.join(
        w,
        (f["rounded_scheduled_hour"] == w["_w_hour"]) & (f["departure_airport_icao"] == w["_w_code"]),
        "left",
    )
    step = step.join(a, step["departure_airport_icao"] == a["_a_code"], "left")
    return step.select(
        *CLEANED_COLUMNS,
        *marked,
        *STAGE_MEASURES,
        F.coalesce("weather_matched", F.lit(False)).alias("weather_matched"),
        "airport_name",
    )
