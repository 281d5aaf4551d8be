"""Validation and normalisation of raw departures.

Rules run in a fixed order, and each rejected row is tagged with the first
rule it fails, so the same pass feeds both the validated table and the
quarantine of rejected rows:

1. ``bad_or_future_date``: the flight date does not parse, or lies after the
   run date on the local clock.
2. ``missing_critical``: no flight number, scheduled time, origin or
   destination.
3. ``early_departure``: the actual time is earlier than scheduled.

Surviving rows are de-duplicated on the eleven business columns.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.text import trim_unicode
from tarmac.functions.timefmt import local_clock, parse_iso_date, parse_iso_utc, utc_instant
from tarmac.session import LOCAL_TZ

# Raw column -> stage column, for the eleven business columns.
STAGE_NAMES = {
    "flight_number": "flight_number",
    "flight_date": "flight_date",
    "icao24": "flight_icao",
    "est_departure_icao": "departure_airport_icao",
    "est_arrival_icao": "arrival_airport_icao",
    "scheduled_time": "scheduled_departure_time",
    "estimated_time": "estimated_departure_time",
    "actual_time": "actual_departure_time",
    "airline": "airline_name",
    "airline_icao": "airline_icao_code",
    "airline_iata": "airline_iata_code",
}
BUSINESS_COLUMNS = list(STAGE_NAMES.values())
TIME_COLUMNS = ["scheduled_departure_time", "estimated_departure_time", "actual_departure_time"]
TEXT_COLUMNS = [
    "flight_number",
    "flight_icao",
    "departure_airport_icao",
    "arrival_airport_icao",
    "airline_name",
    "airline_icao_code",
    "airline_iata_code",
]
UPPER_COLUMNS = ["flight_number", "departure_airport_icao", "arrival_airport_icao"]
CRITICAL_COLUMNS = [
    "flight_number",
    "scheduled_departure_time",
    "departure_airport_icao",
    "arrival_airport_icao",
]
DEFAULTED_COLUMNS = ["airline_name", "airline_iata_code"]
MISSING_AIRLINE = "undefined"

REASONS = ("bad_or_future_date", "missing_critical", "early_departure")


def normalize_column_names(df: DataFrame, hyphens: bool = False) -> DataFrame:
    """Strip and lower-case column names, spaces (and optionally '-') to '_'."""

    def norm(name: str) -> str:
        name = name.strip().lower().replace(" ", "_")
        return name.replace("-", "_") if hyphens else name

    return df.toDF(*[norm(c) for c in df.columns])


# Text a missing value turns into when values are stringified before cleaning.
STRINGIFIED_NULL = "None"


def _normalized(raw: DataFrame, stringify_nulls: bool = False) -> DataFrame:
    """Business columns under stage names: times parsed, text trimmed, ids upper-cased.

    With ``stringify_nulls``, missing text becomes the text ``'None'`` before
    cleaning (``'NONE'`` once upper-cased), as a string conversion that runs
    before NULL handling would leave it.
    """
    cols: dict[str, Column] = {}
    for src, dst in STAGE_NAMES.items():
        c = F.col(src)
        if dst == "flight_date":
            c = parse_iso_date(c)
        elif dst in TIME_COLUMNS:
            c = parse_iso_utc(c)
        else:
            if stringify_nulls:
                c = F.coalesce(c, F.lit(STRINGIFIED_NULL))
            c = trim_unicode(c)
            if dst in UPPER_COLUMNS:
                c = F.upper(c)
        cols[dst] = c.alias(dst)
    # The stored row rides along as a struct, for the quarantine of rejects.
    return raw.select(*cols.values(), F.struct(*raw.columns).alias("_raw"))


def rejection_reason(
    as_of: dt.datetime, local_tz: str = LOCAL_TZ, stringify_nulls: bool = False
) -> Column:
    """First failed rule of a normalised row, NULL when the row is valid.

    Trimming and upper-casing keep NULLs as NULL and never make one, so the
    text columns are tested for NULL on their stored values, sparing the
    predicate the text clean-up.
    """
    local_run_date = F.to_date(local_clock(utc_instant(as_of), local_tz))
    date = F.col("flight_date")
    missing = F.col("scheduled_departure_time").isNull()
    if not stringify_nulls:
        for c in ("flight_number", "est_departure_icao", "est_arrival_icao"):
            missing = missing | F.col(f"_raw.{c}").isNull()
    early = F.col("actual_departure_time") < F.col("scheduled_departure_time")
    return (
        F.when(date.isNull() | (date > local_run_date), REASONS[0])
        .when(missing, REASONS[1])
        .when(F.coalesce(early, F.lit(False)), REASONS[2])
    )


def tag_departures(
    raw: DataFrame, as_of: dt.datetime, local_tz: str = LOCAL_TZ, stringify_nulls: bool = False
) -> DataFrame:
    """Raw rows with their normalised business columns and a ``reason`` column.

    Column names are normalised first, so header variants such as
    ``" Flight Number"`` are accepted.
    """
    named = normalize_column_names(raw)
    reason = rejection_reason(as_of, local_tz, stringify_nulls)
    return _normalized(named, stringify_nulls).withColumn("reason", reason)


def validated_departures(
    raw: DataFrame,
    as_of: dt.datetime,
    local_tz: str = LOCAL_TZ,
    stringify_nulls: bool = False,
    compare_load_columns: bool = False,
    unique_flights: bool = False,
) -> DataFrame:
    """Validated departures: one row per distinct business-column combination.

    Missing airline names and IATA codes become ``'undefined'``;
    ``created_at`` and ``updated_at`` are the run instant. With
    ``compare_load_columns``, rows must also agree on their load time and
    source stamp to count as repeats, so each landing of a flight is kept.
    ``unique_flights`` says that ``raw`` has at most one row per trimmed, upper-cased
    flight number and date: it has no repeats then, and isn't shuffled to find them.
    """
    tagged = tag_departures(raw, as_of, local_tz, stringify_nulls)
    if unique_flights:
        return _stamped(_valid_rows(tagged), as_of)
    return validated_from_tagged(tagged, as_of, compare_load_columns)


def validated_from_tagged(
    tagged: DataFrame, as_of: dt.datetime, compare_load_columns: bool = False
) -> DataFrame:
    """``validated_departures`` from rows already tagged by ``tag_departures``."""
    load = [
        F.col("_raw.created_at").alias("_load_at"),
        F.col("_raw.source_timestamp").alias("_load_ts"),
    ]
    filled = _valid_rows(tagged, load if compare_load_columns else [])
    # Hash aggregate with a map-side partial step: repeated copies collapse
    # before the shuffle, however many of them land.
    return _stamped(filled.distinct(), as_of)


def _valid_rows(tagged: DataFrame, others: Sequence[Column] = ()) -> DataFrame:
    """The business columns of valid rows, repeats included, with missing airlines filled in."""
    return tagged.where(F.col("reason").isNull()).select(
        *[
            F.coalesce(F.col(c), F.lit(MISSING_AIRLINE)).alias(c) if c in DEFAULTED_COLUMNS else c
            for c in BUSINESS_COLUMNS
        ],
        *others,
    )


def _stamped(rows: DataFrame, as_of: dt.datetime) -> DataFrame:
    stamp = utc_instant(as_of)
    return rows.select(*BUSINESS_COLUMNS, stamp.alias("created_at"), stamp.alias("updated_at"))


def first_landings(raw: DataFrame, last_run: dt.datetime, local_tz: str = LOCAL_TZ) -> DataFrame:
    """Departures valid for ``last_run``, repeats collapsed, with the time ``landed_at`` when each first landed.

    ``validated_at`` takes from them what any run up to ``last_run`` validates, so
    several runs parse, check and de-duplicate the raw rows only once.
    """
    landed = F.col("_raw.created_at").alias("landed_at")
    valid = _valid_rows(tag_departures(raw, last_run, local_tz), [landed])
    return valid.groupBy(*BUSINESS_COLUMNS).agg(F.min("landed_at").alias("landed_at"))


def validated_at(landings: DataFrame, as_of: dt.datetime, local_tz: str = LOCAL_TZ) -> DataFrame:
    """``validated_departures`` of the raw rows landed by ``as_of``, from ``first_landings``."""
    instant = utc_instant(as_of)
    seen = (F.col("landed_at") <= instant) & (F.col("flight_date") <= F.to_date(local_clock(instant, local_tz)))
    return _stamped(landings.where(seen), as_of)


def rejected_departures(raw: DataFrame, as_of: dt.datetime, local_tz: str = LOCAL_TZ) -> DataFrame:
    """Raw rows dropped by a validation rule, as stored, with the first failed rule."""
    return rejected_from_tagged(tag_departures(raw, as_of, local_tz))


def rejected_from_tagged(tagged: DataFrame) -> DataFrame:
    """``rejected_departures`` from rows already tagged by ``tag_departures``."""
    return tagged.where(F.col("reason").isNotNull()).select("_raw.*", "reason")


def validation_report(raw: DataFrame, as_of: dt.datetime, local_tz: str = LOCAL_TZ) -> DataFrame:
    """Where every raw row went: one row per outcome with its row count.

    Outcomes: each rejection rule, ``repeat`` (valid rows collapsed into an
    earlier identical one) and ``kept`` (validated rows). The counts add up to
    the raw row count.
    """
    tagged = tag_departures(raw, as_of, local_tz)
    return report_from_tagged(tagged, validated_from_tagged(tagged, as_of))


def report_from_tagged(tagged: DataFrame, validated: DataFrame) -> DataFrame:
    """``validation_report`` from tagged rows and the validated rows made from them."""
    per_reason = tagged.groupBy(F.coalesce("reason", F.lit("valid")).alias("outcome")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    kept = validated.agg(
        F.lit("kept").alias("outcome"), F.count(F.lit(1)).alias("rows")
    )
    counts = per_reason.unionByName(kept)
    outcome, rows = F.col("outcome"), F.col("rows")
    repeats = counts.agg(
        F.lit("repeat").alias("outcome"),
        (
            F.coalesce(F.sum(F.when(outcome == "valid", rows)), F.lit(0))
            - F.coalesce(F.sum(F.when(outcome == "kept", rows)), F.lit(0))
        ).alias("rows"),
    )
    return counts.where(outcome != "valid").unionByName(repeats).select(
        "outcome", rows.cast("bigint").alias("rows")
    )


def validation_by_day(raw: DataFrame, as_of: dt.datetime, local_tz: str = LOCAL_TZ) -> DataFrame:
    """Raw departures per UTC day of their parsed scheduled time (NULL when it
    does not parse) and validation outcome (a rejection rule or ``valid``)."""
    tagged = tag_departures(raw, as_of, local_tz)
    return tagged.groupBy(
        F.to_date("scheduled_departure_time").alias("flight_day"),
        F.coalesce("reason", F.lit("valid")).alias("outcome"),
    ).agg(F.count(F.lit(1)).alias("rows"))
