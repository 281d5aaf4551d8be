"""Stage departures: imputation, cancellations, calendar flags, hour rounding.

The order matters and is kept: actual times are imputed from the route
median first, and only the departures still without one are then dropped as
cancelled when scheduled more than a day before the run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.numeric import exact_median, ordered_counts
from tarmac.functions.timefmt import (
    MICROS_PER_DAY,
    MICROS_PER_MINUTE,
    delay_micros,
    local_clock,
    round_to_hour_local_half_even,
    utc_instant,
)
from tarmac.operators.validation import BUSINESS_COLUMNS
from tarmac.session import LOCAL_TZ

ROUTE = ["departure_airport_icao", "arrival_airport_icao"]
FLAG_COLUMNS = ["is_weekend", "is_night_flight", "is_morning_flight", "rounded_scheduled_hour"]
CLEANED_COLUMNS = [*BUSINESS_COLUMNS, "created_at", "updated_at", *FLAG_COLUMNS]

# Local-clock hour ranges of the calendar flags, both ends inclusive
# (so 06:xx is both a night and a morning departure).
NIGHT_HOURS = (0, 6)
MORNING_HOURS = (6, 11)
# Departures without an actual time older than this are taken as cancelled.
CANCEL_AFTER_MICROS = MICROS_PER_DAY


def route_median_delay(validated: DataFrame) -> DataFrame:
    """Exact median delay (microseconds) per route over observed departures.

    Departures without an actual time have a NULL delay, which the median skips;
    aggregating all validated rows (rather than filtering first) keeps this
    branch identical to the other reader of ``validated``, so Spark reuses one
    de-duplication exchange.
    """
    d = delay_micros(F.col("actual_departure_time"), F.col("scheduled_departure_time"))
    return (
        ordered_counts(validated, ROUTE, d)
        .groupBy(*ROUTE)
        .agg(F.sum("n").alias("observed"), exact_median().alias("median_delay_us"))
        .where(F.col("observed") > 0)
    )


def impute_actual_times(validated: DataFrame, medians: DataFrame | None = None) -> DataFrame:
    """Fill a missing actual time with scheduled + the route's median delay.

    Adds ``actual_imputed`` (True where a value was filled). Routes without an
    observed departure leave the time NULL. The medians table has one row per
    route; Spark broadcasts it when its measured size allows and otherwise
    joins by a shuffle.
    """
    if medians is None:
        medians = route_median_delay(validated)
    m = medians.select(*[F.col(c).alias(f"_m_{c}") for c in ROUTE], "median_delay_us")
    # Null-safe equality (route codes are never NULL here) keeps the optimizer
    # from adding NOT NULL filters to the medians branch only, so both
    # readers of ``validated`` stay identical and share one exchange.
    cond = None
    for c in ROUTE:
        eq = validated[c].eqNullSafe(m[f"_m_{c}"])
        cond = eq if cond is None else cond & eq
    joined = validated.join(m, cond, "left")
    missing = F.col("actual_departure_time").isNull()
    filled = F.timestamp_micros(
        F.unix_micros("scheduled_departure_time") + F.col("median_delay_us").cast("bigint")
    )
    return joined.select(
        *[
            F.when(missing, filled).otherwise(F.col(c)).alias(c)
            if c == "actual_departure_time"
            else F.col(c)
            for c in validated.columns
        ],
        (missing & F.col("median_delay_us").isNotNull()).alias("actual_imputed"),
    )


def cancelled_condition(as_of: dt.datetime) -> Column:
    """No actual time and scheduled strictly more than 24 h before the run."""
    age = F.unix_micros(utc_instant(as_of)) - F.unix_micros("scheduled_departure_time")
    return F.col("actual_departure_time").isNull() & (age > F.lit(CANCEL_AFTER_MICROS))


def remove_cancelled(df: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Drop departures taken as cancelled (see ``cancelled_condition``)."""
    return df.where(~F.coalesce(cancelled_condition(as_of), F.lit(False)))


def add_calendar_flags(df: DataFrame, local_tz: str = LOCAL_TZ) -> DataFrame:
    """Weekend, night and morning flags on the local clock of the scheduled time."""
    local = local_clock(F.col("scheduled_departure_time"), local_tz)
    hour = F.hour(local)
    return df.withColumns(
        {
            "is_weekend": F.weekday(local) >= 5,
            "is_night_flight": hour.between(*NIGHT_HOURS),
            "is_morning_flight": hour.between(*MORNING_HOURS),
        }
    )


def add_rounded_hour(df: DataFrame, local_tz: str = LOCAL_TZ) -> DataFrame:
    """``rounded_scheduled_hour``: nearest hour, ties to the even local hour."""
    return df.withColumn(
        "rounded_scheduled_hour",
        round_to_hour_local_half_even(F.col("scheduled_departure_time"), local_tz),
    )


def cleaned_with_imputation(
    validated: DataFrame, as_of: dt.datetime, local_tz: str = LOCAL_TZ
) -> DataFrame:
    """Stage departures plus the ``actual_imputed`` marker."""
    imputed = impute_actual_times(validated)
    kept = remove_cancelled(imputed, as_of)
    flagged = add_rounded_hour(add_calendar_flags(kept, local_tz), local_tz)
    return flagged.select(*CLEANED_COLUMNS, "actual_imputed")


def cleaned_departures(
    validated: DataFrame, as_of: dt.datetime, local_tz: str = LOCAL_TZ
) -> DataFrame:
    """The stage departures table (17 columns)."""
    return cleaned_with_imputation(validated, as_of, local_tz).select(*CLEANED_COLUMNS)


def imputed_departures(cleaned_marked: DataFrame) -> DataFrame:
    """Stage departures whose actual time was filled from the route median."""
    return cleaned_marked.where("actual_imputed").select(
        "flight_number",
        "flight_date",
        *ROUTE,
        "scheduled_departure_time",
        F.col("actual_departure_time").alias("imputed_actual_time"),
        (
            delay_micros(F.col("actual_departure_time"), F.col("scheduled_departure_time"))
            / F.lit(float(MICROS_PER_MINUTE))
        ).alias("imputed_delay_min"),
    )


def cancelled_departures(validated: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Validated departures removed as cancelled, with hours since scheduled."""
    imputed = impute_actual_times(validated)
    hours = (
        F.unix_micros(utc_instant(as_of)) - F.unix_micros("scheduled_departure_time")
    ) / F.lit(3.6e9)
    return imputed.where(F.coalesce(cancelled_condition(as_of), F.lit(False))).select(
        "flight_number",
        "flight_date",
        *ROUTE,
        "scheduled_departure_time",
        "airline_iata_code",
        hours.alias("hours_since"),
    )
