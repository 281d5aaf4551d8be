"""Which requests to the departures and weather services must be made again."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.timefmt import utc_instant
from tarmac.sources.weather_json import payload_fault


def _days(first: Column, last: Column) -> Column:
    return F.explode(F.when(first <= last, F.sequence(first, last))).alias("day")


def refetch_plan(
    stations: DataFrame,
    departure_payloads: DataFrame,
    weather_payloads: DataFrame,
    as_of: dt.datetime,
    days_back: int = 30,
    departures_lag: int = 4,
) -> DataFrame:
    """Station days that no usable response covers: (service, iata, day, attempts, last_attempt).

    Weather is needed for ``days_back`` days before the run date and that date
    itself, departures up to ``departures_lag`` days before it. A weather response
    with single null readings is usable, a departures response with an empty list
    or an error is not.
    """
    stations = stations.select("iata", "lat", "lon").distinct()
    today = as_of.date()
    first = F.lit(today - dt.timedelta(days=days_back))
    last = {"weather": F.lit(today), "departures": F.lit(today - dt.timedelta(days=departures_lag))}
    landed = F.col("fetched_at") <= utc_instant(as_of)
    needed = [stations.select(F.lit(service).alias("service"), "iata", _days(first, end)) for service, end in last.items()]

    fault = payload_fault()
    weather = (
        weather_payloads.where(landed & F.col("day").between(first, last["weather"]))
        .select("lat", "lon", "day", "fetched_at", (fault.isNull() | (fault == "null_values")).alias("usable"))
        .join(stations, ["lat", "lon"])
        .select(F.lit("weather").alias("service"), "iata", "day", "fetched_at", "usable")
    )
    departures = departure_payloads.where(landed).select(
        F.lit("departures").alias("service"),
        F.col("airport_code").alias("iata"),
        _days(F.greatest("date_from", first), F.least("date_to", last["departures"])),
        "fetched_at",
        F.coalesce(F.json_array_length("body") > 0, F.lit(False)).alias("usable"),
    )
    tried = (
        weather.unionByName(departures)
        .groupBy("service", "iata", "day")
        .agg(F.count(F.lit(1)).alias("attempts"), F.max("fetched_at").alias("last_attempt"), F.max("usable").alias("usable"))
    )
    return (
        needed[0].unionByName(needed[1])
        .join(tried, ["service", "iata", "day"], "left")
        .where(~F.coalesce("usable", F.lit(False)))
        .select("service", "iata", "day", F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"), "last_attempt")
    )
