"""Dashboard reports over flight rows (``enrichment.flight_rows``) and stage
departures.

Reports aggregate the flight-level rows rather than the gold table, because
averaging already rounded group averages gives the wrong answer. Every report
is one or two hash aggregates; windows only run over already aggregated rows
(days per airport, airlines per airport, hours per airport).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.numeric import exact_median, nearest_rank, ordered_counts, round2_mean, round2_ratio
from tarmac.functions.timefmt import MICROS_PER_MINUTE, local_clock
from tarmac.operators import measures as M
from tarmac.operators.cleaning import ROUTE
from tarmac.operators.metrics import GOLD_COLUMNS, flight_day
from tarmac.operators.weather import STAGE_MEASURES, is_extreme
from tarmac.session import LOCAL_TZ


def _punctuality() -> list[Column]:
    return [
        M.total_flights().alias("total_flights"),
        M.avg_delay_min().alias("avg_delay_min"),
        M.on_time_percent().alias("on_time_percent"),
    ]


def _local_weekday(tz: str) -> Column:
    """1 = Monday ... 7 = Sunday on the local clock of the scheduled time."""
    return (F.weekday(local_clock(F.col("scheduled_departure_time"), tz)) + 1).cast("bigint")


def delay_by_local_hour(flights: DataFrame, local_tz: str = LOCAL_TZ) -> DataFrame:
    """Delay and punctuality per origin and local hour of scheduled departure."""
    hour = F.hour(local_clock(F.col("scheduled_departure_time"), local_tz)).cast("bigint")
    return flights.groupBy("departure_airport_icao", hour.alias("hour")).agg(*_punctuality())


def weekend_performance(flights: DataFrame) -> DataFrame:
    """Punctuality of weekend against weekday departures per origin."""
    return flights.groupBy("departure_airport_icao", "is_weekend").agg(*_punctuality())


def delay_by_weekday(flights: DataFrame, local_tz: str = LOCAL_TZ) -> DataFrame:
    """Delay and punctuality per local weekday and airline."""
    return flights.groupBy(_local_weekday(local_tz).alias("weekday"), "airline_iata_code").agg(
        *_punctuality()
    )


def day_night_performance(flights: DataFrame) -> DataFrame:
    """Punctuality of night departures against the rest, per airline."""
    return flights.groupBy("airline_iata_code", "is_night_flight").agg(
        M.total_flights().alias("total_flights"),
        M.completed_flights().alias("completed_flights"),
        M.avg_delay_min().alias("avg_delay_min"),
        M.on_time_percent().alias("on_time_percent"),
    )


def weather_delay_impact(flights: DataFrame) -> DataFrame:
    """Delay and punctuality in extreme, normal and unmatched weather."""
    condition = (
        F.when(~F.col("weather_matched"), "no_weather")
        .when(is_extreme(F.col("temperature_celsius"), F.col("wind_speed_kph")), "extreme")
        .otherwise("normal")
    )
    return flights.groupBy(condition.alias("condition")).agg(
        M.total_flights().alias("total_flights"),
        M.completed_flights().alias("completed_flights"),
        M.avg_delay_min().alias("avg_delay_min"),
        M.on_time_percent().alias("on_time_percent"),
    )


def daily_weather_summary(flights: DataFrame) -> DataFrame:
    """Flight-weighted mean weather per UTC day, with matched flight counts."""
    return flights.groupBy(flight_day().alias("flight_day")).agg(
        M.avg_reading("temperature_celsius").alias("avg_temperature_c"),
        M.avg_reading("wind_speed_kph").alias("avg_wind_speed_kph"),
        M.avg_reading("precipitation_mm").alias("avg_precipitation_mm"),
        F.count_if("weather_matched").alias("matched_flights"),
    )


def weather_impact_scores(flights: DataFrame) -> DataFrame:
    """Flight-weighted mean weather and mean delay per airline."""
    return flights.groupBy("airline_iata_code").agg(
        M.avg_reading("temperature_celsius").alias("avg_temp"),
        M.avg_reading("wind_speed_kph").alias("avg_wind"),
        M.avg_reading("precipitation_mm").alias("avg_precip"),
        M.avg_delay_min().alias("avg_delay"),
    )


def airline_delay_rank(flights: DataFrame) -> DataFrame:
    """Airlines ranked by rounded mean delay at each origin (ties share a rank)."""
    per_pair = (
        flights.groupBy("departure_airport_icao", "airline_iata_code")
        .agg(
            M.total_flights().alias("total_flights"),
            M.avg_delay_min().alias("avg_delay_min"),
        )
        .where(F.col("avg_delay_min").isNotNull())
    )
    by_airport = Window.partitionBy("departure_airport_icao").orderBy(F.desc("avg_delay_min"))
    return per_pair.withColumn("rank", F.rank().over(by_airport).cast("bigint"))


def on_time_rolling_7d(flights: DataFrame, days: int = 7) -> DataFrame:
    """Rolling on-time share per origin over each day and the six before it.

    Flights are first reduced to one row per origin and day; the range window
    then runs over days, so its size does not grow with the flight count.
    """
    daily = flights.groupBy("departure_airport_icao", flight_day().alias("flight_day")).agg(
        M.total_flights().alias("n"), M.on_time_count().alias("on_time")
    )
    span = (
        Window.partitionBy("departure_airport_icao")
        .orderBy(F.unix_date("flight_day"))
        .rangeBetween(-(days - 1), 0)
    )
    rolled = daily.select(
        "departure_airport_icao",
        "flight_day",
        F.sum("n").over(span).alias("flights_7d"),
        F.sum("on_time").over(span).alias("on_time_7d"),
    )
    return rolled.withColumn(
        "on_time_percent_7d", round2_ratio(F.col("on_time_7d") * F.lit(100), F.col("flights_7d"))
    )


def delay_breakdown(flights: DataFrame, local_tz: str = LOCAL_TZ) -> DataFrame:
    """Delay and punctuality per airline, origin, day, weekday and part of day,
    plus the grand total, computed in one pass with grouping sets."""
    part = (
        F.when(F.col("is_night_flight"), "night")
        .when(F.col("is_morning_flight"), "morning")
        .otherwise("later")
    )
    dims = {
        "airline_iata_code": F.col("airline_iata_code"),
        "departure_airport_icao": F.col("departure_airport_icao"),
        "flight_day": F.date_format(flight_day(), "yyyy-MM-dd"),
        "weekday": _local_weekday(local_tz).cast("string"),
        "part_of_day": part,
    }
    base = flights.select(
        *[e.alias(n) for n, e in dims.items()],
        "actual_departure_time",
        "scheduled_departure_time",
    )
    cols = [F.col(n) for n in dims]
    sets = [[c] for c in cols] + [[]]
    agg = base.groupingSets(sets, *cols).agg(
        *_punctuality(), *[F.grouping(n).alias(f"_g_{n}") for n in dims]
    )
    grouping = F.lit("all")
    value = F.lit(None).cast("string")
    for n in reversed(list(dims)):
        grouping = F.when(F.col(f"_g_{n}") == 0, F.lit(n)).otherwise(grouping)
        value = F.when(F.col(f"_g_{n}") == 0, F.col(n)).otherwise(value)
    return agg.select(
        grouping.alias("grouping"),
        value.alias("value"),
        "total_flights",
        "avg_delay_min",
        "on_time_percent",
    )


def on_time_trend(flights: DataFrame) -> DataFrame:
    """Weekly on-time share per airline and per origin (weeks start Monday)."""
    base = flights.select(
        F.date_trunc("week", flight_day()).cast("date").alias("week_start"),
        "airline_iata_code",
        "departure_airport_icao",
        "actual_departure_time",
        "scheduled_departure_time",
    )
    week, airline, airport = (
        F.col("week_start"),
        F.col("airline_iata_code"),
        F.col("departure_airport_icao"),
    )
    agg = base.groupingSets([[week, airline], [week, airport]], week, airline, airport).agg(
        M.total_flights().alias("total_flights"),
        M.on_time_percent().alias("on_time_percent"),
        F.grouping("airline_iata_code").alias("_g_airline"),
    )
    is_airline = F.col("_g_airline") == 0
    return agg.select(
        "week_start",
        F.when(is_airline, "airline").otherwise("airport").alias("dimension"),
        F.when(is_airline, airline).otherwise(airport).alias("value"),
        "total_flights",
        "on_time_percent",
    )


def peak_delay_days(flights: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` days with the highest rounded mean delay (ties: earlier day).

    ``orderBy(...).limit(k)`` runs as a per-task top-k; the rank window then
    numbers only those ``k`` rows.
    """
    per_day = (
        flights.groupBy(flight_day().alias("flight_day"))
        .agg(M.total_flights().alias("total_flights"), M.avg_delay_min().alias("avg_delay_min"))
        .where(F.col("avg_delay_min").isNotNull())
    )
    order = [F.desc("avg_delay_min"), F.asc("flight_day")]
    top = per_day.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return ranked.select("rank", "flight_day", "total_flights", "avg_delay_min")


def metrics_filtered(
    gold: DataFrame,
    first_day: dt.date | None,
    last_day: dt.date | None,
    airlines: Sequence[str] | None,
    airports: Sequence[str] | DataFrame | None,
) -> DataFrame:
    """The gold table cut to a day range, airlines and airports (exact match).

    An empty or missing list means no filter. ``airports`` may be a
    one-column DataFrame (e.g. every station), applied as a left-semi join.
    """
    out = gold
    if first_day is not None:
        out = out.where(F.col("flight_day") >= F.lit(first_day))
    if last_day is not None:
        out = out.where(F.col("flight_day") <= F.lit(last_day))
    if airlines:
        out = out.where(F.col("airline_iata_code").isin(list(airlines)))
    if isinstance(airports, DataFrame):
        codes = airports.select(F.col(airports.columns[0]).alias("_code")).distinct()
        out = out.join(codes, out["departure_airport_icao_code"] == codes["_code"], "left_semi")
    elif airports:
        out = out.where(F.col("departure_airport_icao_code").isin(list(airports)))
    return out.select(*GOLD_COLUMNS)


def weather_delay_correlation(flights: DataFrame) -> DataFrame:
    """Pearson correlation of delay with each weather reading (unrounded).

    NULL when fewer than two rows have both values or either has no spread.
    """
    delay = M.delay_us() / F.lit(float(MICROS_PER_MINUTE))
    aggs = []
    for m in STAGE_MEASURES:
        x = F.col(m)
        both = delay.isNotNull() & x.isNotNull()
        d_b, x_b = F.when(both, delay), F.when(both, x)
        aggs += [
            F.count_if(both).alias(f"n_{m}"),
            F.corr(d_b, x_b).alias(f"r_{m}"),
            F.var_pop(d_b).alias(f"vd_{m}"),
            F.var_pop(x_b).alias(f"vx_{m}"),
        ]
    one = flights.agg(*aggs)
    rows = []
    for m in STAGE_MEASURES:
        ok = (F.col(f"n_{m}") >= 2) & (F.col(f"vd_{m}") > 0) & (F.col(f"vx_{m}") > 0)
        rows.append(
            F.struct(
                F.lit(m).alias("measure"),
                F.col(f"n_{m}").cast("bigint").alias("n"),
                F.when(ok, F.col(f"r_{m}")).alias("correlation"),
            )
        )
    return one.select(F.inline(F.array(*rows)))


# ----- reports over stage departures -------------------------------------


def _delay_minutes() -> Column:
    return M.delay_us() / F.lit(float(MICROS_PER_MINUTE))


def daily_flight_counts(cleaned: DataFrame) -> DataFrame:
    """Stage departures per UTC day."""
    return cleaned.groupBy(flight_day().alias("flight_day")).agg(
        F.count(F.lit(1)).alias("flight_count")
    )


def delay_by_airline(cleaned: DataFrame) -> DataFrame:
    """Mean delay per airline IATA code (codes differing in case stay apart)."""
    return cleaned.groupBy("airline_iata_code").agg(M.avg_delay_min().alias("avg_delay_min"))


def flights_per_airport_day(cleaned: DataFrame) -> DataFrame:
    """Stage departures per origin and UTC day."""
    return cleaned.groupBy(
        F.col("departure_airport_icao").alias("airport"), flight_day().alias("day")
    ).agg(F.count(F.lit(1)).alias("total_flights"))


def top_delayed_routes(cleaned: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` routes with the highest rounded mean delay (ties by codes)."""
    per_route = (
        cleaned.groupBy(
            F.col("departure_airport_icao").alias("departure_airport_icao_code"),
            F.col("arrival_airport_icao").alias("arrival_airport_icao_code"),
        )
        .agg(M.total_flights().alias("total_flights"), M.avg_delay_min().alias("avg_delay_min"))
        .where(F.col("avg_delay_min").isNotNull())
    )
    return per_route.orderBy(
        F.desc("avg_delay_min"),
        F.asc("departure_airport_icao_code"),
        F.asc("arrival_airport_icao_code"),
    ).limit(k)


def route_delay_stats(cleaned: DataFrame) -> DataFrame:
    """Exact delay distribution per route: count, mean, median, nearest-rank p90."""
    minute = F.lit(float(MICROS_PER_MINUTE))
    delays = ordered_counts(cleaned.where(F.col("actual_departure_time").isNotNull()), ROUTE, M.delay_us())
    return delays.groupBy(*ROUTE).agg(
        F.sum("n").alias("n"),
        (F.sum(F.col("value").cast("double") * F.col("n")) / F.sum("n") / minute).alias("mean_delay_min"),
        (exact_median() / minute).alias("median_delay_min"),
        (nearest_rank(0.9) / minute).alias("p90_delay_min"),
    )


def route_delay_percentiles_approx(cleaned: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and p90 delay per route (rank error about n/accuracy).

    ``percentile_approx`` keeps a bounded sketch per group, so a route of any
    size costs the same memory.
    """
    d = _delay_minutes()
    rows = cleaned.where(F.col("actual_departure_time").isNotNull()).select(
        *ROUTE, d.alias("delay_min")
    )
    q = F.percentile_approx("delay_min", [0.5, 0.9], accuracy)
    return (
        rows.groupBy(*ROUTE)
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            *ROUTE,
            "n",
            F.col("q")[0].alias("p50_delay_min"),
            F.col("q")[1].alias("p90_delay_min"),
        )
    )


def distinct_routes_approx(cleaned: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct routes and flight numbers per airline and UTC day.

    HyperLogLog++ sketches (``approx_count_distinct``) merge across tasks in
    fixed memory; ``rsd`` 0.01 keeps the error well inside 5%.
    """
    return cleaned.groupBy("airline_iata_code", flight_day().alias("flight_day")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.approx_count_distinct(F.struct(*ROUTE), rsd).alias("routes"),
        F.approx_count_distinct("flight_number", rsd).alias("flight_numbers"),
    )


# Delay bands: (label, upper bound in minutes, inclusive). The first band
# starts at 0 inclusive; each later band excludes its lower bound.
DELAY_BANDS = [
    ("0-15", 15),
    ("15-30", 30),
    ("30-60", 60),
    ("60-180", 180),
    ("180-1440", 1440),
]


def delay_histogram(cleaned: DataFrame) -> DataFrame:
    """Departures per delay band and origin ('no_actual' for a missing delay)."""
    d = M.delay_us()
    band = F.when(d.isNull(), "no_actual")
    for label, upper in DELAY_BANDS:
        band = band.when(d <= F.lit(upper * MICROS_PER_MINUTE), label)
    band = band.otherwise("over_1440")
    return cleaned.groupBy("departure_airport_icao", band.alias("band")).agg(
        F.count(F.lit(1)).alias("flights")
    )


def hourly_departure_load(cleaned: DataFrame) -> DataFrame:
    """Departures and airlines per origin and UTC hour, hours ranked by load."""
    hour = F.date_trunc("hour", "scheduled_departure_time")
    per_hour = cleaned.groupBy("departure_airport_icao", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("departures"),
        F.countDistinct("airline_iata_code").alias("airlines"),
    )
    busiest = Window.partitionBy("departure_airport_icao").orderBy(F.desc("departures"))
    return per_hour.withColumn("rank", F.rank().over(busiest).cast("bigint"))


def departures_per_airport_cap(cleaned: DataFrame, n: int = 50) -> DataFrame:
    """At most ``n`` departures per origin: the earliest scheduled ones.

    Ranked by scheduled time, flight number and date. Each origin
    is first cut to ``n`` rows in every one of 64 buckets, so a busy origin never
    sorts all of its departures in one task, whatever ``n`` is.
    """
    keys = ["scheduled_departure_time", "flight_number", "flight_date"]
    bucket = F.pmod(F.xxhash64(*keys), F.lit(64))
    first = Window.partitionBy("departure_airport_icao", bucket).orderBy(*keys)
    early = cleaned.withColumn("_place", F.row_number().over(first)).where(F.col("_place") <= n).drop("_place")
    order = Window.partitionBy("departure_airport_icao").orderBy(*keys)
    ranked = early.withColumn("rank", F.row_number().over(order).cast("bigint"))
    return ranked.where(F.col("rank") <= n).select(
        "departure_airport_icao",
        "rank",
        "flight_number",
        "scheduled_departure_time",
        "airline_iata_code",
    )


def unknown_airport_codes(cleaned: DataFrame, airports: DataFrame) -> DataFrame:
    """Origin and destination codes that no airport line lists.

    Departures are first reduced per (code, role), so the anti join runs over
    distinct codes rather than departures.
    """
    roles = cleaned.select(
        F.inline(
            F.array(
                F.struct(
                    F.col("departure_airport_icao").alias("code"),
                    F.lit("origin").alias("role"),
                    F.col("scheduled_departure_time").alias("ts"),
                ),
                F.struct(
                    F.col("arrival_airport_icao").alias("code"),
                    F.lit("destination").alias("role"),
                    F.col("scheduled_departure_time").alias("ts"),
                ),
            )
        )
    )
    per_code = roles.groupBy("code", "role").agg(
        F.count(F.lit(1)).alias("flights"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
    )
    known = airports.select(F.col("iata_code").alias("_code")).where(F.col("_code").isNotNull())
    return per_code.join(known, per_code["code"] == known["_code"], "left_anti")


def route_delay_trend(cleaned: DataFrame) -> DataFrame:
    """Weekly delay per route: flights, departures with a delay, rounded mean
    and exact median delay (minutes), weeks starting on Monday (UTC day)."""
    week = F.date_trunc("week", flight_day()).cast("date")
    keys = ["week_start", *ROUTE]
    delays = ordered_counts(cleaned.withColumn("week_start", week), keys, M.delay_us())
    delay_sum = F.sum(F.col("value").cast("decimal(38,0)") * F.col("n"))
    return delays.groupBy(*keys).agg(
        F.sum("n_rows").alias("flights"),
        F.sum("n").alias("delayed_rows"),
        round2_mean(delay_sum, F.sum("n"), MICROS_PER_MINUTE).alias("avg_delay_min"),
        (exact_median() / F.lit(float(MICROS_PER_MINUTE))).alias("median_delay_min"),
    )


def airline_punctuality_ranking(flights: DataFrame, min_flights: int = 1) -> DataFrame:
    """Airlines ranked network-wide by on-time share (a league table).

    Airlines with fewer than ``min_flights`` flights can be left out; rank is 1
    plus the number of airlines with a strictly higher rounded share. The
    ranking window spans the whole league, but it only sees one aggregated row
    per airline.
    """
    per_airline = (
        flights.groupBy("airline_iata_code")
        .agg(*_punctuality())
        .where(F.col("total_flights") >= F.lit(min_flights))
    )
    league = Window.orderBy(F.desc("on_time_percent"))
    return per_airline.withColumn("rank", F.rank().over(league).cast("bigint"))


def delay_by_destination(cleaned: DataFrame) -> DataFrame:
    """Weekly flights, mean delay and on-time share per destination, weeks starting on Monday (UTC day)."""
    week = F.date_trunc("week", flight_day()).cast("date")
    return cleaned.groupBy("arrival_airport_icao", week.alias("week_start")).agg(*_punctuality())
