"""Report jobs: punctuality and weather figures for dashboards."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import dashboard, episodes, rotations
from tarmac.operators import reports as R
from tarmac.operators.validation import validated_departures
from tarmac.operators.weather import cleaned_weather, weather_latest_per_hour
from tarmac.plans.merge import keyed, latest_per_key
from tarmac.plans.stage import StagePlan
from tarmac.session import DEFAULT_AS_OF
from tarmac.sources.tables import read_source

AsOf = str | dt.datetime | None


def _plan(spark: SparkSession, source_dir: str, as_of: AsOf, warehouse: str | None = None) -> StagePlan:
    """The stage chain over the landed tables, or, with ``warehouse``, the
    stage tables a refresh stored there."""
    if warehouse is not None:
        return StagePlan.from_warehouse(spark, warehouse, as_of)
    return StagePlan.from_sources(spark, source_dir, as_of)


def delay_by_local_hour(
    spark: SparkSession, source_dir: str, as_of: AsOf = DEFAULT_AS_OF, warehouse: str | None = None
) -> DataFrame:
    """Delay and punctuality per origin and local hour."""
    p = _plan(spark, source_dir, as_of, warehouse)
    return R.delay_by_local_hour(p.flights, p.local_tz)


def on_time_rolling_7d(
    spark: SparkSession, source_dir: str, as_of: AsOf = DEFAULT_AS_OF, warehouse: str | None = None
) -> DataFrame:
    """Seven-day rolling on-time share per origin."""
    return R.on_time_rolling_7d(_plan(spark, source_dir, as_of, warehouse).flights)


def airline_delay_rank(
    spark: SparkSession, source_dir: str, as_of: AsOf = DEFAULT_AS_OF, warehouse: str | None = None
) -> DataFrame:
    """Airlines ranked by mean delay at each origin."""
    return R.airline_delay_rank(_plan(spark, source_dir, as_of, warehouse).flights)


def weekend_performance(
    spark: SparkSession, source_dir: str, as_of: AsOf = DEFAULT_AS_OF, warehouse: str | None = None
) -> DataFrame:
    """Weekend against weekday punctuality per origin."""
    return R.weekend_performance(_plan(spark, source_dir, as_of, warehouse).flights)


def delay_breakdown(
    spark: SparkSession, source_dir: str, as_of: AsOf = DEFAULT_AS_OF, warehouse: str | None = None
) -> DataFrame:
    """Delay by airline, origin, day, weekday and part of day, with a total."""
    p = _plan(spark, source_dir, as_of, warehouse)
    return R.delay_breakdown(p.flights, p.local_tz)


def peak_delay_days(
    spark: SparkSession,
    source_dir: str,
    as_of: AsOf = DEFAULT_AS_OF,
    k: int = 5,
    warehouse: str | None = None,
) -> DataFrame:
    """The k days with the highest mean delay."""
    return R.peak_delay_days(_plan(spark, source_dir, as_of, warehouse).flights, k)


def on_time_trend(
    spark: SparkSession, source_dir: str, as_of: AsOf = DEFAULT_AS_OF, warehouse: str | None = None
) -> DataFrame:
    """Weekly on-time share per airline and per origin."""
    return R.on_time_trend(_plan(spark, source_dir, as_of, warehouse).flights)


def weather_delay_impact(
    spark: SparkSession, source_dir: str, as_of: AsOf = DEFAULT_AS_OF, warehouse: str | None = None
) -> DataFrame:
    """Punctuality in extreme against normal weather."""
    return R.weather_delay_impact(_plan(spark, source_dir, as_of, warehouse).flights)


def weather_delay_correlation(
    spark: SparkSession, source_dir: str, as_of: AsOf = DEFAULT_AS_OF, warehouse: str | None = None
) -> DataFrame:
    """Correlation of delay with each weather reading."""
    return R.weather_delay_correlation(_plan(spark, source_dir, as_of, warehouse).flights)


def daily_weather_summary(
    spark: SparkSession, source_dir: str, as_of: AsOf = DEFAULT_AS_OF, warehouse: str | None = None
) -> DataFrame:
    """Flight-weighted mean weather per UTC day."""
    return R.daily_weather_summary(_plan(spark, source_dir, as_of, warehouse).flights)


def day_night_performance(
    spark: SparkSession, source_dir: str, as_of: AsOf = DEFAULT_AS_OF, warehouse: str | None = None
) -> DataFrame:
    """Night against other departures per airline."""
    return R.day_night_performance(_plan(spark, source_dir, as_of, warehouse).flights)


def delay_by_weekday(
    spark: SparkSession, source_dir: str, as_of: AsOf = DEFAULT_AS_OF, warehouse: str | None = None
) -> DataFrame:
    """Delay and punctuality per local weekday and airline."""
    p = _plan(spark, source_dir, as_of, warehouse)
    return R.delay_by_weekday(p.flights, p.local_tz)


def weather_impact_scores(
    spark: SparkSession, source_dir: str, as_of: AsOf = DEFAULT_AS_OF, warehouse: str | None = None
) -> DataFrame:
    """Flight-weighted mean weather and mean delay per airline."""
    return R.weather_impact_scores(_plan(spark, source_dir, as_of, warehouse).flights)


def metrics_filtered(
    spark: SparkSession,
    source_dir: str,
    as_of: AsOf = DEFAULT_AS_OF,
    first_day: dt.date | None = dt.date(2025, 3, 15),
    last_day: dt.date | None = dt.date(2025, 3, 21),
    airlines: Sequence[str] | None = ("HV", "QL"),
    airports: Sequence[str] | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Gold rows cut to a day range, airlines and airports (default: every station).

    With ``warehouse``, the stored gold table is read instead of recomputing
    it; being partitioned by day, only the range's partitions are scanned.
    """
    cut = airports if airports is not None else read_source(spark, source_dir, "stations").select("iata")
    if warehouse is not None:
        from tarmac.plans.warehouse import GOLD_TABLE, Warehouse

        gold = Warehouse(spark, warehouse).read(GOLD_TABLE)
    else:
        gold = _plan(spark, source_dir, as_of, warehouse).gold
    return R.metrics_filtered(gold, first_day, last_day, airlines, cut)


def extreme_weather_departures(
    spark: SparkSession, source_dir: str, as_of: AsOf = DEFAULT_AS_OF, warehouse: str | None = None
) -> DataFrame:
    """Weather-matched departures that left in extreme weather."""
    from tarmac.operators.weather import is_extreme
    from pyspark.sql import functions as F

    ww = _plan(spark, source_dir, as_of, warehouse).with_weather
    return ww.where(is_extreme(F.col("temperature_celsius"), F.col("wind_speed_kph")))


def daily_flight_counts(
    spark: SparkSession, source_dir: str, as_of: AsOf = DEFAULT_AS_OF, warehouse: str | None = None
) -> DataFrame:
    """Stage departures per UTC day."""
    return R.daily_flight_counts(_plan(spark, source_dir, as_of, warehouse).cleaned)


def delay_by_airline(
    spark: SparkSession, source_dir: str, as_of: AsOf = DEFAULT_AS_OF, warehouse: str | None = None
) -> DataFrame:
    """Mean delay per airline IATA code."""
    return R.delay_by_airline(_plan(spark, source_dir, as_of, warehouse).cleaned)


def flights_per_airport_day(
    spark: SparkSession, source_dir: str, as_of: AsOf = DEFAULT_AS_OF, warehouse: str | None = None
) -> DataFrame:
    """Stage departures per origin and UTC day."""
    return R.flights_per_airport_day(_plan(spark, source_dir, as_of, warehouse).cleaned)


def top_delayed_routes(
    spark: SparkSession,
    source_dir: str,
    as_of: AsOf = DEFAULT_AS_OF,
    k: int = 10,
    warehouse: str | None = None,
) -> DataFrame:
    """The k routes with the highest mean delay."""
    return R.top_delayed_routes(_plan(spark, source_dir, as_of, warehouse).cleaned, k)


def route_delay_stats(
    spark: SparkSession, source_dir: str, as_of: AsOf = DEFAULT_AS_OF, warehouse: str | None = None
) -> DataFrame:
    """Exact delay distribution per route."""
    return R.route_delay_stats(_plan(spark, source_dir, as_of, warehouse).cleaned)


def route_delay_percentiles_approx(
    spark: SparkSession, source_dir: str, as_of: AsOf = DEFAULT_AS_OF, warehouse: str | None = None
) -> DataFrame:
    """Approximate median and p90 delay per route."""
    return R.route_delay_percentiles_approx(_plan(spark, source_dir, as_of, warehouse).cleaned)


def distinct_routes_approx(
    spark: SparkSession, source_dir: str, as_of: AsOf = DEFAULT_AS_OF, warehouse: str | None = None
) -> DataFrame:
    """Approximate distinct routes and flight numbers per airline and day."""
    return R.distinct_routes_approx(_plan(spark, source_dir, as_of, warehouse).cleaned)


def delay_histogram(
    spark: SparkSession, source_dir: str, as_of: AsOf = DEFAULT_AS_OF, warehouse: str | None = None
) -> DataFrame:
    """Departures per delay band and origin."""
    return R.delay_histogram(_plan(spark, source_dir, as_of, warehouse).cleaned)


def hourly_departure_load(
    spark: SparkSession, source_dir: str, as_of: AsOf = DEFAULT_AS_OF, warehouse: str | None = None
) -> DataFrame:
    """Departures per origin and UTC hour, busiest hours ranked."""
    return R.hourly_departure_load(_plan(spark, source_dir, as_of, warehouse).cleaned)


def departures_per_airport_cap(
    spark: SparkSession,
    source_dir: str,
    as_of: AsOf = DEFAULT_AS_OF,
    n: int = 50,
    warehouse: str | None = None,
) -> DataFrame:
    """The earliest n departures per origin."""
    return R.departures_per_airport_cap(_plan(spark, source_dir, as_of, warehouse).cleaned, n)


def unknown_airport_codes(
    spark: SparkSession, source_dir: str, as_of: AsOf = DEFAULT_AS_OF, warehouse: str | None = None
) -> DataFrame:
    """Departure codes that no airport line lists."""
    p = _plan(spark, source_dir, as_of, warehouse)
    return R.unknown_airport_codes(p.cleaned, p.airports)


def route_delay_trend(
    spark: SparkSession, source_dir: str, as_of: AsOf = DEFAULT_AS_OF, warehouse: str | None = None
) -> DataFrame:
    """Weekly flights, mean and median delay per route."""
    return R.route_delay_trend(_plan(spark, source_dir, as_of, warehouse).cleaned)


def airline_punctuality_ranking(
    spark: SparkSession,
    source_dir: str,
    as_of: AsOf = DEFAULT_AS_OF,
    min_flights: int = 1,
    warehouse: str | None = None,
) -> DataFrame:
    """Airlines ranked by on-time share across the network."""
    return R.airline_punctuality_ranking(_plan(spark, source_dir, as_of, warehouse).flights, min_flights)


def delay_by_destination(
    spark: SparkSession, source_dir: str, as_of: AsOf = DEFAULT_AS_OF, warehouse: str | None = None
) -> DataFrame:
    """Weekly mean delay and on-time share per destination airport."""
    return R.delay_by_destination(_plan(spark, source_dir, as_of, warehouse).cleaned)


def delay_propagation(spark: SparkSession, source_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """The delay each aircraft carried from its previous departure into the next one."""
    p = _plan(spark, source_dir, as_of)
    latest = latest_per_key(keyed(p.departures_raw))
    flights = validated_departures(latest, p.as_of, p.local_tz, unique_flights=True)
    return rotations.delay_propagation(flights, read_source(spark, source_dir, "aircraft_assignments"))


def weather_disruption_episodes(spark: SparkSession, source_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Spells of extreme weather per airport, with the departures they hit."""
    p = _plan(spark, source_dir, as_of)
    latest = weather_latest_per_hour(p.weather_raw).withColumn("source_timestamp", F.lit(None).cast("string"))
    return episodes.weather_disruption_episodes(p.cleaned, cleaned_weather(latest, p.as_of))


def dashboard_refresh(
    spark: SparkSession,
    source_dir: str,
    as_of: AsOf = DEFAULT_AS_OF,
    first_day: dt.date | None = dt.date(2025, 3, 15),
    last_day: dt.date | None = dt.date(2025, 3, 21),
    airlines: Sequence[str] = ("HV", "QL"),
    airports: Sequence[str] = (),
) -> DataFrame:
    """All dashboard reports for one choice of days, airlines and origin airports.

    Departures are chosen after cleaning, so imputed times still rest on all of them.
    """
    p = _plan(spark, source_dir, as_of)
    cut = [dashboard.chosen(d, first_day, last_day, airlines, airports) for d in (p.flights, p.validated, p.cleaned_marked)]
    return dashboard.dashboard(*cut, p.as_of, p.local_tz)
