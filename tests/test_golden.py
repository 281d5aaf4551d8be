"""A hand-made day of departures that sits on every threshold of the rules.

All rows are made up for the test. Times are UTC in January 2024 (Paris is
one hour ahead) and the run instant is 2024-01-15 12:00 UTC.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tarmac.operators import metrics
from tarmac.plans.stage import StagePlan
from tarmac.session import configure

AS_OF = dt.datetime(2024, 1, 15, 12, 0)
RAW_SCHEMA = (
    "flight_number STRING, flight_date STRING, icao24 STRING, est_departure_icao STRING, "
    "est_arrival_icao STRING, scheduled_time STRING, estimated_time STRING, actual_time STRING, "
    "airline STRING, airline_icao STRING, airline_iata STRING, created_at TIMESTAMP, "
    "source_timestamp STRING"
)
AIRLINES = {"AF": ("Air France", "AFR"), "TO": ("Transavia", "TVF"), None: (None, None)}


def _flight(number, origin, dest, sched, actual, iata, landed="2024-01-15 00:00:00"):
    name, icao = AIRLINES[iata]
    return (
        number,
        sched[:10] if sched else "",
        None,
        origin,
        dest,
        sched,
        None,
        actual,
        name,
        icao,
        iata,
        dt.datetime.fromisoformat(landed),
        sched,
    )


FLIGHTS = [
    _flight(" af1 ", "cdg", "jfk", "2024-01-13T05:00:00", "2024-01-13T05:10:00", "AF"),
    _flight("AF2", "CDG", "JFK", "2024-01-13T09:30:00", "2024-01-13T09:51:00", "AF"),
    _flight("AF3", "CDG", "JFK", "2024-01-13T10:30:00", None, "AF"),
    _flight("AF4", "CDG", "JFK", "2024-01-13T12:00:00", "2024-01-13T11:55:00", "AF"),
    _flight("AF5", "CDG", "LHR", "2024-01-12T23:10:00", "2024-01-12T23:25:00", "AF"),
    _flight("TO6", "ORY", "MAD", "2024-01-13T08:00:00", None, "TO"),
    _flight("TO7", "ORY", "MAD", "2024-01-14T12:00:00", None, "TO"),
    _flight("TO8", "ORY", "MAD", "2024-01-16T08:00:00", None, "TO"),
    _flight("ZZ9", "ZZZ", "JFK", "2024-01-10T14:00:00", "2024-01-11T14:01:00", None),
    _flight("AF2", "CDG", "JFK", "2024-01-13T09:30:00", "2024-01-13T09:51:00", "AF", "2024-01-15 06:00:00"),
    _flight(None, "CDG", "FCO", "2024-01-13T15:00:00", "2024-01-13T15:05:00", "AF"),
    _flight("AF12", "CDG", "JFK", None, None, "AF"),
]

WEATHER = [
    ("CDG", "2024-01-12 23:00:00", -10.0, 25.0, 1.0),
    ("CDG", "2024-01-13 05:00:00", -11.0, 10.0, 0.0),
    ("CDG", "2024-01-13 09:00:00", 2.0, 50.0, 0.5),
    ("CDG", "2024-01-13 11:00:00", None, 50.1, 0.0),
    ("ORY", "2024-01-14 12:00:00", 40.0, None, 0.0),
]

AIRPORT_LINES = [
    (1, '1382,"Charles de Gaulle International Airport","Paris","France","CDG","LFPG",49.0097,2.5479,392,1,"E","Europe/Paris","airport","OurAirports"'),
    (2, '1386,"Paris-Orly Airport","Paris","France","ORY","LFPO",48.7262,2.3652,291,1,"E","Europe/Paris","airport","OurAirports"'),
]

# flight_day, origin, airline, total, completed, delay, on time %, extreme,
# temperature, wind, precipitation, night, day
EXPECTED = [
    (dt.date(2024, 1, 10), "ZZZ", "undefined", 1, 1, 1441.0, 0.0, 0, None, None, None, 0, 1),
    (dt.date(2024, 1, 12), "CDG", "AF", 1, 1, 15.0, 100.0, 0, -10.0, 25.0, 1.0, 1, 0),
    (dt.date(2024, 1, 13), "CDG", "AF", 3, 3, 15.5, 33.33, 3, -2.33, 36.67, 0.17, 1, 2),
    (dt.date(2024, 1, 14), "ORY", "TO", 1, 0, None, 0.0, 0, 40.0, None, 0.0, 0, 1),
]


@pytest.fixture(scope="module")
def plan(spark):
    configure(spark)
    raw = spark.createDataFrame(FLIGHTS, RAW_SCHEMA)
    weather = spark.createDataFrame(
        [(c, h, t, w, p, 49.0, 2.5, dt.datetime(2024, 1, 15), h[:10]) for c, h, t, w, p in WEATHER],
        "iata STRING, ts STRING, temperature DOUBLE, wind_speed DOUBLE, precipitation DOUBLE, "
        "lat DOUBLE, lon DOUBLE, created_at TIMESTAMP, source_timestamp STRING",
    ).withColumn("timestamp", F.col("ts").cast("timestamp_ntz")).drop("ts")
    lines = spark.createDataFrame(AIRPORT_LINES, "line_no BIGINT, line STRING")
    return StagePlan(departures_raw=raw, weather_raw=weather, airport_lines=lines, as_of=AS_OF)


def test_gold_rows_match_the_worked_example(plan):
    rows = metrics.daily_metrics(plan.flights).collect()
    got = [
        (
            r.flight_day,
            r.departure_airport_icao_code,
            r.airline_iata_code,
            r.total_flights,
            r.completed_flights,
            r.avg_delay_min,
            r.on_time_percent,
            r.extreme_weather_flights,
            r.avg_temperature_c,
            r.avg_wind_speed_kph,
            r.avg_precipitation_mm,
            r.night_flight_count,
            r.day_flight_count,
        )
        for r in rows
    ]
    assert got == EXPECTED
    names = {r.departure_airport_icao_code: r.airport_name for r in rows}
    assert names["ZZZ"] is None
    assert names["CDG"] == "Charles de Gaulle International Airport"


def test_cleaning_decisions(plan):
    cleaned = {r.flight_number: r for r in plan.cleaned.collect()}
    assert sorted(cleaned) == ["AF1", "AF2", "AF3", "AF5", "TO7", "ZZ9"]
    assert cleaned["AF3"].actual_departure_time == dt.datetime(2024, 1, 13, 10, 45, 30)
    assert cleaned["AF2"].rounded_scheduled_hour == dt.datetime(2024, 1, 13, 9, 0)
    assert cleaned["AF3"].rounded_scheduled_hour == dt.datetime(2024, 1, 13, 11, 0)
    assert cleaned["AF1"].is_night_flight and cleaned["AF1"].is_morning_flight
    assert cleaned["AF5"].is_weekend and cleaned["AF5"].flight_date == dt.date(2024, 1, 12)
    assert cleaned["ZZ9"].airline_iata_code == "undefined"
    assert cleaned["TO7"].actual_departure_time is None


def test_weather_fill_and_wind_mask(plan):
    w = {r.observation_time: r for r in plan.weather.collect()}
    eleven = w[dt.datetime(2024, 1, 13, 11, 0)]
    assert (eleven.temperature_celsius, eleven.wind_speed_kph) == (2.0, 50.0)
    ory = w[dt.datetime(2024, 1, 14, 12, 0)]
    assert ory.wind_speed_kph is None


def test_gold_invariants(plan):
    gold = metrics.daily_metrics(plan.flights)
    bad = gold.where(
        (F.col("night_flight_count") + F.col("day_flight_count") != F.col("total_flights"))
        | (F.col("completed_flights") > F.col("total_flights"))
    )
    assert bad.count() == 0
    assert gold.agg(F.sum("total_flights")).first()[0] == plan.cleaned.count()


def test_gold_does_not_depend_on_input_partitioning(spark, small_dir):
    from tarmac.sources.tables import read_source

    configure(spark)
    base = StagePlan.from_sources(spark, small_dir)
    rows = sorted(map(tuple, base.gold.collect()))
    for parts in (1, 7):
        spread = StagePlan(
            departures_raw=read_source(spark, small_dir, "departures_raw").repartition(parts),
            weather_raw=read_source(spark, small_dir, "weather_raw").repartition(parts),
            airport_lines=read_source(spark, small_dir, "airport_lines"),
            as_of=base.as_of,
        )
        assert sorted(map(tuple, spread.gold.collect())) == rows


def test_command_line_runs_a_job(spark, small_dir, scratch_dir):
    import os

    from tarmac.__main__ import main

    out = os.path.join(scratch_dir, "out")
    main(["daily_flight_counts", small_dir, "--output", out])
    assert spark.read.parquet(out).count() > 0


def test_literal_null_text_and_load_column_options(spark):
    configure(spark)
    raw = spark.createDataFrame(FLIGHTS, RAW_SCHEMA)
    from tarmac.operators.validation import validated_departures

    default = {r.flight_number for r in validated_departures(raw, AS_OF).collect()}
    assert None not in default
    literal = validated_departures(raw, AS_OF, stringify_nulls=True).collect()
    numbers = sorted(r.flight_number for r in literal)
    # The missing flight number survives as the text NONE; the missing airline
    # of ZZ9 stays as the text None instead of 'undefined'.
    assert "NONE" in numbers
    assert next(r for r in literal if r.flight_number == "ZZ9").airline_iata_code == "None"
    repeats = validated_departures(raw, AS_OF, compare_load_columns=True).collect()
    assert [r.flight_number for r in repeats].count("AF2") == 2
    assert [r.flight_number for r in validated_departures(raw, AS_OF).collect()].count("AF2") == 1
