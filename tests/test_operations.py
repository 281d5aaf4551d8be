"""Rotations, weather spells, missing responses and the dashboard, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from tarmac.functions.timefmt import utc_instant
from tarmac.jobs import reports as jobs
from tarmac.jobs.pipeline import metrics_history
from tarmac.operators import dashboard, enrichment, episodes, rotations, validation
from tarmac.operators import reports as R
from tarmac.operators.cleaning import CLEANED_COLUMNS
from tarmac.operators.weather import WEATHER_CLEANED_COLUMNS
from tarmac.session import configure
from tarmac.sources.refetch import refetch_plan

DAY = dt.date(2025, 4, 1)
UTC = dt.timezone.utc


def at(hour: float, day: int = 1) -> dt.datetime:
    return dt.datetime(2025, 4, day, tzinfo=UTC) + dt.timedelta(hours=hour)


def plain(value: dt.datetime) -> dt.datetime:
    return value.replace(tzinfo=None)


def test_delay_is_carried_by_the_aircraft_assigned_last(spark):
    configure(spark)
    flights = spark.createDataFrame(
        [("A1", DAY, "EVB", at(8), at(8.5)), ("A2", DAY, "DES", at(10), at(10.25)), ("A3", DAY, "EVB", at(12), None),
         ("A4", DAY, "DES", at(14), at(15)), ("A5", DAY, "EVB", at(9), at(9))],
        "flight_number STRING, flight_date DATE, departure_airport_icao STRING, "
        "scheduled_departure_time TIMESTAMP, actual_departure_time TIMESTAMP",
    )
    assigned = spark.createDataFrame(
        [(1, " a1", DAY, "q-one ", at(1)), (2, "A2", DAY, "Q-TWO", at(1)), (3, "A2", DAY, "Q-ONE", at(2)),
         (4, "A3", DAY, "Q-ONE", at(1)), (5, "A3", DAY, None, at(3)), (6, "A4", DAY, "Q-ONE", at(1)), (7, "A9", DAY, "Q-ONE", at(1))],
        "assignment_id BIGINT, flight_number STRING, flight_date DATE, registration STRING, recorded_at TIMESTAMP",
    )
    rows = {r.flight_number: r for r in rotations.delay_propagation(flights, assigned).collect()}
    assert {n: (r.registration, r.delay_min, r.previous_flight_number, r.previous_delay_min, r.carried_delay_min) for n, r in rows.items()} == {
        "A1": ("Q-ONE", 30.0, None, None, None),
        "A2": ("Q-ONE", 15.0, "A1", 30.0, 15.0),
        "A3": ("Q-ONE", None, "A2", 15.0, None),
        "A4": ("Q-ONE", 60.0, "A3", None, None),
    }


def test_departures_without_a_key_match_no_weather(spark):
    configure(spark)
    hour = "TIMESTAMP '2025-03-01 06:00:00'"
    keys = f"VALUES ('HV1', 'evb', {hour}), ('HV2', NULL, {hour}), ('HV3', 'EVB', NULL), ('HV4', NULL, NULL), ('HV5', '', {hour})"
    flights = spark.sql(f"SELECT * FROM {keys} AS f(flight_number, departure_airport_icao, rounded_scheduled_hour)")
    cleaned = flights.withColumns({c: F.lit(None) for c in CLEANED_COLUMNS if c not in flights.columns})
    readings = f"VALUES ('EVB', {hour}, 1D), ('Evb', {hour}, 2D), (NULL, {hour}, 3D), ('EVB', NULL, 4D), (NULL, NULL, 5D)"
    weather = spark.sql(f"SELECT * FROM {readings} AS w(airport_iata_code, observation_time, temperature_celsius)")
    weather = weather.withColumns({c: F.lit(None) for c in WEATHER_CLEANED_COLUMNS if c not in weather.columns})
    matched = enrichment.departures_with_weather(cleaned, weather)
    # Codes are compared in upper case, so two stations match the first departure.
    assert sorted((r.flight_number, r.temperature_celsius) for r in matched.collect()) == [("HV1", 1.0), ("HV1", 2.0)]


def test_spells_end_at_normal_and_missing_hours(spark):
    configure(spark)
    # Hours 0 and 1 are one spell, 2 is normal, 3 is extreme, 4 is missing, 5 is extreme.
    wind = {0: 30.0, 1: 40.0, 2: 10.0, 3: 26.0, 5: 27.0}
    weather = spark.createDataFrame(
        [("EVB", at(h), 5.0 + h, w) for h, w in wind.items()],
        "airport_iata_code STRING, observation_time TIMESTAMP, temperature_celsius DOUBLE, wind_speed_kph DOUBLE",
    )
    flights = spark.createDataFrame(
        [("EVB", at(0), at(0), at(0.5)), ("EVB", at(1), at(1), at(1.1)), ("EVB", at(1), at(1), None),
         ("EVB", at(2), at(2), at(2.2)), ("EVB", at(4), at(4), at(4.4)), ("DES", at(0), at(0), at(9))],
        "departure_airport_icao STRING, rounded_scheduled_hour TIMESTAMP, scheduled_departure_time TIMESTAMP, actual_departure_time TIMESTAMP",
    )
    rows = sorted(episodes.weather_disruption_episodes(flights, weather).collect(), key=lambda r: r.first_hour)
    assert [(r.first_hour, r.last_hour, r.hours, r.total_flights) for r in rows] == [
        (plain(at(0)), plain(at(1)), 2, 3), (plain(at(3)), plain(at(3)), 1, 0), (plain(at(5)), plain(at(5)), 1, 0),
    ]
    first, second = rows[0], rows[1]
    assert (first.max_wind_speed_kph, first.min_temperature_c, first.max_temperature_c) == (40.0, 5.0, 6.0)
    assert (first.avg_delay_min, round(first.on_time_percent, 6)) == (18.0, 33.333333)
    assert (second.avg_delay_min, second.on_time_percent, second.usual_delay_min) == (None, None, 18.0)


def test_a_usable_response_removes_exactly_the_days_it_covers(spark):
    configure(spark)
    as_of = dt.datetime(2025, 4, 10, 12)
    stations = spark.createDataFrame([("EVB", 1.0, 2.0)], "iata STRING, lat DOUBLE, lon DOUBLE")
    hours = {name: [1.0] * 24 for name in ("temperature_2m", "windspeed_10m", "precipitation")}
    nulls = hours | {"precipitation": [None] * 24}
    short = hours | {"windspeed_10m": [1.0]}
    day = lambda n: dt.date(2025, 4, n)
    weather = spark.createDataFrame(
        [(1, 1.0, 2.0, day(1), at(0, 2), json.dumps({"hourly": hours})), (2, 1.0, 2.0, day(2), at(0, 3), json.dumps({"hourly": nulls})),
         (3, 1.0, 2.0, day(3), at(0, 4), json.dumps({"hourly": short})), (4, 1.0, 2.0, day(4), at(13, 10), json.dumps({"hourly": hours}))],
        "fetch_id BIGINT, lat DOUBLE, lon DOUBLE, day DATE, fetched_at TIMESTAMP, payload STRING",
    )
    departures = spark.createDataFrame(
        [(1, "EVB", dt.date(2025, 1, 1), day(2), at(0, 7), '[{"type": "departure"}]'), (2, "EVB", day(3), day(9), at(1, 7), "[]"),
         (3, "EVB", day(3), day(3), at(2, 7), '{"error": "busy"}'), (4, "evb", day(4), day(4), at(2, 7), "[1]")],
        "response_id BIGINT, airport_code STRING, date_from DATE, date_to DATE, fetched_at TIMESTAMP, body STRING",
    )
    plan = refetch_plan(stations, departures, weather, as_of).collect()
    found = {(r.service, r.day): (r.attempts, r.last_attempt) for r in plan}
    assert {d: v for (s, d), v in found.items() if s == "departures"} == {
        day(3): (2, plain(at(2, 7))), day(4): (1, plain(at(1, 7))), day(5): (1, plain(at(1, 7))), day(6): (1, plain(at(1, 7))),
    }
    missing = {d for s, d in found if s == "weather"}
    assert missing == {dt.date(2025, 3, 11) + dt.timedelta(n) for n in range(31)} - {day(1), day(2)}
    assert found["weather", day(3)] == (1, plain(at(0, 4))) and found["weather", day(4)] == (0, None)


def test_destinations_by_week(spark):
    configure(spark)
    rows = [("DES", at(23, 6), at(23.5, 6)), ("DES", at(0, 7), None), ("DES", at(1, 7), at(1.1, 7))]  # 7 April is a Monday
    cleaned = spark.createDataFrame(rows, "arrival_airport_icao STRING, scheduled_departure_time TIMESTAMP, actual_departure_time TIMESTAMP")
    found = sorted(tuple(r) for r in R.delay_by_destination(cleaned).collect())
    assert found == [("DES", dt.date(2025, 3, 31), 1, 30.0, 0.0), ("DES", dt.date(2025, 4, 7), 2, 6.0, 50.0)]


def test_dashboard_without_a_choice_equals_the_reports(spark, small_dir):
    board = jobs.dashboard_refresh(spark, small_dir, first_day=None, last_day=None, airlines=())
    found = {tuple(r) for r in board.collect()}
    for name, keys in {"delay_breakdown": ["grouping", "value"], "day_night_performance": ["airline_iata_code", "is_night_flight"]}.items():
        report = dashboard.as_measures(getattr(jobs, name)(spark, small_dir), name, keys)
        assert {tuple(r) for r in report.collect()} == {r for r in found if r[0] == name}
    assert ("delay_breakdown", "all") in {r[:2] for r in found}


def test_dashboard_counts_only_chosen_departures(spark, small_dir):
    board = jobs.dashboard_refresh(spark, small_dir, airlines=("HV",)).where("report = 'delay_breakdown'").collect()
    items = {r.item for r in board}
    assert {i for i in items if i.startswith("airline_iata_code|")} == {"airline_iata_code|HV"}
    assert all("2025-03-15" <= i.split("|")[1] <= "2025-03-21" for i in items if i.startswith("flight_day|"))


def test_history_keeps_each_run_as_it_was(spark, small_dir, scratch_dir):
    first, second = "2025-03-20T12:00:00Z", "2025-04-10T12:00:00Z"
    once = {tuple(r) for r in metrics_history(spark, small_dir, [first], scratch_dir).collect()}
    both = [tuple(r) for r in metrics_history(spark, small_dir, [second, first], scratch_dir).collect()]
    assert len(both) == len(set(both)) and {r for r in both if r[0] == dt.datetime(2025, 3, 20, 12)} == once
    late = {r[1:] for r in both if r[0] == dt.datetime(2025, 4, 10, 12)}
    assert once and late and max(r[0] for r in late) > max(r[1] for r in once)


def test_history_checks_raw_departures_once_for_all_runs(spark, small_dir, scratch_dir, monkeypatch):
    calls, tag = [], validation.tag_departures
    monkeypatch.setattr(validation, "tag_departures", lambda *args: calls.append(args) or tag(*args))
    metrics_history(spark, small_dir, ["2025-03-20T12:00:00Z", "2025-04-10T12:00:00Z"], scratch_dir)
    assert len(calls) == 1


def test_each_run_validates_what_had_landed_by_then(spark):
    configure(spark)
    columns = [*validation.STAGE_NAMES, "created_at", "source_timestamp"]

    def landed(number: str, date: str, day: int) -> tuple:
        return (number, date, "PZA1", "EVB", "LDF", f"{date}T05:00:00", None, None, None, "PZA", "PZ", at(0, day), None)

    # The first lands twice, the second after the first run, the third is dated after it.
    rows = [landed("A1", "2025-04-01", 2), landed("A1", "2025-04-01", 6), landed("B2", "2025-04-01", 6), landed("C3", "2025-04-05", 2)]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} {'TIMESTAMP' if c == 'created_at' else 'STRING'}" for c in columns))
    landings = validation.first_landings(raw, dt.datetime(2025, 4, 10, 12))
    for run, numbers in ((dt.datetime(2025, 4, 3, 12), ["A1"]), (dt.datetime(2025, 4, 10, 12), ["A1", "B2", "C3"])):
        alone = validation.validated_departures(raw.where(F.col("created_at") <= utc_instant(run)), run)
        found = validation.validated_at(landings, run)
        assert sorted(r["flight_number"] for r in found.collect()) == numbers
        assert sorted(map(str, found.collect())) == sorted(map(str, alone.collect()))
