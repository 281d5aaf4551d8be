"""Parsing landed responses and the airport file, on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from pyspark.sql import functions as F

from tarmac.session import configure
from tarmac.sources.airports_csv import parse_airport_lines, read_airport_file
from tarmac.sources.departures_json import (
    departure_payload_faults,
    departures_from_payloads,
    extract_window,
)
from tarmac.sources.weather_json import (
    hourly_weather_from_payloads,
    station_day_weather,
    weather_payload_faults,
)

PAYLOAD_SCHEMA = "response_id BIGINT, airport_code STRING, date_from DATE, date_to DATE, fetched_at TIMESTAMP, body STRING"
FETCHED = dt.datetime(2025, 3, 27, 6, 5, 11)


def _record(number="PZ821", sched="2025-03-22t05:35:00.000", **drop):
    rec = {
        "type": "departure",
        "status": "landed",
        "departure": {"iataCode": "EVB", "scheduledTime": sched, "actualTime": "2025-03-22t05:40:00.000"},
        "arrival": {"iataCode": "LDF"},
        "airline": {"name": "Pazuro Air", "iataCode": "PZ", "icaoCode": "PZA"},
        "flight": {"number": number, "icaoNumber": "PZA821"},
    }
    for key in drop:
        rec.pop(key)
    return rec


def _payloads(spark):
    # Made-up responses: a normal one, repeats, error and empty bodies and
    # records missing parts.
    no_sched = _record(number="PZ9")
    no_sched["departure"].pop("scheduledTime")
    bodies = [
        (1, json.dumps([_record(), _record(number=" pz822 ")])),
        (2, json.dumps({"error": {"code": 104, "text": "limit reached"}})),
        (3, "[]"),
        (4, json.dumps([_record(flight=True), _record(departure=True), no_sched])),
        (5, json.dumps([_record()])),
        (6, "not json at all"),
    ]
    rows = [(i, "EVB", dt.date(2025, 3, 20), dt.date(2025, 3, 23), FETCHED, b) for i, b in bodies]
    return spark.createDataFrame(rows, PAYLOAD_SCHEMA)


def test_departures_from_payloads_flattens_records(spark):
    configure(spark)
    out = departures_from_payloads(_payloads(spark), with_response_id=True).collect()
    assert sorted((r.response_id, r.flight_number) for r in out) == [
        (1, " pz822 "),
        (1, "PZ821"),
        (4, "PZ9"),
        (5, "PZ821"),
    ]
    first = next(r for r in out if r.response_id == 1 and r.flight_number == "PZ821")
    assert first.flight_date == "2025-03-22"
    assert first.est_departure_icao == "EVB" and first.est_arrival_icao == "LDF"
    assert first.estimated_time is None
    assert first.created_at == FETCHED
    assert first.source_timestamp == first.scheduled_time == "2025-03-22t05:35:00.000"
    missing = next(r for r in out if r.flight_number == "PZ9")
    assert missing.flight_date == "" and missing.scheduled_time is None


def test_departure_payload_faults(spark):
    configure(spark)
    faults = sorted(
        (r.response_id, r.element_index, r.reason)
        for r in departure_payload_faults(_payloads(spark)).collect()
    )
    assert faults == [
        (2, None, "not_array"),
        (3, None, "empty"),
        (4, 0, "missing_flight"),
        (4, 1, "missing_departure"),
        (4, 2, "missing_scheduled_time"),
        (6, None, "not_array"),
    ]


def test_extract_window_bounds_are_inclusive(spark):
    configure(spark)
    days = ["2025-03-11", "2025-03-10", "2025-04-06", "2025-04-07", "", "TBA"]
    rows = [(d, c) for d in days for c in ("EVB", "evb")]
    raw = spark.createDataFrame(rows, "flight_date STRING, est_departure_icao STRING")
    out = extract_window(raw, ["EVB"], dt.date(2025, 4, 10)).collect()
    assert sorted(r.flight_date for r in out) == ["2025-03-11", "2025-04-06"]


WEATHER_SCHEMA = "fetch_id BIGINT, lat DOUBLE, lon DOUBLE, day DATE, fetched_at TIMESTAMP, payload STRING"


def _hourly(temps, winds=None, precs=None):
    hourly = {"temperature_2m": temps}
    if winds is not None:
        hourly["windspeed_10m"] = winds
    if precs is not None:
        hourly["precipitation"] = precs
    return json.dumps({"latitude": 1.0, "hourly": hourly})


def test_hourly_weather_expansion_and_faults(spark):
    configure(spark)
    full = [float(i) for i in range(24)]
    # Made-up responses: complete, short wind array, null entries, error
    # object, no temperature array.
    payloads = [
        (1, _hourly(full, full, full)),
        (2, _hourly(full, full[:20], full)),
        (3, _hourly([None] + full[1:], full, full)),
        (4, json.dumps({"error": True, "reason": "bad request"})),
        (5, json.dumps({"hourly": {"windspeed_10m": full}})),
    ]
    day = dt.date(2025, 3, 30)
    df = spark.createDataFrame(
        [(i, 44.4, 6.6, day, FETCHED, p) for i, p in payloads], WEATHER_SCHEMA
    )
    rows = hourly_weather_from_payloads(df).collect()
    assert sorted({r.fetch_id for r in rows}) == [1, 2, 3]
    assert len(rows) == 72
    two = sorted((r for r in rows if r.fetch_id == 2), key=lambda r: r.timestamp)
    assert two[19].wind_speed == 19.0 and two[20].wind_speed is None
    assert two[23].timestamp == dt.datetime(2025, 3, 30, 23, 0)
    assert two[23].source_timestamp == "2025-03-30T23:00:00"
    three = min((r for r in rows if r.fetch_id == 3), key=lambda r: r.timestamp)
    assert three.temperature is None
    faults = sorted((r.fetch_id, r.reason) for r in weather_payload_faults(df).collect())
    assert faults == [(2, "short_arrays"), (3, "null_values"), (4, "no_hourly"), (5, "no_temperature")]


def test_station_days_take_latest_fetch_in_window(spark):
    configure(spark)
    stations = spark.createDataFrame([("EVB", 47.6, 4.8), ("DES", 46.9, 2.8)], "iata STRING, lat DOUBLE, lon DOUBLE")
    full = [1.0] * 24
    later = [2.0] * 24
    rows = [
        (1, 47.6, 4.8, dt.date(2025, 4, 10), dt.datetime(2025, 4, 10, 1), _hourly(full, full, full)),
        (2, 47.6, 4.8, dt.date(2025, 4, 10), dt.datetime(2025, 4, 10, 5), _hourly(later, later, later)),
        (3, 47.6, 4.8, dt.date(2025, 3, 10), dt.datetime(2025, 3, 11, 5), _hourly(full, full, full)),
        (4, 46.9, 2.8, dt.date(2025, 3, 11), dt.datetime(2025, 3, 12, 5), _hourly(full, full, full)),
        (5, 10.0, 10.0, dt.date(2025, 4, 1), dt.datetime(2025, 4, 2, 5), _hourly(full, full, full)),
    ]
    payloads = spark.createDataFrame(rows, WEATHER_SCHEMA)
    out = station_day_weather(stations, payloads, dt.date(2025, 4, 10)).collect()
    by_station = {}
    for r in out:
        by_station.setdefault(r.iata, set()).add((r.source_timestamp, r.temperature))
    assert by_station == {"EVB": {("2025-04-10", 2.0)}, "DES": {("2025-03-11", 1.0)}}
    assert len(out) == 48


def test_airport_lines_parse(spark):
    # Made-up airport lines: quoted commas and quotes, \N, missing-value
    # spellings, a short line, a blank line and extra fields.
    lines = [
        (1, '3768,"Ulsal, ""Big"" Airport","Colhilnor","Belmark","GTL","GGTL",-30.249674,152.143194,228,1.0,"E"'),
        (2, '597," Kalis Field ",\\N,"Belmark","VYC","XVYC",0.594797,-47.785272'),
        (3, '12,"Short Strip",NA,N/A,"SHS"'),
        (4, "   "),
        (5, '13,"Closed Field","","NULL",,,abc,1.5'),
    ]
    df = spark.createDataFrame(lines, "line_no BIGINT, line STRING")
    got = {r.line_no: r for r in parse_airport_lines(df).collect()}
    assert sorted(got) == [1, 2, 3, 5]
    assert got[1].airport_name == 'Ulsal, "Big" Airport' and got[1].longitude == 152.143194
    assert got[2].airport_name == " Kalis Field " and got[2].city == "\\N"
    assert (got[3].city, got[3].country, got[3].iata_code, got[3].icao) == (None, None, "SHS", None)
    assert (got[5].city, got[5].country, got[5].iata_code, got[5].latitude, got[5].longitude) == (
        None,
        None,
        None,
        None,
        1.5,
    )
    assert parse_airport_lines(df).where(F.col("line_no") == 3).first().latitude is None


def test_read_airport_file_from_text(spark, scratch_dir):
    import os

    path = os.path.join(scratch_dir, "airports.dat")
    # Made-up airport lines written as a headerless CSV file.
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('1,"Alpha Field","Town","Land","AAA","XAAA",1.5,2.5,10\n')
        fh.write('2,"Beta, ""Old"" Strip",\\N,"Land","BBB",,abc,3.0\n')
    rows = read_airport_file(spark, path).orderBy("line_no").collect()
    assert [(r.iata_code, r.airport_name, r.city, r.latitude) for r in rows] == [
        ("AAA", "Alpha Field", "Town", 1.5),
        ("BBB", 'Beta, "Old" Strip', "\\N", None),
    ]
    assert rows[0].line_no < rows[1].line_no
    assert read_airport_file(spark, os.path.join(scratch_dir, "absent.dat"), missing_ok=True).count() == 0
    with pytest.raises(Exception):
        read_airport_file(spark, os.path.join(scratch_dir, "absent.dat")).count()


def test_a_bad_element_costs_only_itself(spark):
    from tarmac.sources.departures_json import departure_payload_faults, departures_from_payloads

    # Made-up response with a number among its records.
    good = '{"flight": {"number": "QL1"}, "departure": {"iataCode": "AAA", "scheduledTime": "2025-03-24T11:45:00"}}'
    rows = spark.sql(f"SELECT 1L AS response_id, current_timestamp() AS fetched_at, '[{good}, 5, {good}]' AS body")
    assert departures_from_payloads(rows).count() == 2
    assert [r["element_index"] for r in departure_payload_faults(rows).collect()] == [1]


def test_one_pass_gives_rows_and_fault_counts(spark, tmp_path):
    from collections import Counter

    from tarmac.sources.departures_json import FAULTS, observed_faults, parsed_records, raw_departures

    counted, faults = observed_faults(parsed_records(_payloads(spark)))
    raw_departures(counted).write.parquet(str(tmp_path / "rows"))
    expected = Counter(r["reason"] for r in departure_payload_faults(_payloads(spark)).collect())
    assert expected and faults.get == {fault: expected[fault] for fault in FAULTS}
    assert spark.read.parquet(str(tmp_path / "rows")).count() == departures_from_payloads(_payloads(spark)).count()


def test_filters_on_departures_read_records_already_parsed(spark):
    configure(spark)
    payloads = spark.createDataFrame([(1, "EVB", None, None, FETCHED, json.dumps([_record()]))], PAYLOAD_SCHEMA)
    found = extract_window(departures_from_payloads(payloads), ["EVB"], dt.date(2025, 4, 10))
    plan = found._jdf.queryExecution().optimizedPlan().toString().splitlines()
    filters = [line for line in plan if "Filter" in line]
    assert filters and not any("from_json" in line for line in filters)
    assert [r["flight_number"] for r in found.collect()] == ["PZ821"]
