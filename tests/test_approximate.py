"""Approximate reports against exact brute-force answers."""

from __future__ import annotations

import math
from collections import defaultdict

from tarmac.jobs import reports, stage


def test_distinct_routes_within_five_percent(spark, small_dir):
    approx = {(r.airline_iata_code, r.flight_day): r for r in reports.distinct_routes_approx(spark, small_dir).collect()}
    exact_routes, exact_numbers, flights = defaultdict(set), defaultdict(set), defaultdict(int)
    for r in stage.departures_cleaned(spark, small_dir).collect():
        key = (r.airline_iata_code, r.scheduled_departure_time.date())
        exact_routes[key].add((r.departure_airport_icao, r.arrival_airport_icao))
        exact_numbers[key].add(r.flight_number)
        flights[key] += 1
    assert set(approx) == set(flights)
    for key, row in approx.items():
        assert row.flights == flights[key]
        assert abs(row.routes - len(exact_routes[key])) <= 0.05 * len(exact_routes[key])
        assert abs(row.flight_numbers - len(exact_numbers[key])) <= 0.05 * len(exact_numbers[key])


def test_route_percentiles_within_one_percent_of_rank(spark, small_dir):
    delays = defaultdict(list)
    for r in stage.departures_cleaned(spark, small_dir).collect():
        if r.actual_departure_time is not None:
            d = (r.actual_departure_time - r.scheduled_departure_time).total_seconds() / 60
            delays[(r.departure_airport_icao, r.arrival_airport_icao)].append(d)
    rows = reports.route_delay_percentiles_approx(spark, small_dir).collect()
    assert {(r.departure_airport_icao, r.arrival_airport_icao) for r in rows} == set(delays)
    for r in rows:
        values = sorted(delays[(r.departure_airport_icao, r.arrival_airport_icao)])
        n = len(values)
        assert r.n == n
        slack = max(1, math.floor(0.01 * n))
        for q, got in ((0.5, r.p50_delay_min), (0.9, r.p90_delay_min)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - got) < 1e-9]
            assert ranks and min(abs(k - target) for k in ranks) <= slack
