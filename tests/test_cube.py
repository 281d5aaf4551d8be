"""Reports made from the stored cube equal those made from the departures."""

from __future__ import annotations

import datetime as dt

import pytest

from tarmac.jobs import publish
from tarmac.operators import cube, dashboard, reports
from tarmac.plans.stage import StagePlan
from tarmac.plans.warehouse import Warehouse

CHOICES = [
    {},
    {"first_day": dt.date(2025, 3, 10), "last_day": dt.date(2025, 3, 30), "airlines": ("HV", "QL")},
    {"airlines": ("no such airline",)},
]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reports_from_the_cube_equal_those_from_departures(spark, data_root, scratch_dir, folder):
    source = f"{data_root}/{folder}"
    stored = publish.report_cube(spark, source, warehouse=scratch_dir)
    flights = StagePlan.from_sources(spark, source).flights.persist()
    assert stored.count() < flights.count() == stored.agg({"total_flights": "sum"}).first()[0]
    busiest = stored.groupBy("departure_airport_icao").sum("total_flights").orderBy("sum(total_flights)", ascending=False).first()[0]
    for choice in [*CHOICES, {"airports": (busiest,)}]:
        few = dashboard.chosen(flights, **choice)
        for name in cube.REPORTS:
            found = publish.report_from_cube(spark, source, name, warehouse=scratch_dir, **choice)
            expected = getattr(reports, name)(few)
            assert found.dtypes == expected.dtypes, name
            assert _rows(found) == _rows(expected), (name, choice)
    flights.unpersist()
    assert Warehouse(spark, scratch_dir).read("metrics.report_cube").columns == stored.columns
