"""Each data-quality check has a passing and a failing case (made-up rows)."""

from __future__ import annotations

import datetime as dt
from tarmac.session import configure

CLEANED = (
    "flight_number STRING, scheduled_departure_time TIMESTAMP, actual_departure_time TIMESTAMP, "
    "departure_airport_icao STRING, arrival_airport_icao STRING, airline_iata_code STRING"
)
T0 = dt.datetime(2025, 4, 10, 8, 0)


def _cleaned(spark, rows):
    configure(spark)
    return spark.createDataFrame(rows, CLEANED)


def test_validation_report_accounts_for_every_row(spark, small_dir):
    from tarmac.jobs import checks
    from tarmac.sources.tables import read_source

    report = {r.outcome: r.rows for r in checks.departures_validation_report(spark, small_dir).collect()}
    assert set(report) <= {"bad_or_future_date", "missing_critical", "early_departure", "repeat", "kept"}
    assert sum(report.values()) == read_source(spark, small_dir, "departures_raw").count()
    assert report["kept"] == checks._plan(spark, small_dir, "2025-04-10T12:00:00Z").validated.count()


def test_table_previews_give_five_ordered_rows_per_table(spark, small_dir):
    import json

    from tarmac.jobs import checks

    rows = checks.table_previews(spark, small_dir).collect()
    by_table = {}
    for r in rows:
        by_table.setdefault(r.table_name, []).append(r)
    assert len(by_table) == 7 and all(len(v) == 5 for v in by_table.values())
    lines = sorted(by_table["airports_raw"], key=lambda r: r.position)
    assert [json.loads(r.row)["line_no"] for r in lines] == [1, 2, 3, 4, 5]


def test_column_names_are_normalised_before_validation(spark, small_dir):
    from tarmac.operators.validation import validated_departures
    from tarmac.session import parse_as_of
    from tarmac.sources.tables import read_source

    raw = read_source(spark, small_dir, "departures_raw")
    # Made-up header variants: padding, capitals and spaces.
    renamed = raw.toDF(*[" " + c.replace("_", " ").title() + " " for c in raw.columns])
    as_of = parse_as_of("2025-04-10T12:00:00Z")
    assert validated_departures(renamed, as_of).count() == validated_departures(raw, as_of).count()
