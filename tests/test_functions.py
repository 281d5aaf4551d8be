"""Expression helpers: time parsing, hour rounding, exact rounding, trimming."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tarmac.functions import (
    parse_iso_date,
    parse_iso_utc,
    round2_ratio,
    round_to_hour_local_half_even,
    trim_unicode,
)
from tarmac.session import configure


def test_parse_iso_utc_accepts_only_iso_local_times(spark):
    configure(spark)
    texts = [
        "2025-03-24t11:45:00.000",
        "2025-03-24T11:45:00",
        "2025-03-24T11:45",
        "TBA",
        "not-a-time",
        " 2025-03-24T11:45",
        "2025-02-30T11:45",
        "2025-03-24 11:45:00",
        None,
    ]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_iso_utc(F.col("s"))).collect()]
    hit = dt.datetime(2025, 3, 24, 11, 45)
    assert got == [hit, hit, hit, None, None, None, None, None, None]


def test_parse_iso_date(spark):
    df = spark.createDataFrame([("2025-03-01",), ("",), ("TBA",), ("2025-13-01",)], "s string")
    got = [r[0] for r in df.select(parse_iso_date(F.col("s"))).collect()]
    assert got == [dt.date(2025, 3, 1), None, None, None]


# Input (UTC), expected rounded hour (UTC): winter and summer ties, a value just
# past a tie, the skipped hour in spring and the repeated hour in autumn.
ROUNDING_CASES = [
    ("2024-01-10 09:30:00", "2024-01-10 09:00:00"),
    ("2024-01-10 10:30:00", "2024-01-10 11:00:00"),
    ("2024-01-10 09:30:01", "2024-01-10 10:00:00"),
    ("2024-06-07 10:30:00", "2024-06-07 10:00:00"),
    ("2024-06-07 11:30:00", "2024-06-07 12:00:00"),
    ("2024-03-31 00:45:00", "2024-03-31 01:00:00"),
    ("2024-10-27 00:10:00", "2024-10-27 00:00:00"),
    ("2024-10-27 01:10:00", "2024-10-27 01:00:00"),
    ("2024-01-10 09:29:59", "2024-01-10 09:00:00"),
]


@pytest.mark.parametrize("given, expected", ROUNDING_CASES)
def test_round_to_hour_ties_go_to_even_paris_hour(spark, given, expected):
    configure(spark)
    df = spark.createDataFrame([(given,)], "s string").select(F.col("s").cast("timestamp").alias("t"))
    got = df.select(round_to_hour_local_half_even(F.col("t"), "Europe/Paris")).first()[0]
    assert got == dt.datetime.fromisoformat(expected)


@pytest.mark.parametrize(
    "num, den, expected",
    [
        (1005, 1000, 1.01),
        (-1005, 1000, -1.01),
        (1, 3, 0.33),
        (2, 3, 0.67),
        (0, 5, 0.0),
        (5, 0, None),
        (12345678901234567, 1000, 12345678901234.57),
        (1, 200, 0.01),
        (-1, 200, -0.01),
        (1, 201, 0.0),
    ],
)
def test_round2_ratio_is_exact_half_away_from_zero(spark, num, den, expected):
    df = spark.createDataFrame([(num, den)], "n bigint, d bigint")
    got = df.select(round2_ratio(F.col("n"), F.col("d"))).first()[0]
    assert got == expected


def test_trim_unicode_strips_tabs_and_unicode_spaces(spark):
    # Made-up values with tab, no-break space and ideographic space padding.
    df = spark.createDataFrame([("\t af1  ",), ("　QL579\n",), (None,), ("a b",)], "s string")
    got = [r[0] for r in df.select(trim_unicode(F.col("s"))).collect()]
    assert got == ["af1", "QL579", None, "a b"]


def test_times_that_end_in_a_line_break_are_no_times(spark):
    from tarmac.functions.timefmt import parse_iso_date, parse_iso_utc

    rows = spark.createDataFrame([("2025-03-24T11:45:00\n", "2025-03-24\n"), ("2025-03-24T11:45:00", "2025-03-24")], "t string, d string")
    got = rows.select(parse_iso_utc(F.col("t")).isNull(), parse_iso_date(F.col("d")).isNull()).collect()
    assert [tuple(r) for r in got] == [(True, True), (False, False)]
