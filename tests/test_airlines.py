"""Departures get the code of their airline, and keep all else."""

from __future__ import annotations

from tarmac.operators.airlines import airline_codes, airline_directory, with_directory


def test_missing_codes_come_from_the_icao_code_or_the_name(spark):
    # Made-up carriers.
    rows = [("aa ", "AAA", "Alpha"), ("AA", "AAA", "Alpha"), ("AB", "AAA", "Alpha"), (None, "aaa", None), ("", None, "Alpha"), (None, None, "Other"), (None, None, None)]
    raw = spark.createDataFrame([(k, *r, "kept") for k, r in enumerate(rows)], "k int, airline_iata string, airline_icao string, airline string, n string")
    codes = airline_codes(raw)
    directory = airline_directory(codes)
    entries = {r["airline_iata"]: tuple(r)[1:] for r in directory.collect()}
    assert entries == {"AA": ("AAA", "Alpha", 4, 2), "AB": ("AAA", "Alpha", 1, 0), None: (None, None, 2, 2)}
    named = with_directory(raw, codes, directory)
    assert named.columns == raw.columns
    got = {r["k"]: (r["airline_iata"], r["airline_icao"], r["airline"], r["n"]) for r in named.collect()}
    alpha = ("AA", "AAA", "Alpha", "kept")
    assert got == {0: alpha, 1: alpha, 2: ("AB", "AAA", "Alpha", "kept"), 3: alpha, 4: alpha, 5: (None, None, None, "kept"), 6: (None, None, None, "kept")}
