"""Expression helpers against independent implementations on many random
values, each checked in one Spark job."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
from pyspark.sql import functions as F

from tarmac.functions import round2_ratio, round_to_hour_local_half_even
from tarmac.session import configure


def test_round2_ratio_matches_decimal_rounding(spark):
    rng = random.Random(11)
    # Quotients stay below 10**11, where a double holds two decimals exactly.
    pairs = [(rng.randint(-10**15, 10**15), rng.randint(10**4, 10**9)) for _ in range(3000)]
    # Exact ties and values next to them.
    pairs += [(k * 10 + 5, 1000) for k in range(-50, 50)] + [(1, 200), (-1, 200), (199, 200)]
    df = spark.createDataFrame(pairs, "n bigint, d bigint")
    got = df.select("n", "d", round2_ratio(F.col("n"), F.col("d")).alias("r")).collect()
    for row in got:
        expected = (Decimal(row.n) / Decimal(row.d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert row.r == float(expected), (row.n, row.d)


def test_hour_rounding_matches_wall_clock_rounding(spark):
    configure(spark)
    rng = random.Random(5)
    start = dt.datetime(2024, 1, 1)
    stamps = [start + dt.timedelta(minutes=30 * rng.randint(0, 2 * 24 * 730)) for _ in range(1500)]
    stamps += [start + dt.timedelta(seconds=rng.randint(0, 86400 * 730)) for _ in range(1500)]
    expected = {}
    for ts in stamps:
        local = pd.Timestamp(ts, tz="UTC").tz_convert("Europe/Paris")
        try:
            rounded = local.round("h")
        except (ValueError, OverflowError):
            continue  # the wall clock rounds into a skipped or repeated hour
        expected[ts] = rounded.tz_convert("UTC").tz_localize(None).to_pydatetime()
    df = spark.createDataFrame([(ts.isoformat(sep=" "),) for ts in expected], "s string")
    rows = df.select(
        F.col("s"),
        round_to_hour_local_half_even(F.col("s").cast("timestamp"), "Europe/Paris").alias("r"),
    ).collect()
    assert len(rows) == len(expected) > 2500
    for row in rows:
        assert row.r == expected[dt.datetime.fromisoformat(row.s)], row.s
