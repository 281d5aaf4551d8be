"""Inputs where one key holds a third of all rows: exact copies of one
landing, one busy route and one busy origin. Results must stay whole."""

from __future__ import annotations

import datetime as dt
from statistics import median

from pyspark.sql import functions as F

from tarmac.operators import cleaning, metrics
from tarmac.operators.enrichment import flight_rows
from tarmac.operators.validation import validated_departures
from tarmac.session import configure

AS_OF = dt.datetime(2025, 4, 10, 12, 0)


def _raw(spark, n=30000):
    # Made-up departures: ids < n/3 are copies of one landing, ids < 2n/3 fly
    # the same route from the same origin, the rest spread over 50 routes.
    i = F.col("id")
    third = n // 3
    minute = (i % 600).cast("int")
    sched = F.make_timestamp(F.lit(2025), F.lit(3), (i % 28 + 1).cast("int"), (minute / 60).cast("int") + 6, minute % 60, F.lit(0))
    text = F.date_format(sched, "yyyy-MM-dd'T'HH:mm:ss")
    actual = F.date_format(sched + F.make_interval(mins=(i % 37).cast("int")), "yyyy-MM-dd'T'HH:mm:ss")
    copy = i < third
    busy = i < 2 * third
    return spark.range(n).select(
        F.when(copy, F.lit("HV1")).otherwise(F.concat(F.lit("HV"), i.cast("string"))).alias("flight_number"),
        F.when(copy, F.lit("2025-03-01")).otherwise(F.substring(text, 1, 10)).alias("flight_date"),
        F.lit("HVA1").alias("icao24"),
        F.when(busy, F.lit("EVB")).otherwise(F.concat(F.lit("O"), (i % 50).cast("string"))).alias("est_departure_icao"),
        F.when(busy, F.lit("DES")).otherwise(F.lit("VUR")).alias("est_arrival_icao"),
        F.when(copy, F.lit("2025-03-01T06:00:00")).otherwise(text).alias("scheduled_time"),
        F.lit(None).cast("string").alias("estimated_time"),
        F.when(copy, F.lit("2025-03-01T06:20:00")).otherwise(F.when(i % 10 == 0, None).otherwise(actual)).alias("actual_time"),
        F.lit("Harvane Airways").alias("airline"),
        F.lit("HVA").alias("airline_icao"),
        F.lit("HV").alias("airline_iata"),
        F.lit(dt.datetime(2025, 4, 1)).alias("created_at"),
        F.when(copy, F.lit("2025-03-01T06:00:00")).otherwise(text).alias("source_timestamp"),
    )


def test_hot_copies_and_busy_route_stay_whole(spark):
    configure(spark)
    n = 30000
    raw = _raw(spark, n)
    validated = validated_departures(raw, AS_OF)
    # All copies collapse into one row; every other departure stays.
    assert validated.count() == n - n // 3 + 1
    medians = {(r[0], r[1]): r for r in cleaning.route_median_delay(validated).collect()}
    busy = medians[("EVB", "DES")]
    assert busy.observed == validated.where("departure_airport_icao = 'EVB' AND actual_departure_time IS NOT NULL").count()
    cleaned = cleaning.cleaned_departures(validated, AS_OF)
    # Departures without an actual time on the busy route get its median.
    assert cleaned.where("departure_airport_icao = 'EVB' AND actual_departure_time IS NULL").count() == 0
    weather = spark.createDataFrame(
        [], "observation_time TIMESTAMP, temperature_celsius DOUBLE, wind_speed_kph DOUBLE, precipitation_mm DOUBLE, airport_iata_code STRING"
    )
    airports = spark.createDataFrame([("EVB", "Made-up Field")], "iata_code STRING, airport_name STRING")
    gold = metrics.daily_metrics(flight_rows(cleaned, weather, airports))
    assert gold.agg(F.sum("total_flights")).first()[0] == cleaned.count()
    evb = gold.where("departure_airport_icao_code = 'EVB'").agg(F.sum("total_flights")).first()[0]
    assert evb == cleaned.where("departure_airport_icao = 'EVB'").count()


def test_median_of_a_busy_route_with_all_delays_distinct(spark):
    configure(spark)
    n = 9000
    # Made-up departures: a third fly one route, each with a delay of its own, in microseconds.
    i = F.col("id")
    start = F.timestamp_micros(F.lit(1_741_000_000_000_000))
    rows = spark.range(n).select(
        F.when(i < n // 3, "EVB").otherwise(F.concat(F.lit("O"), i % 50)).alias("departure_airport_icao"),
        F.lit("DES").alias("arrival_airport_icao"),
        start.alias("scheduled_departure_time"),
        F.when(i % 7 > 0, F.timestamp_micros(F.unix_micros(start) + i * i * 7 % 1_000_003)).alias("actual_departure_time"),
    )
    delays = {}
    for k in range(n):
        if k % 7:
            delays.setdefault("EVB" if k < n // 3 else f"O{k % 50}", []).append(k * k * 7 % 1_000_003)
    medians = cleaning.route_median_delay(rows)
    got = {r.departure_airport_icao: (r.observed, r.median_delay_us) for r in medians.collect()}
    assert got == {origin: (len(d), median(d)) for origin, d in delays.items()}
    # Rows are counted per route and delay before a route comes together.
    plan = medians._jdf.queryExecution().executedPlan().toString()
    keys = [line.split("(")[1].count("#") for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert keys[-1] == len(cleaning.ROUTE) + 1
