"""Models against brute-force fits and held-out accuracy on planted signals."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tarmac.operators import models
from tarmac.session import configure

FLIGHT_SCHEMA = (
    "flight_number STRING, scheduled_departure_time TIMESTAMP, actual_departure_time TIMESTAMP, "
    "departure_airport_icao STRING, airline_iata_code STRING, temperature_celsius DOUBLE, "
    "wind_speed_kph DOUBLE, precipitation_mm DOUBLE, weather_matched BOOLEAN"
)
T0 = dt.datetime(2025, 3, 1, 6, 0)


def _flights(spark, n, delay_of, seed=3):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        t, w, p = rng.normal(10, 8), rng.uniform(0, 50), rng.exponential(1.0)
        airline = ["HV", "QL", "AX"][i % 3]
        sched = T0 + dt.timedelta(minutes=37 * i)
        d = delay_of(i, t, w, p, airline, rng)
        actual = None if d is None else sched + dt.timedelta(seconds=int(round(d * 60)))
        rows.append((f"F{i}", sched, actual, ["EVB", "DES"][i % 2], airline, float(t), float(w), float(p), True))
    return spark.createDataFrame(rows, FLIGHT_SCHEMA)


def test_regression_matches_numpy_least_squares(spark):
    configure(spark)
    flights = _flights(spark, 400, lambda i, t, w, p, a, rng: max(0.0, 20 + 0.5 * t + 0.8 * w + 3 * p + rng.normal(0, 4)))
    # A row with a missing reading and one without an actual time are left out.
    extra = spark.createDataFrame(
        [("X1", T0, T0, "EVB", "HV", None, 5.0, 0.0, True), ("X2", T0, None, "EVB", "HV", 1.0, 5.0, 0.0, True)],
        FLIGHT_SCHEMA,
    )
    rows = flights.unionByName(extra)
    got = {r.term: (r.coefficient, r.n) for r in models.delay_weather_regression(spark, rows).collect()}
    pdf = flights.select(
        ((F.unix_micros("actual_departure_time") - F.unix_micros("scheduled_departure_time")) / 6e7).alias("y"),
        "temperature_celsius",
        "wind_speed_kph",
        "precipitation_mm",
    ).toPandas()
    x = np.column_stack([np.ones(len(pdf)), pdf.iloc[:, 1:].to_numpy()])
    beta, *_ = np.linalg.lstsq(x, pdf["y"].to_numpy(), rcond=None)
    for term, b in zip(models.TERMS, beta):
        assert got[term][0] == pytest.approx(b, rel=1e-7, abs=1e-7)
        assert got[term][1] == 400


def test_regression_is_null_when_not_unique(spark):
    configure(spark)
    flat = _flights(spark, 50, lambda i, t, w, p, a, rng: 10.0).withColumn("precipitation_mm", F.lit(0.0))
    got = models.delay_weather_regression(spark, flat).collect()
    assert all(r.coefficient is None for r in got) and all(r.n == 50 for r in got)


def test_risk_model_learns_a_planted_signal(spark):
    configure(spark)

    def delay(i, t, w, p, airline, rng):
        late_prob = 0.15 + (0.6 if airline == "HV" else 0.0) + (0.15 if w > 35 else 0.0)
        return 45.0 if rng.uniform() < late_prob else 5.0

    flights = _flights(spark, 1500, delay).withColumn("is_night_flight", F.lit(False))
    as_of = T0 + dt.timedelta(minutes=37 * 1500)
    scored = models.on_time_risk(flights, as_of, holdout_days=8)
    held = scored.where("held_out AND late IS NOT NULL")
    assert held.count() > 200
    assert scored.count() == 1500
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability_late", labelCol="late").evaluate(held)
    assert auc > 0.75
