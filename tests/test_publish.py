"""Publishing jobs store exactly the rows that they return."""

from __future__ import annotations

import logging
from collections import Counter

import pytest

from tarmac.jobs import checks, ingest, models, publish, reports, stage
from tarmac.plans.warehouse import Warehouse

TABLES = {
    "daily_metrics": (stage, "gold.flight_weather_airport_metrics"),
    "departures_cleaned": (stage, "stage.flights_cleaned"),
    "departures_quarantine": (stage, "stage.flights_quarantine"),
    "weather_cleaned": (stage, "stage.weather_cleaned"),
    "weather_latest_per_hour": (checks, "stage.weather_latest"),
    "airports_csv_parse": (stage, "raw.airports"),
    "airports_cleaned": (stage, "stage.airports_cleaned"),
    "departures_with_weather": (stage, "stage.flights_with_weather"),
    "departures_enriched": (stage, "stage.flights_enriched"),
    "daily_flight_counts": (reports, "metrics.daily_flight_counts"),
    "delay_by_airline": (reports, "metrics.delay_by_airline"),
    "flights_per_airport_day": (reports, "metrics.flights_per_airport_day"),
    "top_delayed_routes": (reports, "metrics.top_delayed_routes"),
    "weather_impact_scores": (reports, "metrics.weather_impact_scores"),
    "extreme_weather_departures": (reports, "metrics.extreme_weather_flights"),
    "departure_payload_quarantine": (ingest, "raw.departure_payload_quarantine"),
    "departures_json_ingest": (ingest, "raw.flights_raw"),
}


def counted(df):
    return Counter(map(str, df.collect()))


@pytest.mark.parametrize("name", TABLES)
def test_table_holds_the_returned_rows(spark, small_dir, tmp_path, name):
    module, table = TABLES[name]
    returned = getattr(publish, name)(spark, small_dir, warehouse=str(tmp_path))
    expected = getattr(module, name)(spark, small_dir)
    assert returned.dtypes == expected.dtypes
    rows = counted(returned)
    assert rows == counted(expected)
    assert rows == counted(Warehouse(spark.newSession(), str(tmp_path)).read(table).select(*returned.columns))


def test_matches_with_a_temperature_are_counted_while_writing(spark, small_dir, tmp_path, caplog):
    with caplog.at_level(logging.INFO, logger="tarmac.warehouse"):
        matched = publish.departures_with_weather(spark, small_dir, warehouse=str(tmp_path))
    counted_rows = matched.where("temperature_celsius IS NOT NULL").count()
    assert [r.args[1]["weather_matched"] for r in caplog.records if "stage.flights_with_weather" in r.args] == [counted_rows]
    # What is returned reads the stored rows and doesn't match departures a second time.
    assert "Join" not in matched._jdf.queryExecution().executedPlan().toString()


def test_risk_model_runs_after_a_write(spark, small_dir, tmp_path):
    publish.daily_flight_counts(spark, small_dir, warehouse=str(tmp_path))
    assert models.on_time_risk_model(spark, small_dir).count() > 0
