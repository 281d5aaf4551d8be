"""Reruns of single steps, and new responses carried into gold."""

from __future__ import annotations

import os
import shutil
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tarmac.jobs import ingest, pipeline
from tarmac.operators import metrics
from tarmac.plans.stage import StagePlan
from tarmac.plans.steps import STEPS
from tarmac.plans.warehouse import GOLD_TABLE, Warehouse
from tarmac.sources.tables import read_source


def counted(df):
    return Counter(map(str, df.collect()))


def copied(tables, source, target):
    for table in tables:
        shutil.copy(os.path.join(source, f"{table}.parquet"), target)


def test_rerun_replaces_a_step_and_its_dependents_only(spark, small_dir, scratch_dir, tmp_path):
    landed = str(tmp_path)
    copied(["departures_raw", "airport_lines"], small_dir, landed)
    weather = pq.read_table(os.path.join(small_dir, "weather_raw.parquet"))
    pq.write_table(weather.slice(0, weather.num_rows // 2), os.path.join(landed, "weather_raw.parquet"))

    def run(warehouse, **options):
        return {r.table_name: r for r in pipeline.selective_rerun(spark, landed, warehouse=warehouse, **options).collect()}

    def tables(warehouse):
        wh = Warehouse(spark.newSession(), warehouse)
        return {name: counted(wh.read(each.table)) for name, each in STEPS.items()}

    one, fresh = os.path.join(scratch_dir, "one"), os.path.join(scratch_dir, "fresh")
    run(one)
    before = tables(one)
    assert all(before.values())

    pq.write_table(weather, os.path.join(landed, "weather_raw.parquet"))
    spark.catalog.refreshByPath(landed)
    # Airports don't depend on weather, so the stored weather stays as it was.
    assert {n for n, r in run(one, step="airports_cleaned").items() if r.rebuilt} == {"airports_cleaned", "daily_metrics"}
    assert tables(one) == before
    done = run(one)
    after = tables(one)
    assert {n for n, r in done.items() if r.rebuilt} == {"weather_cleaned", "departures_with_weather", "departures_enriched", "daily_metrics"}
    assert {n: r.row_count for n, r in done.items()} == {n: sum(rows.values()) for n, rows in after.items()}
    assert after["weather_cleaned"] != before["weather_cleaned"]
    run(fresh)
    assert after == tables(fresh)


def test_unknown_steps_are_refused(spark, small_dir, scratch_dir):
    with pytest.raises(ValueError, match="unknown step"):
        pipeline.selective_rerun(spark, small_dir, step="weather", warehouse=scratch_dir)


def test_landings_in_two_parts_give_the_gold_of_one(spark, small_dir, scratch_dir, tmp_path):
    landed = str(tmp_path)
    copied(["stations", "airport_lines"], small_dir, landed)
    for part in (0, 1):
        for table in ("departure_payloads", "weather_payloads"):
            rows = pq.read_table(os.path.join(small_dir, f"{table}.parquet"))
            # The later half lands first.
            rows = rows if part else rows.slice(rows.num_rows // 2)
            pq.write_table(rows, os.path.join(landed, f"{table}.parquet"))
        spark.catalog.refreshByPath(landed)
        got = counted(pipeline.landing_to_gold_incremental(spark, landed, warehouse=scratch_dir))

    ingest.weather_json_ingest(spark, small_dir).createOrReplaceTempView("hours")
    read_source(spark, small_dir, "stations").createOrReplaceTempView("places")
    weather = spark.sql(
        """SELECT * FROM (SELECT p.iata, h.*, row_number() OVER (PARTITION BY p.iata, h.timestamp
        ORDER BY h.created_at DESC, h.fetch_id DESC) AS place
        FROM hours h JOIN places p ON h.lat = p.lat AND h.lon = p.lon) WHERE place = 1"""
    )
    as_of = StagePlan.from_sources(spark, small_dir).as_of
    whole = StagePlan(ingest.departures_json_ingest(spark, small_dir), weather, read_source(spark, small_dir, "airport_lines"), as_of)
    assert got and got == counted(whole.gold.select(*metrics.GOLD_COLUMNS))

    wh = Warehouse(spark, scratch_dir)
    assert wh.read("raw.departure_payload_quarantine").count() == ingest.departure_payload_quarantine(spark, small_dir).count()
    files = set(wh.read(GOLD_TABLE).inputFiles())
    assert counted(pipeline.landing_to_gold_incremental(spark, landed, warehouse=scratch_dir)) == got
    assert set(wh.read(GOLD_TABLE).inputFiles()) == files
