"""Warehouse runs: rerun stability, backfills, keyed merges, streaming resume."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tarmac.jobs import ingest, pipeline, stage
from tarmac.plans import refresh
from tarmac.plans.warehouse import GOLD_TABLE, Warehouse
from tarmac.session import configure
from tarmac.streaming.ingest import ingest_departures, ingest_weather


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_full_refresh_twice_gives_identical_tables(spark, small_dir, scratch_dir):
    first = _rows(pipeline.full_refresh(spark, small_dir, warehouse=scratch_dir))
    wh = Warehouse(spark, scratch_dir)
    tables = ["raw.flights_raw", "stage.flights_cleaned", "stage.flights_enriched", GOLD_TABLE]
    before = {t: _rows(wh.read(t)) for t in tables}
    second = _rows(pipeline.full_refresh(spark, small_dir, warehouse=scratch_dir))
    after = {t: _rows(wh.read(t)) for t in tables}
    assert first == second
    assert before == after
    gold = wh.read(GOLD_TABLE)
    keys = ["flight_day", "airport_name", "departure_airport_icao_code", "airline_name", "airline_iata_code"]
    assert gold.count() == gold.dropDuplicates(keys).count() == len(first)
    assert len(wh.read("stage.flights_enriched").columns) == 34


def test_raw_layer_load_reports_each_table(spark, small_dir, scratch_dir):
    out = {r.table_name: r for r in pipeline.raw_layer_load(spark, small_dir, warehouse=scratch_dir).collect()}
    assert set(out) == {"flights_raw", "weather_raw", "airports"}
    wh = Warehouse(spark, scratch_dir)
    assert out["flights_raw"].row_count == wh.read("raw.flights_raw").count()
    assert all(r.replaced for r in out.values())


def test_empty_result_keeps_the_old_table(spark, scratch_dir):
    configure(spark)
    wh = Warehouse(spark, scratch_dir)
    wh.create_layers(["metrics.daily_flight_counts"])
    rows = spark.createDataFrame([(dt.date(2025, 3, 1), 5)], "flight_day DATE, flight_count BIGINT")
    assert wh.replace(rows, "metrics.daily_flight_counts").replaced
    skipped = wh.replace(rows.limit(0), "metrics.daily_flight_counts")
    assert (skipped.replaced, skipped.row_count) == (False, 0)
    assert wh.read("metrics.daily_flight_counts").count() == 1


def test_backfill_replaces_only_its_days(spark, small_dir, scratch_dir):
    configure(spark)
    wh = Warehouse(spark, scratch_dir)
    wh.create_layers([GOLD_TABLE])
    full = stage.daily_metrics(spark, small_dir)
    wh.replace_days(full)
    # A made-up gold row on a day of the range after the run date (so without
    # departures) must be cleared by the backfill.
    first, last, empty_day = dt.date(2025, 4, 5), dt.date(2025, 4, 15), dt.date(2025, 4, 15)
    stale = full.limit(1).withColumn("flight_day", F.lit(empty_day))
    wh.replace_days(stale)
    in_range = F.col("flight_day").between(F.lit(first), F.lit(last))
    outside_before = _rows(wh.read(GOLD_TABLE).where(~in_range))
    got = pipeline.metrics_backfill(spark, small_dir, first, last, warehouse=scratch_dir)
    expected = full.where(in_range)
    assert expected.count() > 0
    assert _rows(got) == _rows(expected)
    stored = wh.read(GOLD_TABLE)
    assert stored.where(F.col("flight_day") == F.lit(empty_day)).count() == 0
    assert _rows(stored.where(in_range).select(*full.columns)) == _rows(expected)
    assert _rows(stored.where(~in_range)) == outside_before


def _brute_force_merge(rows):
    best = {}
    for r in rows:
        number = (r["flight_number"] or "").strip().upper()
        if not number or not r["flight_date"]:
            continue
        rank = (r["created_at"], r["actual_time"] or "", r["scheduled_time"] or "")
        key = (number, r["flight_date"])
        if key not in best or rank > best[key][0]:
            best[key] = (rank, r)
    return best


@pytest.mark.parametrize("kind", ["departures", "weather"])
def test_streaming_ingest_resumes_without_loss_or_repeats(spark, small_dir, scratch_dir, kind):
    configure(spark)
    table = "departure_payloads" if kind == "departures" else "weather_payloads"
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    data = pq.read_table(os.path.join(small_dir, f"{table}.parquet"))
    step = max(1, data.num_rows // 3)
    parts = [data.slice(i, step) for i in range(0, data.num_rows, step)]
    run = ingest_departures if kind == "departures" else ingest_weather
    sink, progress = os.path.join(scratch_dir, "sink"), os.path.join(scratch_dir, "progress")
    pq.write_table(parts[0], os.path.join(landing, "part-0.parquet"))
    first = run(spark, landing, sink, progress).count()
    for i, part in enumerate(parts[1:], start=1):
        pq.write_table(part, os.path.join(landing, f"part-{i}.parquet"))
    final = run(spark, landing, sink, progress)
    rerun = run(spark, landing, sink, progress)
    batch = (
        ingest.departures_json_ingest(spark, small_dir)
        if kind == "departures"
        else ingest.weather_json_ingest(spark, small_dir)
    )
    drop = ["response_id"] if kind == "departures" else []
    assert 0 < first <= final.count()
    assert _rows(final.drop(*drop)) == _rows(batch) == _rows(rerun.drop(*drop))


def test_layer_tables_create_is_repeatable(spark, small_dir, scratch_dir):
    first = pipeline.layer_tables_create(spark, small_dir, warehouse=scratch_dir).collect()
    second = pipeline.layer_tables_create(spark, small_dir, warehouse=scratch_dir).collect()
    assert first == second and all(r.exists for r in first)
    assert {r.layer for r in first} == {"raw", "stage", "gold", "metrics"}


def test_full_refresh_stores_quarantines_and_reports(spark, small_dir, scratch_dir):
    pipeline.full_refresh(spark, small_dir, warehouse=scratch_dir)
    wh = Warehouse(spark, scratch_dir)
    faults = wh.read("raw.departure_payload_quarantine")
    assert faults.where(F.col("raw_text").isNull()).count() == 0
    report = {r.outcome: r.rows for r in wh.read("stage.flights_validation_report").collect()}
    assert sum(report.values()) == wh.read("raw.flights_raw").count()
    # Stage departures are the kept rows minus those removed as cancelled.
    assert report["kept"] >= wh.read("stage.flights_cleaned").count()
    latest = wh.read("stage.weather_latest")
    assert latest.count() == latest.select("iata", "timestamp").distinct().count()


def test_backfill_from_stage_tables_matches_the_refresh(spark, small_dir, scratch_dir):
    gold = pipeline.full_refresh(spark, small_dir, warehouse=scratch_dir)
    first, last = dt.date(2025, 3, 20), dt.date(2025, 3, 24)
    in_range = F.col("flight_day").between(F.lit(first), F.lit(last))
    expected = _rows(gold.where(in_range))
    got = pipeline.metrics_backfill(spark, small_dir, first, last, warehouse=scratch_dir, from_stage=True)
    assert expected and _rows(got) == expected
    read = refresh.stored_flights(Warehouse(spark, scratch_dir), first, last)
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(scheduled_departure_time), GreaterThanOrEqual(scheduled_departure_time" in plan


def test_reports_from_stored_stage_tables(spark, small_dir, scratch_dir):
    from tarmac.jobs import reports
    from tarmac.plans.stage import StagePlan

    pipeline.full_refresh(spark, small_dir, warehouse=scratch_dir)
    wh = Warehouse(spark, scratch_dir)
    raw = wh.read("raw.flights_raw")
    fresh = StagePlan(
        departures_raw=raw,
        weather_raw=wh.read("raw.weather_raw"),
        airport_lines=None,
        airports_parsed=wh.read("raw.airports"),
        as_of=StagePlan.from_sources(spark, small_dir).as_of,
    )
    from tarmac.operators import reports as R

    for job, op in ((reports.delay_breakdown, R.delay_breakdown), (reports.weather_delay_impact, R.weather_delay_impact)):
        stored = _rows(job(spark, small_dir, warehouse=scratch_dir))
        assert stored == _rows(op(fresh.flights))


def test_insert_select_appends_and_defaults_fill_audit_times(spark, scratch_dir):
    configure(spark)
    wh = Warehouse(spark, scratch_dir)
    wh.create_layers(["metrics.daily_flight_counts", "stage.airports_cleaned"])
    wh.insert_select("metrics.daily_flight_counts", "SELECT DATE'2025-03-01', 3")
    wh.insert_select("metrics.daily_flight_counts", "SELECT DATE'2025-03-02', 4")
    assert sorted(r.flight_count for r in wh.read("metrics.daily_flight_counts").collect()) == [3, 4]
    spark.sql(
        "INSERT INTO stage.airports_cleaned (line_no, airport_name, city, country, iata_code, "
        "latitude, longitude) VALUES (1, 'Made-up Field', 'Town', 'Land', 'MUF', 1.0, 2.0)"
    )
    row = wh.read("stage.airports_cleaned").first()
    assert row.created_at is not None and row.updated_at is not None


def test_refresh_reports_weather_matches_while_writing(spark, small_dir, scratch_dir, caplog):
    import logging

    with caplog.at_level(logging.INFO, logger="tarmac.warehouse"):
        pipeline.full_refresh(spark, small_dir, warehouse=scratch_dir)
    wh = Warehouse(spark, scratch_dir)
    matched = wh.read("stage.flights_enriched").where(F.col("temperature_celsius").isNotNull()).count()
    lines = [r.getMessage() for r in caplog.records if "stage.flights_enriched" in r.getMessage()]
    assert lines and f"'weather_matched': {matched}" in lines[-1]


def test_foreign_tables_keep_their_name_and_rows(spark, scratch_dir):
    configure(spark)
    spark.sql("CREATE SCHEMA IF NOT EXISTS metrics")
    wh = Warehouse(spark, scratch_dir)
    wh.create_layers(["metrics.delay_by_airline"])
    spark.sql("DROP TABLE metrics.delay_by_airline")
    spark.range(3).write.option("path", os.path.join(scratch_dir, "theirs")).saveAsTable("metrics.delay_by_airline")
    try:
        wh.create_layers(["metrics.delay_by_airline"])
        assert spark.table("metrics.delay_by_airline").count() == 3
        assert wh.read("metrics.delay_by_airline").count() == 0
    finally:
        spark.sql("DROP TABLE metrics.delay_by_airline")


def test_ingest_notices_a_rewritten_file(spark, small_dir, scratch_dir):
    configure(spark)
    landed = os.path.join(scratch_dir, "departure_payloads.parquet")
    data = pq.read_table(os.path.join(small_dir, "departure_payloads.parquet"))
    sink, progress = os.path.join(scratch_dir, "sink"), os.path.join(scratch_dir, "progress")
    for rows in (data.num_rows // 2, data.num_rows):
        pq.write_table(data.slice(0, rows), landed)
        got = ingest_departures(spark, landed, sink, progress).drop("response_id")
        spark.catalog.refreshByPath(landed)
        assert _rows(got) == _rows(ingest.departures_json_ingest(spark, scratch_dir))
