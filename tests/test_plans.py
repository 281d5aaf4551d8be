"""Shape of the physical plans: pruning, pushdown, shared exchanges, no
Python evaluation and no single-partition windows."""

from __future__ import annotations

import datetime as dt

from tarmac.jobs import pipeline, reports, stage


def _executed(df) -> str:
    """The final adaptive plan, after running the DataFrame's own query."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def _planned(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_gold_plan_stays_in_the_jvm_and_prunes_columns(spark, small_dir):
    text = _planned(stage.daily_metrics(spark, small_dir))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    scans = [line for line in text.splitlines() if "departures_raw.parquet" in line]
    assert scans
    for line in scans:
        read_schema = line.split("ReadSchema:")[-1]
        assert "source_timestamp" not in read_schema and "created_at" not in read_schema


def test_gold_plan_deduplicates_raw_departures_once(spark, small_dir):
    text = _executed(stage.daily_metrics(spark, small_dir))
    assert "ReusedExchange" in text
    assert "BroadcastHashJoin" in text


def test_weather_matches_deduplicate_raw_departures_once(spark, small_dir):
    for job in (stage.departures_with_weather, stage.departures_enriched):
        final = _executed(job(spark, small_dir)).split("Initial Plan")[0]
        assert "ReusedExchange" in final
        assert final.count("departures_raw.parquet") == 1


def test_latest_records_are_not_searched_for_repeats(spark, small_dir):
    text = _planned(reports.delay_propagation(spark, small_dir))
    # By flight for the records and for the aircraft, then by aircraft; the join may add one.
    assert text.count("Exchange hashpartitioning") <= 4
    assert "HashAggregate" not in text.replace("ObjectHashAggregate", "")


def test_per_airport_cap_limits_before_the_shuffle(spark, small_dir):
    text = _planned(reports.departures_per_airport_cap(spark, small_dir))
    assert "WindowGroupLimit" in text


def test_windows_are_partitioned(spark, small_dir):
    for job in (
        reports.on_time_rolling_7d,
        reports.airline_delay_rank,
        reports.hourly_departure_load,
        stage.weather_cleaned,
    ):
        text = _planned(job(spark, small_dir))
        assert "Window" in text
        assert "SinglePartition" not in text


def test_filtered_metrics_prune_gold_partitions(spark, small_dir, scratch_dir):
    pipeline.metrics_backfill(spark, small_dir, dt.date(2025, 3, 1), dt.date(2025, 4, 11), warehouse=scratch_dir)
    df = reports.metrics_filtered(spark, small_dir, warehouse=scratch_dir)
    text = _planned(df)
    assert "PartitionFilters: [isnotnull(flight_day" in text
    expected = reports.metrics_filtered(spark, small_dir)
    assert sorted(map(tuple, df.collect())) == sorted(map(tuple, expected.collect()))


def test_large_caps_cut_busy_origins_in_buckets(spark, small_dir):
    key = "spark.sql.optimizer.windowGroupLimitThreshold"
    before = spark.conf.get(key)
    capped = reports.departures_per_airport_cap(spark, small_dir, n=5000)
    plan = _planned(capped)
    # One window per bucket of an origin, then one per origin; the session's settings stay as they are.
    assert plan.count("Window [row_number()") == 2
    assert spark.conf.get(key) == before
    df = reports.departures_per_airport_cap(spark, small_dir, n=1500)
    counts = {r[0]: r[1] for r in df.groupBy("departure_airport_icao").count().collect()}
    cleaned = stage.departures_cleaned(spark, small_dir)
    expected = {r[0]: min(r[1], 1500) for r in cleaned.groupBy("departure_airport_icao").count().collect()}
    assert counts == expected
