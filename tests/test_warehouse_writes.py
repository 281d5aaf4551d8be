"""Writes that fail or are repeated, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tarmac.jobs import ingest, pipeline, publish
from tarmac.plans.warehouse import Warehouse
from tarmac.session import configure
from tarmac.streaming import ingest as streaming

COUNTS = "metrics.daily_flight_counts"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _counts(spark, *flights):
    return spark.createDataFrame([(dt.date(2025, 3, k + 1), n) for k, n in enumerate(flights)], "flight_day DATE, flight_count BIGINT")


def test_a_failed_replacement_leaves_the_old_rows(spark, scratch_dir):
    configure(spark)
    wh = Warehouse(spark, scratch_dir)
    wh.create_layers([COUNTS])
    for good in (_counts(spark, 5, 6), _counts(spark, 7), _counts(spark, 8, 9, 10)):
        wh.replace(good, COUNTS)
        before = _rows(good)
        late = F.when(F.col("id") == 19_999, F.raise_error(F.lit("stopped on purpose"))).otherwise(1)
        broken = spark.range(0, 20_000, 1, 4).select(F.lit(dt.date(2025, 1, 1)).alias("flight_day"), late.cast("long").alias("flight_count"))
        with pytest.raises(Exception, match="stopped on purpose"):
            wh.replace(broken, COUNTS, keep_if_empty=False)
        assert _rows(wh.read(COUNTS)) == before
        assert _rows(spark.table(COUNTS)) == before
        assert _rows(Warehouse(spark.newSession(), scratch_dir).read(COUNTS)) == before


def test_a_table_can_be_replaced_by_its_own_rows(spark, scratch_dir):
    configure(spark)
    wh = Warehouse(spark, scratch_dir)
    wh.replace(_counts(spark, 1, 2), COUNTS)
    wh.replace(wh.read(COUNTS).withColumn("flight_count", F.col("flight_count") * 10), COUNTS)
    wh.append(_counts(spark, 3), COUNTS)
    assert [r[1] for r in _rows(wh.read(COUNTS))] == [10, 3, 20]
    with pytest.raises(ValueError):
        wh.append(_counts(spark, 3), COUNTS, load="again")


def test_a_retried_load_adds_nothing(spark, small_dir, scratch_dir):
    landed = publish.departures_json_ingest(spark, small_dir, warehouse=scratch_dir, load="monday").count()
    table = lambda: Warehouse(spark, scratch_dir).read("raw.flights_raw")
    assert table().count() == landed > 0
    publish.departures_json_ingest(spark, small_dir, warehouse=scratch_dir, load="monday")
    assert table().count() == landed
    publish.departures_json_ingest(spark, small_dir, warehouse=scratch_dir, load="tuesday")
    assert table().count() == 2 * landed
    publish.departures_json_ingest(spark, small_dir, warehouse=scratch_dir)
    assert table().count() == 3 * landed


@pytest.mark.parametrize("stop", ["before the rows", "between rows and ledger", "after the ledger"])
def test_ingest_resumes_after_a_stop(spark, small_dir, scratch_dir, monkeypatch, stop):
    """Three files land; the run that takes in the second one dies, and so does its stream."""
    configure(spark)
    landing = os.path.join(scratch_dir, "departure_payloads.parquet")
    os.makedirs(landing)
    data = pq.read_table(os.path.join(small_dir, "departure_payloads.parquet"))
    third = data.num_rows // 3
    run = lambda: pipeline.departures_incremental_ingest(spark, scratch_dir, warehouse=os.path.join(scratch_dir, "wh"))
    pq.write_table(data.slice(0, third), os.path.join(landing, "1.parquet"))
    first = run().count()
    pq.write_table(data.slice(third, third), os.path.join(landing, "2.parquet"))
    take_in = streaming._take_in

    def dying(payloads, key, flatten, sink, progress):
        if stop == "between rows and ledger":
            # The rows are written, their ids go to a ledger that is lost.
            take_in(payloads, key, flatten, sink, os.path.join(scratch_dir, "lost"))
        elif stop == "after the ledger":
            take_in(payloads, key, flatten, sink, progress)
        raise RuntimeError("stopped on purpose")

    monkeypatch.setattr(streaming, "_take_in", dying)
    with pytest.raises(Exception, match="stopped on purpose"):
        run()
    monkeypatch.undo()
    pq.write_table(data.slice(2 * third), os.path.join(landing, "3.parquet"))
    found = run()
    assert found.columns[0] == "response_id" and found.count() > first
    assert _rows(found.drop("response_id")) == _rows(ingest.departures_json_ingest(spark, scratch_dir))
    # The rows are those of the raw table, and a run without new files changes nothing.
    raw = Warehouse(spark, os.path.join(scratch_dir, "wh")).read("raw.flights_raw")
    assert _rows(raw) == _rows(found.drop("response_id")) == _rows(run().drop("response_id"))
