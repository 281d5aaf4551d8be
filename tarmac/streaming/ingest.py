"""Incremental ingest: only newly landed responses are flattened.

New files come in as a stream that ends when all of them are read; its checkpoint
remembers the files. A ledger lists the ids of the responses taken in, and only
responses that it lacks are. At the end of each run the ids in the landing folder are
held against the ledger, since a file rewritten with more responses under its old name
isn't new to the stream.

What is taken in at once becomes one partition of the sink, which appears complete or
not at all. If a run stops between the rows and the ledger, the next one finds the
responses in the sink and doesn't repeat them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.plans.warehouse import LOAD
from tarmac.sources.departures_json import departure_payload_faults, departures_from_payloads
from tarmac.sources.weather_json import hourly_weather_from_payloads, weather_payload_faults

DEPARTURE_PAYLOADS_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("airport_code", T.StringType()),
        T.StructField("date_from", T.DateType()),
        T.StructField("date_to", T.DateType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)
WEATHER_PAYLOADS_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("day", T.DateType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)


def _stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet table at ``path``, created empty if absent."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def _take_in(payloads: DataFrame, key: str, flatten: Callable[[DataFrame], DataFrame], sink: str, progress: str) -> None:
    """Append the rows of responses that the ledger lacks to ``sink``, then their ids to the ledger."""
    spark = payloads.sparkSession
    ledger = _stored(spark, progress, T.StructType([T.StructField(key, T.LongType())]))
    # The ids alone show whether anything is new; bodies are read only then.
    waiting = payloads.select(key).distinct().join(ledger, key, "left_anti")
    if waiting.isEmpty():
        return
    taken = _stored(spark, sink, flatten(payloads).schema).select(key).distinct()
    new = flatten(payloads.join(waiting.join(taken, key, "left_anti"), key, "left_semi"))
    writer = new.withColumn(LOAD, F.lit(f"responses-{uuid.uuid4().hex}")).write.partitionBy(LOAD)
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(sink)
    waiting.write.mode("append").parquet(progress)


def _ingest(
    spark: SparkSession, landing: str, schema: T.StructType, flatten: Callable[[DataFrame], DataFrame], sink: str, progress: str
) -> DataFrame:
    """Take in what has landed since the last run, and return the sink; the first column of ``schema`` is the responses' id."""
    key = schema.names[0]
    folder, name = landing.rstrip("/").rsplit("/", 1)
    query = (
        spark.readStream.schema(schema)
        .parquet(f"{folder}/{{{name}}}")  # as a pattern of one name it may be a single file, too
        .writeStream.foreachBatch(lambda batch, _: _take_in(batch, key, flatten, sink, progress))
        .option("checkpointLocation", f"{progress}/_files")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    landed = spark.read.schema(schema).parquet(landing)
    _take_in(landed, key, flatten, sink, progress)
    return _stored(spark, sink, flatten(landed).schema)


def ingest_departures(spark: SparkSession, landing: str, sink: str, progress: str) -> DataFrame:
    """Flatten newly landed departure responses and append them to ``sink``.

    Returns the sink table: one row per flight record of every processed
    response, tagged with its ``response_id``.
    """
    return _ingest(spark, landing, DEPARTURE_PAYLOADS_SCHEMA, lambda p: departures_from_payloads(p, with_response_id=True), sink, progress)


def ingest_weather(spark: SparkSession, landing: str, sink: str, progress: str) -> DataFrame:
    """Expand newly landed weather responses into hourly rows appended to ``sink``."""
    return _ingest(spark, landing, WEATHER_PAYLOADS_SCHEMA, hourly_weather_from_payloads, sink, progress)


def ingest_departure_faults(spark: SparkSession, landing: str, sink: str, progress: str) -> DataFrame:
    """Append newly landed departure responses and records that give no row to ``sink``, with the reason."""
    return _ingest(spark, landing, DEPARTURE_PAYLOADS_SCHEMA, lambda p: departure_payload_faults(p, with_text=True), sink, progress)


def ingest_weather_faults(spark: SparkSession, landing: str, sink: str, progress: str) -> DataFrame:
    """Append newly landed weather responses that give no or incomplete rows to ``sink``, with the reason."""
    return _ingest(spark, landing, WEATHER_PAYLOADS_SCHEMA, weather_payload_faults, sink, progress)
