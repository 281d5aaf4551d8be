"""Pipeline jobs that write the warehouse: layer creation, raw load, full
refresh, backfill and merge.

Tables live under ``warehouse`` (default: the session's
``spark.sql.warehouse.dir``/tarmac/<name and hash of the landing folder's path>), so runs
over different landing folders never share tables.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.timefmt import utc_instant
from tarmac.operators.validation import first_landings
from tarmac.plans import landing, refresh, steps
from tarmac.plans.merge import merge_departures
from tarmac.plans.stage import StagePlan
from tarmac.plans.versions import extend_versions
from tarmac.plans.warehouse import HISTORY_TABLE, TABLE_DDL, Warehouse, default_root
from tarmac.session import DEFAULT_AS_OF, configure, parse_as_of, stored
from tarmac.sources.tables import read_source

AsOf = str | dt.datetime | None
WEEKLY_RUNS = ("2025-03-20T12:00:00Z", "2025-03-27T12:00:00Z", "2025-04-03T12:00:00Z", "2025-04-10T12:00:00Z")


def open_warehouse(spark: SparkSession, source_dir: str, warehouse: str | None, part: str = "") -> Warehouse:
    """The warehouse at ``warehouse``, or the default one; ``part`` sets apart a job that needs tables of its own there."""
    configure(spark)
    full = os.path.normpath(source_dir) if "://" in source_dir else os.path.abspath(source_dir)
    label = f"{os.path.basename(full)}-{hashlib.sha256(full.encode()).hexdigest()[:12]}{part}"
    return Warehouse(spark, warehouse or default_root(spark, label))


def layer_tables_create(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Create the raw, stage, gold and metrics schemas and empty tables if absent.

    Returns one row per table with its column count and whether it exists.
    """
    wh = open_warehouse(spark, source_dir, warehouse)
    names = wh.create_layers()
    rows = [
        (n.split(".")[0], n.split(".")[1], len(wh.columns(n)), wh.exists(n)) for n in names
    ]
    return spark.createDataFrame(
        rows, "layer STRING, table_name STRING, column_count BIGINT, exists BOOLEAN"
    )


def raw_layer_load(
    spark: SparkSession,
    source_dir: str,
    as_of: AsOf = DEFAULT_AS_OF,
    warehouse: str | None = None,
) -> DataFrame:
    """Landed responses and the airport file into the three raw tables."""
    wh = open_warehouse(spark, source_dir, warehouse)
    wh.create_layers([t for t in TABLE_DDL if t.startswith("raw.")])
    results = refresh.load_raw_layer(
        wh,
        read_source(spark, source_dir, "departure_payloads"),
        read_source(spark, source_dir, "weather_payloads"),
        read_source(spark, source_dir, "stations"),
        read_source(spark, source_dir, "airport_lines"),
        parse_as_of(as_of),
    )
    return refresh.write_results_frame(spark, results)


def full_refresh(
    spark: SparkSession,
    source_dir: str,
    as_of: AsOf = DEFAULT_AS_OF,
    warehouse: str | None = None,
) -> DataFrame:
    """One run from landed responses through raw, stage, gold and metrics tables."""
    wh = open_warehouse(spark, source_dir, warehouse)
    return refresh.full_refresh(
        wh,
        read_source(spark, source_dir, "departure_payloads"),
        read_source(spark, source_dir, "weather_payloads"),
        read_source(spark, source_dir, "stations"),
        read_source(spark, source_dir, "airport_lines"),
        parse_as_of(as_of),
    )


def metrics_backfill(
    spark: SparkSession,
    source_dir: str,
    first_day: dt.date = dt.date(2025, 3, 10),
    last_day: dt.date = dt.date(2025, 3, 16),
    as_of: AsOf = DEFAULT_AS_OF,
    warehouse: str | None = None,
    from_stage: bool = False,
) -> DataFrame:
    """Rebuild the gold table for a range of days; other days stay untouched.

    By default the flight rows are rebuilt from the landed tables (full
    history); with ``from_stage`` the stage tables of an earlier refresh are
    read for the range only.
    """
    wh = open_warehouse(spark, source_dir, warehouse)
    wh.create_layers(["gold.flight_weather_airport_metrics"])
    if from_stage:
        return refresh.backfill_from_stage(wh, first_day, last_day)
    plan = StagePlan.from_sources(spark, source_dir, as_of)
    return refresh.backfill_days(wh, plan.flights, first_day, last_day)


def metrics_history(
    spark: SparkSession, source_dir: str, run_times: Sequence[AsOf] = WEEKLY_RUNS, warehouse: str | None = None
) -> DataFrame:
    """Gold figures as each run saw them, to compare first publications with later corrections.

    A run sees only what had landed by its time and owns one partition of the
    history, so repeating it adds nothing and other runs keep their rows. The raw
    departures are parsed, checked and de-duplicated once for all runs.
    """
    wh = open_warehouse(spark, source_dir, warehouse)
    runs = [parse_as_of(time) for time in run_times]
    departures, weather, airport_lines = (read_source(spark, source_dir, t) for t in ("departures_raw", "weather_raw", "airport_lines"))
    if runs:
        landings = stored(first_landings(departures, max(runs)), "first-landings")
    for as_of in runs:
        landed = F.col("created_at") <= utc_instant(as_of)
        plan = StagePlan(departures.where(landed), weather.where(landed), airport_lines, as_of, landings=landings)
        wh.replace_partitions(plan.gold.withColumn("run_at", utc_instant(as_of)), HISTORY_TABLE)
    history = wh.read(HISTORY_TABLE)
    return history.select("run_at", *[c for c in history.columns if c != "run_at"])


def departures_merge(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Upsert raw departures into the table keyed by flight number and date."""
    wh = open_warehouse(spark, source_dir, warehouse)
    return merge_departures(spark, wh, read_source(spark, source_dir, "departures_raw"))


def departure_versions(
    spark: SparkSession, source_dir: str, warehouse: str | None = None, load: str = "all"
) -> DataFrame:
    """Every change of each departure once, with its period of validity, from this load and those before it."""
    wh = open_warehouse(spark, source_dir, warehouse)
    return extend_versions(wh, read_source(spark, source_dir, "departures_raw"), load)


def _raw_table(spark: SparkSession, source_dir: str, warehouse: str | None, table: str) -> tuple[str, str]:
    """Folder of a raw table that grows with the landed responses, and of its progress.

    By default these tables lie apart from those that a full refresh replaces.
    """
    wh = open_warehouse(spark, source_dir, warehouse, "-landing")
    wh.create_layers([table])
    return wh.path(table), f"{wh.root}/_progress/{table}"


def departures_incremental_ingest(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Newly landed departure responses flattened and appended to the raw table, exactly once."""
    from tarmac.sources.tables import source_path
    from tarmac.streaming.ingest import ingest_departures

    sink, progress = _raw_table(spark, source_dir, warehouse, "raw.flights_raw")
    return ingest_departures(spark, source_path(source_dir, "departure_payloads"), sink, progress)


def weather_incremental_ingest(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Newly landed weather responses expanded into hourly rows in the raw table, exactly once; rows name no station yet."""
    from tarmac.sources.tables import source_path
    from tarmac.streaming.ingest import ingest_weather

    sink, progress = _raw_table(spark, source_dir, warehouse, "raw.weather_raw")
    return ingest_weather(spark, source_path(source_dir, "weather_payloads"), sink, progress)


def landing_to_gold_incremental(
    spark: SparkSession, source_dir: str, as_of: AsOf = DEFAULT_AS_OF, warehouse: str | None = None
) -> DataFrame:
    """Carry newly landed responses through the raw and stage tables into gold; returns the gold table."""
    wh = open_warehouse(spark, source_dir, warehouse, "-landing")
    departures = departures_incremental_ingest(spark, source_dir, wh.root)
    hours = weather_incremental_ingest(spark, source_dir, wh.root)
    landing.quarantine(wh, source_dir)
    weather = landing.station_hours(hours, read_source(spark, source_dir, "stations"))
    plan = StagePlan(
        departures.select(*wh.columns("raw.flights_raw")),
        weather.select(*wh.columns("raw.weather_raw")),
        read_source(spark, source_dir, "airport_lines"),
        parse_as_of(as_of),
    )
    return landing.update_gold(wh, plan)


def selective_rerun(
    spark: SparkSession,
    source_dir: str,
    step: str = "weather_cleaned",
    as_of: AsOf = DEFAULT_AS_OF,
    warehouse: str | None = None,
) -> DataFrame:
    """Rerun ``step`` and all steps that depend on it; one row per step with its stored rows."""
    wh = open_warehouse(spark, source_dir, warehouse, "-steps")
    return steps.rerun(wh, StagePlan.from_sources(spark, source_dir, as_of), step)
