"""From landed responses to gold, run after run.

Only new responses are parsed. The stage tables are then rebuilt from the raw tables,
because a late response can change any earlier day through a route's median or a
weather fill. Of the gold table, only the days whose figures differ are replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators import metrics
from tarmac.operators.enrichment import flight_rows
from tarmac.plans.stage import StagePlan
from tarmac.plans.warehouse import GOLD_TABLE, Warehouse
from tarmac.session import checkpoint_dir
from tarmac.sources.tables import source_path
from tarmac.streaming.ingest import ingest_departure_faults, ingest_weather_faults


def quarantine(warehouse: Warehouse, source_dir: str) -> None:
    """Add the faults of newly landed responses to the quarantine tables."""
    for source, ingest in (("departure_payloads", ingest_departure_faults), ("weather_payloads", ingest_weather_faults)):
        table = f"raw.{source.removesuffix('s')}_quarantine"
        ingest(warehouse.spark, source_path(source_dir, source), warehouse.path(table), f"{warehouse.root}/_progress/{source}_quarantine")


def station_hours(hours: DataFrame, stations: DataFrame) -> DataFrame:
    """The latest reading per station and hour.

    A station's readings are those requested for exactly its coordinates. The
    latest response counts, of equally late ones that with the highest id.
    """
    tagged = hours.join(stations.select("iata", "lat", "lon"), ["lat", "lon"])
    values = [c for c in hours.columns if c not in ("fetch_id", "timestamp")]
    latest = F.max_by(F.struct(*values), F.struct("created_at", "fetch_id"))
    return tagged.groupBy("iata", "timestamp").agg(latest.alias("r")).select("iata", "timestamp", "r.*")


def update_gold(warehouse: Warehouse, plan: StagePlan) -> DataFrame:
    """Store the stage tables of ``plan``, replace the gold days that change, and return the gold table."""
    spark = warehouse.spark
    stage = {"stage.flights_cleaned": plan.cleaned, "stage.weather_cleaned": plan.weather, "stage.airports_cleaned": plan.airports}
    for table, rows in stage.items():
        warehouse.replace(rows, table, keep_if_empty=False)
    if checkpoint_dir(spark) is None:
        spark.sparkContext.setCheckpointDir(f"{warehouse.root}/_checkpoints")
    columns = warehouse.columns(GOLD_TABLE)
    new = metrics.daily_metrics_unsorted(flight_rows(*map(warehouse.read, stage))).select(*columns).checkpoint()
    old = warehouse.read(GOLD_TABLE)
    differing = new.exceptAll(old).unionByName(old.exceptAll(new)).select("flight_day").distinct()
    # One value per day, whatever the number of flights.
    days = {r["flight_day"] for r in differing.collect()}
    if days:
        changed = new.where(F.col("flight_day").isin(sorted(days)))
        warehouse.replace_partitions(changed, GOLD_TABLE, extra_metrics={"days": F.collect_set("flight_day")})
        warehouse.clear_days(GOLD_TABLE, sorted(days - set(warehouse.last_metrics["days"] or [])))
    return metrics.sort_gold(warehouse.read(GOLD_TABLE).select(*metrics.GOLD_COLUMNS))
