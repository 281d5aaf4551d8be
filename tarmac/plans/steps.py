"""Reruns of single steps against stored tables.

Each step stores one table and reads raw data or the tables of other steps. A
rerun replaces the tables of a step and of all that depend on it, and reads every
other table as an earlier run stored it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tarmac.operators import metrics
from tarmac.operators.enrichment import departures_enriched, departures_with_weather, flight_rows
from tarmac.plans.stage import StagePlan
from tarmac.plans.warehouse import GOLD_TABLE, Warehouse

RUNS_TABLE = "metrics.step_runs"


@dataclass(frozen=True)
class Step:
    """A stored table, the steps whose tables it reads, and its rows from the raw plan and those tables."""

    table: str
    needs: tuple[str, ...]
    rows: Callable[..., DataFrame]


# Every step stands behind those that it needs.
STEPS = {
    "departures_cleaned": Step("stage.flights_cleaned", (), lambda raw: raw.cleaned),
    "weather_cleaned": Step("stage.weather_cleaned", (), lambda raw: raw.weather),
    "airports_cleaned": Step("stage.airports_cleaned", (), lambda raw: raw.airports),
    "departures_with_weather": Step(
        "stage.flights_with_weather",
        ("departures_cleaned", "weather_cleaned"),
        lambda raw, departures, weather: departures_with_weather(departures, weather),
    ),
    "departures_enriched": Step(
        "stage.flights_enriched",
        ("departures_with_weather",),
        lambda raw, matched: departures_enriched(matched, raw.raw_airports),
    ),
    "daily_metrics": Step(
        GOLD_TABLE,
        ("departures_cleaned", "weather_cleaned", "airports_cleaned"),
        lambda raw, *cleaned: metrics.daily_metrics_unsorted(flight_rows(*cleaned)),
    ),
}


def with_dependents(step: str) -> set[str]:
    """``step`` and all steps that read its table, directly or not."""
    if step not in STEPS:
        raise ValueError(f"unknown step {step!r}; known are {', '.join(STEPS)}")
    found = {step}
    for name, other in STEPS.items():
        if found.intersection(other.needs):
            found.add(name)
    return found


def rerun(warehouse: Warehouse, raw: StagePlan, step: str) -> DataFrame:
    """Rerun ``step`` and its dependents; returns (table_name, rebuilt, row_count) of every step.

    Where no run has finished yet, all steps run, so that there are tables to read.
    """
    rebuilt = with_dependents(step)
    due = set(STEPS) if warehouse.read(RUNS_TABLE).isEmpty() else rebuilt
    for name, each in STEPS.items():
        if name in due:
            needed = [warehouse.read(STEPS[n].table) for n in each.needs]
            warehouse.replace(each.rows(raw, *needed), each.table, keep_if_empty=False)
    rows = [(name, name in rebuilt, warehouse.read(each.table).count()) for name, each in STEPS.items()]
    done = warehouse.spark.createDataFrame(rows, warehouse.schema(RUNS_TABLE))
    warehouse.replace(done, RUNS_TABLE)
    return done
