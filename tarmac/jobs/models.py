"""Model jobs: delay regression on weather and the late-departure risk model."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import models
from tarmac.operators.enrichment import flight_rows
from tarmac.plans.stage import StagePlan
from tarmac.session import DEFAULT_AS_OF

AsOf = str | dt.datetime | None


def delay_weather_regression(
    spark: SparkSession, source_dir: str, as_of: AsOf = DEFAULT_AS_OF
) -> DataFrame:
    """Least-squares model of delay on temperature, wind and precipitation."""
    return models.delay_weather_regression(spark, StagePlan.from_sources(spark, source_dir, as_of).flights)


def on_time_risk_model(
    spark: SparkSession, source_dir: str, as_of: AsOf = DEFAULT_AS_OF, holdout_days: int = 7
) -> DataFrame:
    """Per-departure probability of leaving more than 15 minutes late."""
    plan = StagePlan.from_sources(spark, source_dir, as_of)
    flights = flight_rows(plan.cleaned_marked, plan.weather, plan.airports)
    return models.on_time_risk(flights, plan.as_of, holdout_days, plan.local_tz)
