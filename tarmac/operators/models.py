"""Statistical models of departure delay.

* ``delay_weather_regression``: ordinary least squares of delay on the three
  weather readings. One distributed aggregate computes the means and the
  covariance matrix (Spark's numerically stable co-moment updates merge
  across tasks); only that 4x4 summary reaches the driver, where a 3x3
  system is solved.
* ``on_time_risk``: a Spark ML pipeline (one-hot airline, airport and local
  hour; weather readings with missing values imputed; logistic regression)
  giving each departure a probability of leaving more than 15 minutes late.
  Training and scoring are distributed; the most recent days are held out.
"""

from __future__ import annotations

import datetime as dt
import uuid

import numpy as np
from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.timefmt import MICROS_PER_MINUTE, local_clock, utc_instant
from tarmac.operators import measures as M
from tarmac.operators.metrics import flight_day
from tarmac.operators.weather import STAGE_MEASURES
from tarmac.session import LOCAL_TZ, checkpoint_dir

TERMS = ["intercept", *STAGE_MEASURES]


def regression_moments(flights: DataFrame) -> DataFrame:
    """n, means and covariances of delay and the readings over complete rows."""
    y = M.delay_us() / F.lit(float(MICROS_PER_MINUTE))
    rows = flights.select(y.alias("y"), *STAGE_MEASURES).dropna()
    xs = STAGE_MEASURES
    aggs = [F.count(F.lit(1)).alias("n"), F.avg("y").alias("m_y")]
    aggs += [F.avg(x).alias(f"m_{x}") for x in xs]
    for i, a in enumerate(xs):
        aggs.append(F.covar_pop(a, "y").alias(f"c_{a}_y"))
        for b in xs[i:]:
            aggs.append(F.covar_pop(a, b).alias(f"c_{a}_{b}"))
    return rows.agg(*aggs)


def solve_least_squares(moments: dict) -> tuple[list[float | None], int]:
    """Coefficients (intercept first) from the moments; None when not unique."""
    n = int(moments["n"] or 0)
    xs = STAGE_MEASURES
    k = len(xs)
    if n <= k:
        return [None] * (k + 1), n
    cxx = np.zeros((k, k))
    for i, a in enumerate(xs):
        for j, b in enumerate(xs):
            key = f"c_{a}_{b}" if i <= j else f"c_{b}_{a}"
            cxx[i, j] = moments[key]
    cxy = np.array([moments[f"c_{a}_y"] for a in xs])
    scale = np.sqrt(np.clip(np.diag(cxx), 0, None))
    if np.any(scale == 0):
        return [None] * (k + 1), n
    corr = cxx / np.outer(scale, scale)
    if np.linalg.matrix_rank(corr, tol=1e-10) < k:
        return [None] * (k + 1), n
    beta = np.linalg.solve(cxx, cxy)
    intercept = moments["m_y"] - float(np.dot(beta, [moments[f"m_{a}"] for a in xs]))
    return [float(intercept), *[float(b) for b in beta]], n


def delay_weather_regression(spark: SparkSession, flights: DataFrame) -> DataFrame:
    """One row per term: least-squares coefficient and the training row count."""
    moments = regression_moments(flights).first().asDict()
    coefficients, n = solve_least_squares(moments)
    rows = [(t, c, n) for t, c in zip(TERMS, coefficients)]
    return spark.createDataFrame(rows, "term STRING, coefficient DOUBLE, n BIGINT")


# ----- late-departure risk -----------------------------------------------

LATE_MINUTES = 15
CATEGORICAL = ["airline_iata_code", "departure_airport_icao", "local_hour"]


def risk_features(flights: DataFrame, as_of: dt.datetime, holdout_days: int, local_tz: str) -> DataFrame:
    """Per-departure features and label; the last ``holdout_days`` days before
    ``as_of`` are marked as held out.

    The label comes from recorded departures only. Where ``flights`` marks times
    filled from the route median (``actual_imputed``), those have no label.
    """
    recorded = ~F.col("actual_imputed") if "actual_imputed" in flights.columns else F.lit(True)
    d = M.delay_us()
    cutoff = F.unix_micros(utc_instant(as_of)) - F.lit(holdout_days * 86_400_000_000)
    return flights.select(
        "flight_number",
        flight_day().alias("flight_day"),
        "departure_airport_icao",
        "airline_iata_code",
        F.hour(local_clock(F.col("scheduled_departure_time"), local_tz))
        .cast("string")
        .alias("local_hour"),
        *STAGE_MEASURES,
        F.col("weather_matched").cast("double").alias("weather_matched"),
        F.when(d.isNotNull() & recorded, (d > F.lit(LATE_MINUTES * MICROS_PER_MINUTE)).cast("double")).alias(
            "late"
        ),
        (F.unix_micros("scheduled_departure_time") >= cutoff).alias("held_out"),
    )


def risk_pipeline() -> Pipeline:
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL
    ]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in CATEGORICAL],
        outputCols=[f"{c}_vec" for c in CATEGORICAL],
        handleInvalid="keep",
    )
    imputer = Imputer(
        inputCols=STAGE_MEASURES, outputCols=[f"{c}_filled" for c in STAGE_MEASURES]
    )
    assembler = VectorAssembler(
        inputCols=[f"{c}_vec" for c in CATEGORICAL]
        + [f"{c}_filled" for c in STAGE_MEASURES]
        + ["weather_matched"],
        outputCol="features",
    )
    model = LogisticRegression(
        featuresCol="features", labelCol="late", maxIter=50, regParam=0.01, standardization=True
    )
    return Pipeline(stages=[*indexers, encoder, imputer, assembler, model])


def fit_risk_model(features: DataFrame) -> PipelineModel:
    """Fit on departures with a known outcome outside the held-out days.

    Fitting passes over the rows many times (indexers, imputer, each solver
    iteration), so the training rows are kept once instead of recomputing the
    stage chain on every pass; lost blocks are recomputed from lineage.
    """
    train = features.where(F.col("late").isNotNull() & ~F.col("held_out"))
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fitted = risk_pipeline().fit(train)
    finally:
        train.unpersist()
    # A fitted model holds its training summary, and with it a session that can't travel to
    # the workers once it has observed a write. The stored model has no summary.
    spark = features.sparkSession
    path = f"{checkpoint_dir(spark) or spark.conf.get('spark.sql.warehouse.dir')}/risk-model-{uuid.uuid4().hex}"
    fitted.save(path)
    return PipelineModel.load(path)


def score_risk(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Probability of leaving more than 15 minutes late, for every departure."""
    scored = model.transform(features)
    return scored.select(
        "flight_number",
        "flight_day",
        "departure_airport_icao",
        "airline_iata_code",
        F.col("local_hour").cast("bigint").alias("local_hour"),
        *STAGE_MEASURES,
        "late",
        "held_out",
        vector_to_array("probability")[1].alias("probability_late"),
    )


def on_time_risk(
    flights: DataFrame, as_of: dt.datetime, holdout_days: int = 7, local_tz: str = LOCAL_TZ
) -> DataFrame:
    """Fit the risk model and score all departures."""
    features = risk_features(flights, as_of, holdout_days, local_tz)
    return score_risk(fit_risk_model(features), features)
