"""Session settings every job relies on.

All timestamps are handled as UTC instants; local (Europe/Paris) clock values
are derived explicitly with ``from_utc_timestamp``. Jobs therefore pin the
session time zone to UTC before building their plans.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Run instant used when a job is not given one: the sample feeds cover
# 2025-03-01 to 2025-04-11, and the figures are published as of this moment.
DEFAULT_AS_OF = "2025-04-10T12:00:00Z"

# Zone of the wall clock used for calendar flags, weekdays and hour rounding.
LOCAL_TZ = "Europe/Paris"


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings the operators assume (UTC session, AQE on)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return spark


def parse_as_of(as_of: str | dt.datetime | None) -> dt.datetime:
    """Turn an ISO text or datetime into a naive UTC datetime (the run instant)."""
    if as_of is None:
        return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    if isinstance(as_of, dt.datetime):
        value = as_of
    else:
        value = dt.datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    return spark.conf.get("spark.checkpoint.dir", None)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to the cluster's shared checkpoint folder and read it back.

    Cuts the lineage: what follows survives the loss of executors without
    computing ``df`` again. Sessions without a checkpoint folder (single-machine
    use) get a new temporary one.
    """
    spark = df.sparkSession
    if checkpoint_dir(spark) is None:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="corpus-"))
    path = f"{checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
