"""Helpers shared by the corpus operators: stored intermediate tables and gapless numbering."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.session import stored

__all__ = ["held", "joined_by_frequency", "joined_sha256", "numbered", "small_batches", "stored", "text_rows"]


_HELD: dict[Hashable, Any] = {}


def held(key: Hashable, make: Callable[[], Any]) -> Any:
    """What ``make`` returns, built once per Python worker and key.

    A worker holds one such thing at a time: Spark reuses workers for later
    stages, which would otherwise find their memory taken by tables of earlier ones.
    """
    if key not in _HELD:
        _HELD.clear()
        _HELD[key] = make()
    return _HELD[key]


def small_batches(spark: SparkSession, size: str = "8m") -> None:
    """Have Spark hand rows to Python in batches of about ``size``, which bounds the memory that long texts take there."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)


def text_rows(df: DataFrame, id_col: str, text_col: str, *others: str) -> DataFrame:
    """(doc_id, text, others...) of ``df``; every other column is left behind, so names can't clash."""
    return df.select(
        F.col(id_col).alias("doc_id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        *[F.col(c) for c in others],
    )


def joined_by_frequency(rows: DataFrame, values: DataFrame, key: str, count_col: str, most: int = 50_000) -> DataFrame:
    """Inner join of ``rows`` with ``values``, which has one row per ``key`` and how many of ``rows`` it meets.

    A key with more than one in ``most`` of all those rows is joined by broadcast,
    where its rows stay spread over the tasks that read them. There are fewer than
    ``most`` such keys. The others are shuffled. Both tables should be stored, as
    they are read twice.
    """
    total = values.agg(F.coalesce(F.sum(count_col), F.lit(0))).first()[0]
    frequent = F.broadcast(values.where(F.col(count_col) * most > total))
    rare = values.where(F.col(count_col) * most <= total)
    others = rows.join(F.broadcast(frequent.select(key)), key, "left_anti")
    return rows.join(frequent, key).unionByName(others.join(rare, key))


def numbered(rows: DataFrame, groups: list[str], order: list[str], name: str, bucket_rows: int = 1_000_000) -> DataFrame:
    """Add ``name``: a gapless number from 0 within each combination of ``groups``.

    Each group is numbered in hash buckets of ``order`` whose counts are then added
    up, so a group of any size is spread over many tasks. There are 64 buckets, or
    more where ``rows`` would otherwise put over ``bucket_rows`` into one. The
    columns in ``groups`` must not be null; ``rows`` should be a stored table, as
    it is read more than once.
    """
    buckets = max(64, rows.count() // bucket_rows)
    salted = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int"))
    keys = [*groups, "_bucket"]
    before = Window.partitionBy(*(groups or [F.lit(0)])).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        salted.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(*keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    )
    inside = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("long") - 1
    return (
        salted.withColumn("_inside", inside)
        .join(starts, keys)
        .withColumn(name, F.col("_start") + F.col("_inside"))
        .drop("_bucket", "_inside", "_start")
    )


def joined_sha256(items: Column) -> Column:
    """Lowercase hex SHA-256 of an array of strings joined by commas."""
    return F.sha2(F.array_join(items, ","), 256)
