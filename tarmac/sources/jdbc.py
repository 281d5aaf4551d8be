"""Tables in a relational database, through Spark's built-in JDBC source.

Reads are split into parallel range queries on a numeric or date column;
writes go in batched inserts from every task. The database driver jar must be
on the cluster's class path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    partition_column: str | None = None,
    lower_bound: int | str | None = None,
    upper_bound: int | str | None = None,
    num_partitions: int = 1,
) -> DataFrame:
    """Read ``table``; with a partition column, in ``num_partitions`` range queries."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in properties.items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return reader.load()


def write_jdbc_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str],
    mode: str = "append",
    batch_size: int = 500,
    truncate: bool = True,
) -> None:
    """Write ``df`` to ``table`` (``append`` or ``overwrite``) in batched inserts.

    With ``overwrite`` and ``truncate``, the table is emptied rather than
    dropped, so its keys, defaults and grants stay.
    """
    writer = (
        df.write.format("jdbc")
        .mode(mode)
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", str(batch_size))
        .option("truncate", "true" if truncate else "false")
    )
    for key, value in properties.items():
        writer = writer.option(key, value)
    writer.save()
