"""Exact rounding and numeric clean-up.

Figures are published rounded to two places, half away from zero, as exact
decimal arithmetic would give. Rounding a double (``F.round``) is not exact:
1.005 is stored as 1.00499... So the rounded value is computed from integer
numerators and denominators in DECIMAL(38, 0), where nothing is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_INT = "decimal(38,0)"


def nan_to_null(col: Column) -> Column:
    """NaN becomes NULL, since pandas-style sources treat the two alike."""
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)


def round2_ratio(numerator: Column, denominator: Column) -> Column:
    """round(numerator / denominator, 2), half away from zero, as a double.

    Both arguments must be integral. NULL when the denominator is 0 or NULL.
    """
    n = numerator.cast(_INT)
    d = denominator.cast(_INT)
    top = F.abs(n) * F.lit(200).cast(_INT) + d
    bottom = d * F.lit(2).cast(_INT)
    # top - (top mod bottom) is a multiple of bottom, so the decimal quotient is
    # an exact integer: floor(top / bottom) without any rounding of the quotient.
    q = ((top - F.pmod(top, bottom)) / bottom).cast(_INT)
    value = F.signum(n) * q.cast("double") / F.lit(100.0)
    return F.when(d > 0, value + F.lit(0.0))


def round2_mean(total: Column, count: Column, unit: int) -> Column:
    """Exact round(total / (unit * count), 2) for an integral ``total``.

    ``unit`` converts the integer scale of ``total`` to the published unit,
    e.g. 60_000_000 for delays summed in microseconds and shown in minutes.
    """
    return round2_ratio(total, count.cast(_INT) * F.lit(unit).cast(_INT))


def ordered_counts(rows: DataFrame, keys: list[str], value: Column) -> DataFrame:
    """Distinct values per group in order: (keys, value, n, n_rows, upto, total).

    ``n`` counts a value's rows, ``upto`` those up to it and ``total`` those of the
    group, all without nulls; ``n_rows`` also counts nulls. Rows are counted per
    value first, which spreads a large group over all tasks. The running counts then
    spill to disk, where one counter per value would have to stay in memory.
    """
    counts = rows.groupBy(*keys, value.alias("value")).agg(F.count(value).alias("n"), F.count(F.lit(1)).alias("n_rows"))
    group = Window.partitionBy(*keys)
    running = group.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.withColumns({"upto": F.sum("n").over(running), "total": F.sum("n").over(group)})


def _at_rank(rank: Column) -> Column:
    """Aggregate over ``ordered_counts``: the value at ``rank``, counted from 1."""
    return F.max(F.when((F.col("upto") - F.col("n") < rank) & (rank <= F.col("upto")), F.col("value")))


def exact_median() -> Column:
    """Aggregate over ``ordered_counts``: the median, the mean of both middle values of an even count."""
    lower, upper = F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1
    return _at_rank(lower) * F.lit(0.5) + _at_rank(upper) * F.lit(0.5)


def nearest_rank(share: float) -> Column:
    """Aggregate over ``ordered_counts``: the smallest value that ``share`` of the group doesn't exceed."""
    return _at_rank(F.ceil(F.col("total") * F.lit(share)))
