"""One clean entry per airline, and departures without an airline code given theirs.

Departures name their airline by IATA code, ICAO code and name, and any of them can
be missing. A missing IATA code is taken from departures with the same ICAO code, or
else with the same name. Rows are counted per combination of the three first, so the
largest airline costs no more than the smallest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.text import null_if_token, trim_unicode

NAMED = {"iata": "airline_iata", "icao": "airline_icao", "name": "airline"}


def _named() -> dict[str, Column]:
    """The three ways a departure names its airline: trimmed, codes in upper case, empty text as NULL."""
    texts = {key: trim_unicode(F.col(c)) for key, c in NAMED.items()}
    return {key: null_if_token(text if key == "name" else F.upper(text), []) for key, text in texts.items()}


def _most_frequent(counts: DataFrame, by: str, value: str, result: str) -> DataFrame:
    """(by, result): the ``value`` found in most rows of each ``by``, the smallest text among equals."""
    pairs = counts.where(F.col(by).isNotNull() & F.col(value).isNotNull()).groupBy(by, value).agg(F.sum("n").alias("n"))
    return pairs.groupBy(by).agg(F.min_by(value, F.struct(-F.col("n"), F.col(value))).alias(result))


def airline_codes(raw: DataFrame) -> DataFrame:
    """(iata, icao, name, n, code): each way to name an airline, its rows, and the code assigned to it."""
    counts = raw.select(*[c.alias(key) for key, c in _named().items()]).groupBy(*NAMED).agg(F.count(F.lit(1)).alias("n"))
    known = counts.join(_most_frequent(counts, "icao", "iata", "by_icao"), "icao", "left")
    known = known.join(_most_frequent(counts, "name", "iata", "by_name"), "name", "left")
    return known.select(*NAMED, "n", F.coalesce("iata", "by_icao", "by_name").alias("code"))


def airline_directory(codes: DataFrame) -> DataFrame:
    """One row per assigned code, from ``airline_codes``; departures without any code share the NULL entry."""
    totals = codes.groupBy("code").agg(
        F.sum("n").alias("departures"), F.coalesce(F.sum(F.when(F.col("iata").isNull(), F.col("n"))), F.lit(0)).alias("recovered")
    )
    for value, result in (("icao", "airline_icao"), ("name", "airline_name")):
        totals = totals.join(_most_frequent(codes, "iata", value, result).withColumnRenamed("iata", "code"), "code", "left")
    return totals.select(F.col("code").alias("airline_iata"), "airline_icao", "airline_name", "departures", "recovered")


def with_directory(raw: DataFrame, codes: DataFrame, directory: DataFrame) -> DataFrame:
    """``raw`` with the assigned code and the directory's ICAO code and name; all rows and columns stay."""
    entries = directory.select(F.col("airline_iata").alias("code"), F.col("airline_icao").alias("d_icao"), F.col("airline_name").alias("d_name"))
    entries = codes.join(entries, "code", "left").select(*[F.col(k).alias(f"k_{k}") for k in NAMED], "code", "d_icao", "d_name")
    same = [c.eqNullSafe(F.col(f"k_{key}")) for key, c in _named().items()]
    new = {"airline_iata": "code", "airline_icao": "d_icao", "airline": "d_name"}
    joined = raw.join(entries, same[0] & same[1] & same[2], "left")
    return joined.select(*[F.col(new[c]).alias(c) if c in new else raw[c] for c in raw.columns])
