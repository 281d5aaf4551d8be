"""The airport reference file: headerless CSV, one record per line.

Fields: id, name, city, country, IATA, ICAO, latitude, longitude, then
altitude, offset, DST rule, zone, type and source. Only fields 2 to 8 are
kept. Strings are double-quoted with ``""`` for a quote; ``\\N`` is kept as
text, while the usual "missing" spellings become NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.text import null_if_token, trim_unicode

AIRPORT_COLUMNS = ["airport_name", "city", "country", "iata_code", "icao", "latitude", "longitude"]

# Field texts read as missing values (pandas' read_csv defaults that occur in
# the file), besides the empty field.
MISSING_TOKENS = ("NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A", "<NA>")

_CSV_SCHEMA = "record_id STRING, " + ", ".join(f"{c} STRING" for c in AIRPORT_COLUMNS)
_CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _field(c: str) -> Column:
    return null_if_token(F.col(f"rec.{c}"), MISSING_TOKENS)


def parse_airport_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse CSV lines into line_no plus the seven airport columns.

    Blank lines are skipped; short lines give NULLs; duplicates are kept.
    """
    rec = F.from_csv(F.col(line_col), _CSV_SCHEMA, _CSV_OPTIONS).alias("rec")
    parsed = lines.where(trim_unicode(F.col(line_col)) != "").select("line_no", rec)
    text = [_field(c).alias(c) for c in ("airport_name", "city", "country", "iata_code", "icao")]
    numbers = [_field(c).try_cast("double").alias(c) for c in ("latitude", "longitude")]
    return parsed.select(F.col("line_no").cast("bigint"), *text, *numbers)


def read_airport_file(spark, path: str, missing_ok: bool = False) -> DataFrame:
    """Read the airport reference file itself (a headerless CSV text file).

    Lines are numbered in file order with ``monotonically_increasing_id`` (ids
    increase along each file split; they are unique but not contiguous), then
    parsed as ``parse_airport_lines`` does. A missing file raises, unless
    ``missing_ok`` is set, in which case an empty table is returned.
    """
    from pyspark.errors import AnalysisException

    try:
        text = spark.read.text(path)
    except AnalysisException:
        if not missing_ok:
            raise
        schema = "line_no BIGINT, line STRING"
        return parse_airport_lines(spark.createDataFrame([], schema))
    lines = text.select(
        (F.monotonically_increasing_id() + F.lit(1)).alias("line_no"), F.col("value").alias("line")
    )
    return parse_airport_lines(lines)
