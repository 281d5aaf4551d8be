"""Stage airports: the parsed airport file with trimmed text and audit times."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.text import trim_unicode
from tarmac.functions.timefmt import utc_instant

TRIMMED = ["airport_name", "city", "country", "iata_code"]
AIRPORTS_CLEANED_COLUMNS = [
    "line_no",
    "airport_name",
    "city",
    "country",
    "iata_code",
    "latitude",
    "longitude",
    "created_at",
    "updated_at",
]


def cleaned_airports(parsed: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Six airport attributes, text trimmed (case kept), ICAO dropped.

    No de-duplication: a code listed twice gives two rows.
    """
    stamp = utc_instant(as_of)
    return parsed.select(
        "line_no",
        *[trim_unicode(F.col(c)).alias(c) for c in TRIMMED],
        "latitude",
        "longitude",
        stamp.alias("created_at"),
        stamp.alias("updated_at"),
    )
