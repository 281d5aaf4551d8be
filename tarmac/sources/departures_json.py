"""Landed responses of the departures service.

Each response body is a JSON array of departure records, shaped as
``{type, status, departure{...}, arrival{...}, airline{...}, flight{...}}``.
Bodies are parsed with an explicit schema by ``from_json`` (no inference),
exploded into one row per record and flattened into the raw departure
columns. Error bodies and malformed records are routed to
``departure_payload_faults`` instead of failing the job.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions.timefmt import parse_iso_date

_S = T.StringType()

DEPARTURE_RECORD = T.StructType(
    [
        T.StructField("type", _S),
        T.StructField("status", _S),
        T.StructField(
            "departure",
            T.StructType(
                [
                    T.StructField(n, _S)
                    for n in (
                        "iataCode",
                        "icaoCode",
                        "terminal",
                        "gate",
                        "delay",
                        "scheduledTime",
                        "estimatedTime",
                        "actualTime",
                    )
                ]
            ),
        ),
        T.StructField(
            "arrival",
            T.StructType([T.StructField(n, _S) for n in ("iataCode", "icaoCode", "scheduledTime")]),
        ),
        T.StructField(
            "airline", T.StructType([T.StructField(n, _S) for n in ("name", "iataCode", "icaoCode")])
        ),
        T.StructField(
            "flight",
            T.StructType([T.StructField(n, _S) for n in ("number", "iataNumber", "icaoNumber")]),
        ),
    ]
)

RAW_DEPARTURE_COLUMNS = [
    "flight_number",
    "flight_date",
    "icao24",
    "est_departure_icao",
    "est_arrival_icao",
    "scheduled_time",
    "estimated_time",
    "actual_time",
    "airline",
    "airline_icao",
    "airline_iata",
    "created_at",
    "source_timestamp",
]


FAULTS = ("not_array", "empty", "missing_flight", "missing_departure", "missing_scheduled_time")


def _element(whole: Column, raw_text: Column, rec: Column) -> Column:
    """An element of a body: the fault of the whole body, if any, its text, and the parsed record."""
    return F.struct(whole.cast("string").alias("whole"), raw_text.alias("raw_text"), rec.cast(DEPARTURE_RECORD).alias("rec"))


def parsed_records(payloads: DataFrame) -> DataFrame:
    """Every record of the bodies, parsed once: (response_id, fetched_at, element_index, raw_text, rec, reason).

    ``reason`` is the first of ``FAULTS`` that applies, or null. A body without
    records gives one row, with its whole text and no ``element_index``. The body is
    split into the texts of its elements first, so an element that is no object
    costs only itself, and its text is kept exactly as it landed. Elements are parsed
    before they become rows: a filter on the rows then reads the parsed record, where
    Spark would otherwise move the parsing into it, once for every field it names.
    """
    n = F.json_array_length("body")

    def fault(reason: str) -> Column:
        return F.array(_element(F.lit(reason), F.col("body"), F.lit(None)))

    elements = F.transform(
        F.from_json("body", T.ArrayType(_S)), lambda text: _element(F.lit(None), text, F.from_json(text, DEPARTURE_RECORD))
    )
    split = F.when(n > 0, elements).when(n == 0, fault("empty")).otherwise(fault("not_array"))
    rows = payloads.select("response_id", "fetched_at", F.posexplode(split).alias("position", "element"))
    records = rows.select("response_id", "fetched_at", "position", "element.*")
    missing = (
        F.when(F.col("rec.flight").isNull(), "missing_flight")
        .when(F.col("rec.departure").isNull(), "missing_departure")
        .when(F.col("rec.departure.scheduledTime").isNull(), "missing_scheduled_time")
    )
    return records.select(
        "response_id",
        "fetched_at",
        F.when(F.col("whole").isNull(), F.col("position")).cast("bigint").alias("element_index"),
        "raw_text",
        "rec",
        F.coalesce("whole", missing).alias("reason"),
    )


def _flatten(rec: Column) -> list[Column]:
    scheduled = rec["departure"]["scheduledTime"]
    return [
        rec["flight"]["number"].alias("flight_number"),
        F.coalesce(F.substring(scheduled, 1, 10), F.lit("")).alias("flight_date"),
        rec["flight"]["icaoNumber"].alias("icao24"),
        rec["departure"]["iataCode"].alias("est_departure_icao"),
        rec["arrival"]["iataCode"].alias("est_arrival_icao"),
        scheduled.alias("scheduled_time"),
        rec["departure"]["estimatedTime"].alias("estimated_time"),
        rec["departure"]["actualTime"].alias("actual_time"),
        rec["airline"]["name"].alias("airline"),
        rec["airline"]["icaoCode"].alias("airline_icao"),
        rec["airline"]["iataCode"].alias("airline_iata"),
    ]


def raw_departures(records: DataFrame, with_response_id: bool = False) -> DataFrame:
    """The 13 raw columns of those ``parsed_records`` that have a flight and a departure."""
    return records.where(F.col("rec.flight").isNotNull() & F.col("rec.departure").isNotNull()).select(
        *(["response_id"] if with_response_id else []),
        *_flatten(F.col("rec")),
        F.col("fetched_at").alias("created_at"),
        F.col("rec.departure.scheduledTime").alias("source_timestamp"),
    )


def departures_from_payloads(payloads: DataFrame, with_response_id: bool = False) -> DataFrame:
    """Flatten response bodies into raw departure rows (the 13 raw columns).

    A body that is not a JSON array, or is empty, gives no rows; a record
    without a ``flight`` or ``departure`` object is skipped (see
    ``departure_payload_faults``). Text is kept as given, and a response that
    landed twice contributes twice. ``created_at`` is the response's
    ``fetched_at``.
    """
    return raw_departures(parsed_records(payloads), with_response_id)


def departure_payload_faults(payloads: DataFrame, with_text: bool = False) -> DataFrame:
    """Responses and records that cannot give a clean raw row, with the reason (one of ``FAULTS``).

    With ``with_text``, ``raw_text`` holds the body for whole-response faults and
    the record's own JSON text otherwise.
    """
    faults = parsed_records(payloads).where(F.col("reason").isNotNull())
    return faults.select("response_id", "element_index", "reason", *(["raw_text"] if with_text else []))


def observed_faults(records: DataFrame) -> tuple[DataFrame, Observation]:
    """``records`` and the number of each of their ``FAULTS``, counted while the first job reads them."""
    counts = Observation("departure_record_faults")
    return records.observe(counts, *[F.count_if(F.col("reason") == fault).alias(fault) for fault in FAULTS]), counts


def extract_window(
    raw: DataFrame,
    airports: Sequence[str] | DataFrame | None,
    run_date: dt.date,
    days_back: int = 30,
    end_offset: int = 4,
) -> DataFrame:
    """Raw departures from ``airports`` dated ``days_back`` to ``end_offset``
    days before ``run_date`` (both ends inclusive), unchanged and with repeats.

    Codes compare exactly as stored; an empty or unparseable date is dropped.
    ``airports`` may be a list of codes or, for lists that grow with the data,
    a one-column DataFrame joined with a left-semi join.
    """
    first = run_date - dt.timedelta(days=days_back)
    last = run_date - dt.timedelta(days=end_offset)
    day = parse_iso_date(F.col("flight_date"))
    in_window = raw.where(day.between(F.lit(first), F.lit(last)))
    if isinstance(airports, DataFrame):
        codes = airports.select(F.col(airports.columns[0]).alias("__code")).distinct()
        return in_window.join(
            codes, in_window["est_departure_icao"] == codes["__code"], "left_semi"
        )
    return in_window.where(F.col("est_departure_icao").isin(list(airports or [])))
