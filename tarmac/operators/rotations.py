"""Aircraft rotations: what a late aircraft does to its next departure."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.text import trim_unicode
from tarmac.functions.timefmt import delay_minutes


def assigned_aircraft(assignments: DataFrame) -> DataFrame:
    """The aircraft of each (flight_number, flight_date): the one recorded last,
    then the greatest registration. Records without a registration don't count."""
    code = F.upper(trim_unicode(F.col("registration")))
    number = F.upper(trim_unicode(F.col("flight_number")))
    known = assignments.select(
        number.alias("flight_number"), "flight_date", code.alias("registration"), "recorded_at"
    ).where(F.col("registration") != "")
    latest = F.max(F.struct("recorded_at", "registration"))["registration"]
    return known.groupBy("flight_number", "flight_date").agg(latest.alias("registration"))


def delay_propagation(validated: DataFrame, assignments: DataFrame) -> DataFrame:
    """Each flight's delay beside that of its aircraft's previous departure.

    ``validated`` has one row per (flight_number, flight_date). The smaller of the
    two delays is the most that can have been carried over. An aircraft flies a few
    times a day, so its window stays small however many flights there are.
    """
    flown = validated.join(assigned_aircraft(assignments), ["flight_number", "flight_date"]).select(
        "registration",
        "flight_number",
        "flight_date",
        "departure_airport_icao",
        "scheduled_departure_time",
        delay_minutes(F.col("actual_departure_time"), F.col("scheduled_departure_time")).alias("delay_min"),
    )
    order = Window.partitionBy("registration").orderBy("scheduled_departure_time", "flight_number", "flight_date")
    paired = flown.withColumns(
        {
            "previous_flight_number": F.lag("flight_number").over(order),
            "previous_scheduled_time": F.lag("scheduled_departure_time").over(order),
            "previous_delay_min": F.lag("delay_min").over(order),
        }
    )
    both = F.col("delay_min").isNotNull() & F.col("previous_delay_min").isNotNull()
    return paired.withColumn("carried_delay_min", F.when(both, F.least("delay_min", "previous_delay_min")))
