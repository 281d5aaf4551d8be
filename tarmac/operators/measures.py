"""Reusable aggregate measures of punctuality and weather.

Each function returns an aggregate ``Column`` to be used inside ``agg``.
Delays are summed as exact integers (microseconds) and rounded exactly, so
results do not depend on how rows are spread over partitions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.functions.numeric import round2_mean, round2_ratio
from tarmac.functions.timefmt import MICROS_PER_MINUTE, delay_micros
from tarmac.operators.weather import is_extreme

# A departure at most this many minutes late counts as on time.
ON_TIME_MINUTES = 15
# Scale of weather readings turned into exact integers before averaging.
WEATHER_SCALE = 10**9

_INT = "decimal(38,0)"


def delay_us() -> Column:
    """Delay of a flight row in microseconds (NULL without an actual time)."""
    return delay_micros(F.col("actual_departure_time"), F.col("scheduled_departure_time"))


def total_flights() -> Column:
    return F.count(F.lit(1))


def completed_flights() -> Column:
    """Flights with an actual time, imputed ones included."""
    return F.count("actual_departure_time")


def avg_delay_min() -> Column:
    """Mean delay in minutes, exactly rounded to 2 places; NULL if no delays."""
    d = delay_us()
    return round2_mean(F.sum(d.cast(_INT)), F.count(d), MICROS_PER_MINUTE)


def on_time_count() -> Column:
    """Flights at most 15 minutes late; a missing delay is not on time."""
    return F.count_if(F.coalesce(delay_us() <= F.lit(ON_TIME_MINUTES * MICROS_PER_MINUTE), F.lit(False)))


def on_time_percent() -> Column:
    """100 x on-time flights / all flights, exactly rounded to 2 places."""
    return round2_ratio(on_time_count() * F.lit(100), F.count(F.lit(1)))


def extreme_weather_flights() -> Column:
    """Flights in strong wind or extreme temperature (missing weather is not)."""
    return F.count_if(is_extreme(F.col("temperature_celsius"), F.col("wind_speed_kph")))


def avg_reading(col: str) -> Column:
    """Flight-weighted mean of a weather reading, exactly rounded to 2 places."""
    scaled = (F.col(col).cast("decimal(38,9)") * F.lit(WEATHER_SCALE)).cast(_INT)
    return round2_mean(F.sum(scaled), F.count(col), WEATHER_SCALE)


def avg_reading_of_groups(col: str, flights: str) -> Column:
    """``avg_reading`` over groups of flights that share a reading; ``flights`` names their sizes."""
    n = F.col(flights)
    scaled = (F.col(col).cast("decimal(38,9)") * F.lit(WEATHER_SCALE)).cast(_INT)
    return round2_mean(F.sum((scaled * n).cast(_INT)), F.sum(F.when(F.col(col).isNotNull(), n)), WEATHER_SCALE)


def night_flights() -> Column:
    return F.count_if(F.col("is_night_flight"))


def day_flights() -> Column:
    return F.count_if(~F.col("is_night_flight"))
