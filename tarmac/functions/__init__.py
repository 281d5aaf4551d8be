"""Column expressions shared by the operators (JVM-side, codegen friendly)."""

from tarmac.functions.numeric import nan_to_null, round2_ratio, round2_mean
from tarmac.functions.text import null_if_token, trim_unicode
from tarmac.functions.timefmt import (
    delay_micros,
    delay_minutes,
    local_clock,
    parse_iso_date,
    parse_iso_utc,
    round_to_hour_local_half_even,
    utc_instant,
)

__all__ = [
    "delay_micros",
    "delay_minutes",
    "local_clock",
    "nan_to_null",
    "null_if_token",
    "parse_iso_date",
    "parse_iso_utc",
    "round2_mean",
    "round2_ratio",
    "round_to_hour_local_half_even",
    "trim_unicode",
    "utc_instant",
]
