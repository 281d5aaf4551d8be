"""Text clean-up expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space (Java's (?U) makes \s Unicode-aware).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def trim_unicode(col: Column) -> Column:
    """Strip leading and trailing Unicode white space; NULL stays NULL.

    ``F.trim`` only removes the space character, so tabs and other white space
    would survive it.
    """
    return F.regexp_replace(col, _EDGE_SPACE, "")


def null_if_token(col: Column, tokens: Iterable[str]) -> Column:
    """NULL when the text is empty or exactly one of ``tokens``."""
    tokens = list(tokens)
    return F.when((col == "") | col.isin(tokens), F.lit(None).cast("string")).otherwise(col)
