"""Array helpers for list-valued columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EMPTY_STRINGS = "array<string>"


def sorted_set(col: str | Column) -> Column:
    """Aggregate: sorted (binary order) distinct non-null values of ``col``."""
    return F.sort_array(F.collect_set(col))


def empty_strings() -> Column:
    """An empty ``array<string>`` literal."""
    return F.array().cast(EMPTY_STRINGS)


def or_empty(col: str | Column) -> Column:
    """``col`` with NULL replaced by an empty string array."""
    return F.coalesce(F.col(col) if isinstance(col, str) else col, empty_strings())


def join_list(col: str | Column, sep: str = "|") -> Column:
    """Join a string array for a text sink; an empty array becomes NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(F.array_join(c, sep), F.lit(""))
