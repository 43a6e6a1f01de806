"""Null rules of the reports.

The reports treat a missing value as unknown: a sum or mean over a group
with any null input is null, and joining text with a null part gives null
unless the part is explicitly written as ``NA``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# SQL text of ``strict_sum`` for a column name, cast to bigint.
STRICT_SUM_SQL = "CAST(CASE WHEN count({0}) = count(1) THEN sum({0}) END AS BIGINT)"


def strict_sum(col: str | Column) -> Column:
    """Sum that is null when any input in the group is null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.count(c) == F.count(F.lit(1)), F.sum(c))


def concat_strict(*parts: str | Column) -> Column:
    """Join text parts; any null part makes the result null."""
    return F.concat(*[F.lit(p) if isinstance(p, str) else p.cast("string") for p in parts])


def concat_na(sep: str, *cols: Column) -> Column:
    """Join with ``sep``, writing a null part as the text ``NA``."""
    return F.concat_ws(sep, *[F.coalesce(c.cast("string"), F.lit("NA")) for c in cols])


def two_way(test: Column, if_true, if_false) -> Column:
    """``if_true`` when ``test`` holds, ``if_false`` when it fails, null when unknown."""
    return F.when(test, if_true).when(~test, if_false)


def nonzero_count(cond: Column) -> Column:
    """Count of rows meeting ``cond``; null (not 0) when there are none."""
    return F.nullif(F.count_if(cond), F.lit(0))
