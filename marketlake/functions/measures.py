"""Aggregate expressions shared by the reports.

Money is summed as ``DECIMAL(18,4)`` and returned as DOUBLE, so a sum is
exact to the cent (and to a median fill's third decimal) and does not depend
on row order or partitioning.  Means of money divide that exact sum by the
count.  Rates use ``try_divide`` so an empty group gives null under ANSI mode
instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,4)"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def money_sum_exact(col: Column | str) -> Column:
    """Exact decimal sum of non-null values; null when there are none."""
    return F.sum(_c(col).cast(MONEY))


def money_sum(col: Column | str) -> Column:
    """Exact sum of non-null values as DOUBLE; 0 when there are none."""
    return F.coalesce(money_sum_exact(col).cast("double"), F.lit(0.0))


def money_mean(col: Column | str) -> Column:
    """Exact sum over the count of non-null values; null when there are none."""
    return F.try_divide(money_sum_exact(col).cast("double"), F.count(_c(col)).cast("double"))


def count_non_null(col: Column | str) -> Column:
    """Non-null values (not distinct ones)."""
    return F.count(_c(col))


def match_rate(col: Column | str, value) -> Column:
    """Share of non-null values equal to ``value``; null for no values."""
    c = _c(col)
    return F.try_divide(F.count_if(c == F.lit(value)).cast("double"), F.count(c).cast("double"))


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as DOUBLE, null when the denominator is 0 or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
