"""Aggregate expressions with the tie and NULL rules the jobs need."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def modal(col: Column) -> Column:
    """Most frequent non-NULL value; ties go to the smallest value; all NULL gives NULL."""
    return F.mode(col, deterministic=True)


def first_non_null(value: Column, *order: Column) -> Column:
    """The non-NULL ``value`` of the row that sorts first by ``order``; NULL if none.

    Written as a minimum over a struct so it aggregates partially on each map task.
    """
    ordered = F.struct(*order, value.alias("_value"))
    return F.min(F.when(value.isNotNull(), ordered)).getField("_value")


def exact_total(value: Column) -> Column:
    """Sum of money that is the same whatever order the rows are added in, as a decimal.

    Amounts are added as decimals with 9 places, so equal totals compare equal and
    amounts that cancel out give exactly 0. All NULL gives NULL; amounts that are not
    finite are left out.
    """
    return F.sum(value.try_cast("decimal(28,9)"))


def exact_sum(value: Column) -> Column:
    """:func:`exact_total` as a double."""
    return exact_total(value).cast("double")


def exact_mean(value: Column) -> Column:
    """Mean of the non-NULL values by :func:`exact_sum`; NULL if there are none."""
    return F.try_divide(exact_sum(value), F.count(value.try_cast("decimal(28,9)")))


def null_if_nan(col: Column) -> Column:
    """NaN becomes NULL, so it neither wins a maximum nor poisons a sum."""
    return F.when(~F.isnan(col), col)
