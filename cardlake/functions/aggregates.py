"""Aggregate expressions shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

TOTAL = DecimalType(28, 2)


def sum_abs_amount(c: Column) -> Column:
    """Sum of absolute amounts rounded to cents, so refunds add to the total."""
    return F.round(F.sum(F.abs(c)), 2).cast(TOTAL)


def avg_abs_amount(c: Column) -> Column:
    """Mean absolute amount, rounded half-up once from the exact quotient."""
    return F.round(F.try_divide(F.sum(F.abs(c)), F.count(c)), 2).cast(TOTAL)


def conditional_count(predicate: Column) -> Column:
    """Rows where the predicate is true; NULL counts as false, so never NULL."""
    return F.count_if(F.coalesce(predicate, F.lit(False)))


def sum_where(predicate: Column, value: Column) -> Column:
    """Sum of ``value`` over rows where the predicate holds; 0.00 when none."""
    return F.coalesce(F.sum(F.when(predicate, value)), F.lit(0)).cast(TOTAL)


def fraud_rate(fraud: Column, labelled: Column) -> Column:
    """fraud / labelled as a double; NULL when nothing is labelled."""
    return F.when(labelled > 0, fraud.cast("double") / labelled.cast("double"))
