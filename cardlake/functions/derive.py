"""Derived business columns: risk bands, ratios and transaction flags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Transaction methods a valid line may carry, compared exactly after trimming.
VALID_METHODS = ("Swipe Transaction", "Chip Transaction", "Online Transaction")
# Methods where the card was physically present at the terminal.
CARD_PRESENT_METHODS = ("Swipe Transaction", "Chip Transaction")
ONLINE_METHOD = "Online Transaction"

RATIO = DecimalType(23, 4)

# Age bands: upper bounds (exclusive) and labels; the last label is open-ended.
AGE_EDGES = (25, 40, 60)
AGE_LABELS = ("UNDER_25", "25_TO_39", "40_TO_59", "60_PLUS")
# Credit score bands: upper bounds (exclusive) and labels; the last label is open-ended.
SCORE_EDGES = (580, 670, 740, 800)
SCORE_LABELS = ("POOR", "FAIR", "GOOD", "VERY_GOOD", "EXCELLENT")
UNKNOWN = "UNKNOWN"


def band(c: Column, edges: Sequence[float], labels: Sequence[str], unknown: str = UNKNOWN) -> Column:
    """Labels a number by the first edge it is below; NULL gets ``unknown``."""
    if len(labels) != len(edges) + 1:
        raise ValueError("band needs one label more than edges")
    expr = F.when(c.isNull(), F.lit(unknown))
    for edge, label in zip(edges, labels):
        expr = expr.when(c < edge, F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def age_group(age: Column) -> Column:
    return band(age, AGE_EDGES, AGE_LABELS)


def credit_score_band(score: Column) -> Column:
    return band(score, SCORE_EDGES, SCORE_LABELS)


def debt_to_income(debt: Column, income: Column) -> Column:
    """Debt over yearly income rounded half-up to 4 places; NULL unless income > 0."""
    return F.when(income > 0, F.round(F.try_divide(debt, income), 4)).cast(RATIO)


def flag_transaction_error(errors: Column) -> Column:
    """True when error text is present and not blank; never NULL."""
    return F.coalesce(F.trim(errors) != F.lit(""), F.lit(False))


def flag_card_present(method: Column) -> Column:
    """True for swipe and chip methods (exact text), false otherwise, NULL for NULL."""
    return method.isin(*CARD_PRESENT_METHODS)
