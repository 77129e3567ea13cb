"""Data-quality operators: ordered rejection rules, guards and keyed de-duplication."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

REJECTION_REASON = "rejection_reason"


@dataclass(frozen=True)
class Rule:
    """A validation rule: rows where ``fails`` is true are rejected with ``reason``."""

    reason: str
    fails: Column


def rejection_reason(df: DataFrame, rules: Sequence[Rule], name: str = REJECTION_REASON) -> DataFrame:
    """Labels each row with the reason of the first rule it fails, or NULL."""
    expr = None
    for rule in rules:
        cond = F.coalesce(rule.fails, F.lit(False))
        expr = F.when(cond, F.lit(rule.reason)) if expr is None else expr.when(cond, F.lit(rule.reason))
    return df.withColumn(name, expr if expr is not None else F.lit(None).cast("string"))


def valid_rows(df: DataFrame, name: str = REJECTION_REASON) -> DataFrame:
    return df.where(F.col(name).isNull()).drop(name)


def rejected_rows(df: DataFrame, name: str = REJECTION_REASON) -> DataFrame:
    return df.where(F.col(name).isNotNull())


def require_non_empty(df: DataFrame, what: str) -> DataFrame:
    """Raises ``ValueError`` when ``df`` has no row; stops a job before it overwrites good data."""
    if df.isEmpty():
        raise ValueError(f"{what}: no rows")
    return df


def missing_columns(df: DataFrame, required: Sequence[str]) -> list[str]:
    present = set(df.columns)
    return sorted(c for c in required if c not in present)


def require_columns(df: DataFrame, required: Sequence[str], what: str) -> DataFrame:
    """Raises ``ValueError`` naming the required columns absent from ``df``."""
    missing = missing_columns(df, required)
    if missing:
        raise ValueError(f"{what}: missing columns {missing}")
    return df


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column] | None = None) -> DataFrame:
    """Keeps one row per key: the first by ``order``.

    The default order is every other column in schema order, ascending with NULLs
    last, which makes the survivor repeatable under any partitioning.  NULL keys
    form one group.  Spark plans this as a window group limit that also runs before
    the shuffle, so a key repeated on many rows is reduced map-side.
    """
    if order is None:
        order = [F.col(f"`{c}`").asc_nulls_last() for c in df.columns if c not in keys]
    w = Window.partitionBy(*keys).orderBy(*order)
    rn = "__first_per_key"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)
