"""Left equi-joins that enrich a fact table without adding or losing rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_enrich(fact: DataFrame, dim: DataFrame, key: str, columns: Sequence[str],
                prefix: str = "__dim_") -> DataFrame:
    """Adds ``columns`` of the ``dim`` row whose ``key`` equals the fact's, else NULLs.

    ``dim`` must be unique on ``key``; a NULL key matches nothing.
    """
    k = f"{prefix}{key}"
    right = dim.where(F.col(key).isNotNull()).select(F.col(key).alias(k), *columns)
    return fact.join(right, fact[key] == right[k], "left").drop(k)
