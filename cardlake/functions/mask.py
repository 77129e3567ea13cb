"""Pseudonymising masks for card numbers and addresses.

The hash is unsalted, so it links equal values across tables (needed to find
shared card numbers and addresses) but it is pseudonymisation, not anonymisation:
short inputs can be found by search.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mask_sha256(c: Column | str) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 text exactly as delivered (untrimmed)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.sha2(c.cast("string"), 256)


def mask_last_four(c: Column | str) -> Column:
    """The last four characters; shorter text is kept whole."""
    c = F.col(c) if isinstance(c, str) else c
    return F.right(c, F.lit(4))
