"""Lenient parsers for delivered text.

Raw feeds arrive as text typed by whoever produced them.  These parsers accept the
documented shapes exactly and turn everything else into NULL, so that validation
rules downstream can name what was missing instead of the job failing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegralType, StringType

MONEY = DecimalType(18, 2)

# Integer text: optional sign, digits, then an optional point with optional digits.
# The integer part is kept, so "5411.0" and "12." are valid and "12.7" becomes 12.
INTEGER_TEXT = r"^([+-]?[0-9]+)([.][0-9]*)?\z"
# Plain decimal text for coordinates: no exponent, no words such as NaN.
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"
# Transaction time: a calendar date, optionally followed by a time after a space or T.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
# Month and year of a card date: two-digit month 01 to 12, slash, four-digit year.
MONTH_YEAR_TEXT = r"^(0[1-9]|1[0-2])/[0-9]{4}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_currency(c: Column | str) -> Column:
    """Money text such as ``$1,234.50`` or ``-$5`` as decimal(18,2), rounded half-up.

    Surrounding spaces, every ``$`` and every ``,`` are removed before the cast;
    accounting brackets, currency words and overflowing values give NULL.
    """
    return F.translate(F.trim(_col(c)), "$,", "").try_cast(MONEY)


def parse_yes_no(c: Column | str) -> Column:
    """YES is true and NO is false, ignoring case and surrounding spaces; else NULL."""
    norm = F.upper(F.trim(_col(c)))
    return F.when(norm == "YES", F.lit(True)).when(norm == "NO", F.lit(False)).otherwise(F.lit(None).cast("boolean"))


def _integer_part(c: Column) -> Column:
    return F.regexp_extract(F.trim(c.cast(StringType())), INTEGER_TEXT, 1)


def lenient_int(c: Column | str, source_type: DataType | None = None) -> Column:
    """The integer part of integer-like text as int; NULL for anything else or overflow."""
    c = _col(c)
    if isinstance(source_type, IntegralType):
        return c.try_cast("int")
    return _integer_part(c).try_cast("int")


def lenient_long(c: Column | str, source_type: DataType | None = None) -> Column:
    """As :func:`lenient_int`, as a 64-bit integer.  Integral input is cast directly."""
    c = _col(c)
    if isinstance(source_type, IntegralType):
        return c.cast("bigint")
    return _integer_part(c).try_cast("bigint")


def lenient_double(c: Column | str) -> Column:
    """Trimmed plain decimal text as double; NULL otherwise.  No range check."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def lenient_cast(c: Column | str, to: str, source_type: DataType | None = None) -> Column:
    """Converts text to ``int``, ``bigint`` or ``double`` leniently, NULL on failure.

    Integers keep the integer part of integer-like text; doubles accept plain
    decimal text.  ZIP codes and other identifiers that look numeric stay text.
    """
    if to in ("int", "integer"):
        return lenient_int(c, source_type)
    if to in ("bigint", "long"):
        return lenient_long(c, source_type)
    if to == "double":
        return lenient_double(c)
    raise ValueError(f"unsupported lenient cast to {to}")


def trim_text(c: Column | str) -> Column:
    """Removes surrounding spaces only; tabs and inner spacing stay, blank becomes ``""``."""
    return F.trim(_col(c))


def parse_month_year(c: Column | str) -> Column:
    """Text exactly ``MM/yyyy`` as the first day of that month; NULL otherwise."""
    c = _col(c)
    return F.when(c.rlike(MONTH_YEAR_TEXT),
                  F.try_to_date(F.concat(F.lit("01/"), c), "dd/MM/yyyy"))


def parse_timestamp(c: Column | str) -> Column:
    """Transaction time text as a UTC instant, whatever the session time zone.

    Accepts ``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss`` and ``yyyy-MM-ddTHH:mm:ss``.
    Impossible calendar dates, other layouts and padded text give NULL.  The text
    is checked against the layout first, then cast with an explicit UTC zone; the
    cast rejects impossible dates and is several times cheaper than a pattern
    formatter.
    """
    c = _col(c)
    full = F.when(F.length(c) == 10, F.concat(c, F.lit("T00:00:00Z"))).otherwise(F.concat(c, F.lit("Z")))
    return F.when(c.rlike(TIMESTAMP_TEXT), full.try_cast("timestamp"))


def parse_date_part(c: Column | str) -> Column:
    """The UTC calendar date of transaction time text that :func:`parse_timestamp` accepts."""
    return utc_date(parse_timestamp(c))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def date_parts(day: Column | str) -> tuple[Column, Column, Column]:
    """Date, year and month columns of a date."""
    d = _col(day)
    return d, F.year(d), F.month(d)


def _one_object(c: Column, kind: str) -> Column:
    """A JSON document as the given type; NULL unless the whole text is one JSON object.

    Inside brackets, text or further objects after the first make the document invalid
    or longer, whereas a parser of single objects would not read on to see them.
    """
    found = F.from_json(F.concat(F.lit("["), c, F.lit("]")), f"array<{kind}>", {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})
    return F.when(F.rtrim(F.translate(c, "\r\n\t", "   ")).endswith("}") & (F.size(found) == 1), F.get(found, F.lit(0)))


def parse_json_map(c: Column | str) -> Column:
    """A JSON object of string values as a map; malformed text gives a NULL map."""
    return _one_object(_col(c), "map<string,string>")


def parse_json_field_map(c: Column | str, field: str) -> Column:
    """The string map held under one top-level field of a JSON document, or NULL."""
    return _one_object(_col(c), f"struct<`{field}`: map<string,string>>").getField(field)
