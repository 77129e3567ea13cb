"""Parsers, masks, bands and flags on edge cases, with ANSI mode on and off."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cardlake.functions import (
    age_group,
    credit_score_band,
    debt_to_income,
    flag_card_present,
    flag_transaction_error,
    lenient_double,
    lenient_int,
    mask_last_four,
    mask_sha256,
    parse_currency,
    parse_month_year,
    parse_timestamp,
    parse_yes_no,
    trim_text,
)


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def session(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", before)


def apply(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_currency(session):
    got = apply(session, parse_currency, ["$12,500.50", " 1,000 ", "-$5", "$-5", "1.005", "(5.00)", "N/A", "",
                                          "12345678901234567", None, "$0.00", "12.00 USD", "$1.2.3"])
    assert got == [Decimal("12500.50"), Decimal("1000.00"), Decimal("-5.00"), Decimal("-5.00"), Decimal("1.01"),
                   None, None, None, None, None, Decimal("0.00"), None, None]


def test_yes_no(session):
    assert apply(session, parse_yes_no, ["YES", " yes ", "No", " no", "Y", "true", "", None]) == \
        [True, True, False, False, None, None, None, None]


def test_integer_part(session):
    assert apply(session, lenient_int, [" 12 ", "12.7", "12.", "-3.9", "+5", ".5", "1e3", "x", "3000000000",
                                        "5411.0", " 4121", "54l1", "", None]) == \
        [12, 12, 12, -3, 5, None, None, None, None, 5411, 4121, None, None, None]


def test_decimal_text(session):
    assert apply(session, lenient_double, [" 36.61 ", "-81.5", "NaN", "1e3", "", None, ".5"]) == \
        [36.61, -81.5, None, None, None, None, 0.5]


def test_trim_keeps_tabs(session):
    assert apply(session, trim_text, [" a ", "  ", "\ta ", None]) == ["a", "", "\ta", None]


def test_masks(session):
    assert apply(session, mask_sha256, ["a", " a", None])[0] == \
        "ca978112ca1bbdcafac231b39a23dc4da786eff8147c4e72b9807785afee48bb"
    hashes = apply(session, mask_sha256, ["a", " a", None])
    assert hashes[1] != hashes[0] and hashes[2] is None
    assert apply(session, mask_last_four, ["4000000000000042", "12", None]) == ["0042", "12", None]


def test_month_year(session):
    assert apply(session, parse_month_year, ["02/2024", "2/2024", "13/2024", "02/24", " 02/2024", None]) == \
        [dt.date(2024, 2, 1), None, None, None, None, None]


def test_timestamp_is_utc_in_any_session_zone(session):
    values = ["2020-01-05", "2020-01-05 01:02:03", "2020-01-05T01:02:03", "01/05/2020 10:00",
              "2020-02-30 00:00:00", "not-a-date", "", None, " 2020-01-05", "2020-01-05T01:02:03+02:00"]
    zone = session.conf.get("spark.sql.session.timeZone")
    try:
        session.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = session.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
        micros = [r[0] for r in df.orderBy("i").select(F.unix_micros(parse_timestamp(F.col("v")))).collect()]
    finally:
        session.conf.set("spark.sql.session.timeZone", zone)
    midnight = int(dt.datetime(2020, 1, 5, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert micros[:3] == [midnight, midnight + 3723_000_000, midnight + 3723_000_000]
    assert micros[3:] == [None] * 7


def test_ratio_and_bands(session):
    df = session.createDataFrame([(Decimal("1.00"), Decimal("3.00")), (Decimal("2.00"), Decimal("3.00")),
                                  (Decimal("1.00"), Decimal("0.00")), (Decimal("1.00"), Decimal("-1.00")),
                                  (Decimal("1.00"), None), (None, Decimal("3.00"))],
                                 "d decimal(18,2), y decimal(18,2)")
    got = [r[0] for r in df.select(debt_to_income(F.col("d"), F.col("y"))).collect()]
    assert got == [Decimal("0.3333"), Decimal("0.6667"), None, None, None, None]
    assert df.select(debt_to_income(F.col("d"), F.col("y"))).schema[0].dataType.simpleString() == "decimal(23,4)"
    assert apply(session, age_group, [-1, 24, 25, 39, 40, 59, 60, None], "int") == \
        ["UNDER_25", "UNDER_25", "25_TO_39", "25_TO_39", "40_TO_59", "40_TO_59", "60_PLUS", "UNKNOWN"]
    assert apply(session, credit_score_band, [579, 580, 669, 670, 739, 740, 799, 800, None], "int") == \
        ["POOR", "FAIR", "FAIR", "GOOD", "GOOD", "VERY_GOOD", "VERY_GOOD", "EXCELLENT", "UNKNOWN"]


def test_flags(session):
    assert apply(session, flag_transaction_error, ["Bad PIN", "  ", None]) == [True, False, False]
    assert apply(session, flag_card_present, ["Swipe Transaction", "Chip Transaction", "Online Transaction",
                                              "chip transaction", None]) == [True, True, False, False, None]
