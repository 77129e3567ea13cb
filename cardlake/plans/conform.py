"""Conforming raw feeds to typed columns.

Each function maps one raw feed to the typed, masked columns of its silver table,
in output order, without dropping rows.  Validation and de-duplication are applied
afterwards in :mod:`cardlake.plans.silver`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.functions import (
    VALID_METHODS,
    age_group,
    credit_score_band,
    debt_to_income,
    flag_card_present,
    flag_transaction_error,
    lenient_double,
    lenient_int,
    lenient_long,
    mask_last_four,
    mask_sha256,
    parse_currency,
    utc_date,
    parse_json_field_map,
    parse_json_map,
    parse_month_year,
    parse_timestamp,
    parse_yes_no,
    trim_text,
)
from cardlake.operators.quality import Rule

# Raw columns each conform step reads, by feed.
TRANSACTION_COLUMNS = ("id", "date", "client_id", "card_id", "amount", "use_chip", "merchant_id",
                       "merchant_city", "merchant_state", "zip", "mcc", "errors")
CARD_COLUMNS = ("id", "client_id", "card_brand", "card_type", "card_number", "expires", "has_chip",
                "num_cards_issued", "credit_limit", "acct_open_date", "year_pin_last_changed",
                "card_on_dark_web")
USER_COLUMNS = ("id", "current_age", "retirement_age", "birth_year", "birth_month", "gender", "address",
                "latitude", "longitude", "per_capita_income", "yearly_income", "total_debt",
                "credit_score", "num_credit_cards")
DOCUMENT_COLUMNS = ("body",)

TRANSACTION_OUTPUT = ("transaction_id", "transaction_timestamp", "client_id", "card_id", "amount",
                      "transaction_method", "merchant_id", "merchant_city", "merchant_state",
                      "merchant_zip", "mcc", "transaction_errors", "transaction_date",
                      "transaction_year", "transaction_month", "has_transaction_error",
                      "is_card_present")
CARD_OUTPUT = ("card_id", "client_id", "card_brand", "card_type", "card_number_hash", "card_last_four",
               "expiry_date", "has_chip", "num_cards_issued", "credit_limit", "account_open_date",
               "year_pin_last_changed", "card_on_dark_web")
USER_OUTPUT = ("client_id", "current_age", "retirement_age", "birth_year", "birth_month", "gender",
               "address_hash", "latitude", "longitude", "per_capita_income", "yearly_income",
               "total_debt", "credit_score", "num_credit_cards", "debt_to_income_ratio", "age_group",
               "credit_score_band")

# Validation of conformed transactions, in order; a line is rejected by the first it fails.
TRANSACTION_RULES = (
    ("INVALID_TRANSACTION_ID", "transaction_id"),
    ("INVALID_TRANSACTION_DATE", "transaction_timestamp"),
    ("MISSING_CLIENT_ID", "client_id"),
    ("MISSING_CARD_ID", "card_id"),
    ("INVALID_AMOUNT", "amount"),
    ("MISSING_MCC", "mcc"),
    ("MISSING_TRANSACTION_METHOD", "transaction_method"),
)
INVALID_METHOD = "INVALID_TRANSACTION_METHOD"


def _long(raw: DataFrame, name: str) -> Column:
    return lenient_long(F.col(name), raw.schema[name].dataType)


def _int(raw: DataFrame, name: str) -> Column:
    return lenient_int(F.col(name), raw.schema[name].dataType)


def conform_transactions(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The 17 typed transaction columns of each raw line, plus any ``keep`` columns.

    Parsing happens in a first projection and the calendar parts are derived from
    the parsed instant in a second one, so each line's time text is parsed once.
    """
    parsed = raw.select(
        _long(raw, "id").alias("transaction_id"),
        parse_timestamp(F.col("date")).alias("transaction_timestamp"),
        _long(raw, "client_id").alias("client_id"),
        _long(raw, "card_id").alias("card_id"),
        parse_currency("amount").alias("amount"),
        trim_text("use_chip").alias("transaction_method"),
        _long(raw, "merchant_id").alias("merchant_id"),
        trim_text("merchant_city").alias("merchant_city"),
        trim_text("merchant_state").alias("merchant_state"),
        F.col("zip").cast("string").alias("merchant_zip"),
        _int(raw, "mcc").alias("mcc"),
        trim_text("errors").alias("transaction_errors"),
        *keep,
    )
    day = utc_date(F.col("transaction_timestamp"))
    return parsed.select(
        *TRANSACTION_OUTPUT[:12],
        day.alias("transaction_date"),
        F.year(day).alias("transaction_year"),
        F.month(day).alias("transaction_month"),
        flag_transaction_error(F.col("transaction_errors")).alias("has_transaction_error"),
        flag_card_present(F.col("transaction_method")).alias("is_card_present"),
        *keep,
    )


def transaction_rules() -> list[Rule]:
    rules = [Rule(reason, F.col(col).isNull()) for reason, col in TRANSACTION_RULES]
    rules.append(Rule(INVALID_METHOD, ~F.col("transaction_method").isin(*VALID_METHODS)))
    return rules


def conform_cards(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The 13 typed, masked card columns; the card number and CVV never pass through."""
    return raw.select(
        _long(raw, "id").alias("card_id"),
        _long(raw, "client_id").alias("client_id"),
        trim_text("card_brand").alias("card_brand"),
        trim_text("card_type").alias("card_type"),
        mask_sha256("card_number").alias("card_number_hash"),
        mask_last_four(F.col("card_number").cast("string")).alias("card_last_four"),
        parse_month_year("expires").alias("expiry_date"),
        parse_yes_no("has_chip").alias("has_chip"),
        _int(raw, "num_cards_issued").alias("num_cards_issued"),
        parse_currency("credit_limit").alias("credit_limit"),
        parse_month_year("acct_open_date").alias("account_open_date"),
        _int(raw, "year_pin_last_changed").alias("year_pin_last_changed"),
        parse_yes_no("card_on_dark_web").alias("card_on_dark_web"),
        *keep,
    )


def conform_users(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The 17 typed, masked card-holder columns with ratio and risk bands."""
    typed = raw.select(
        _long(raw, "id").alias("client_id"),
        _int(raw, "current_age").alias("current_age"),
        _int(raw, "retirement_age").alias("retirement_age"),
        _int(raw, "birth_year").alias("birth_year"),
        _int(raw, "birth_month").alias("birth_month"),
        trim_text("gender").alias("gender"),
        mask_sha256("address").alias("address_hash"),
        lenient_double("latitude").alias("latitude"),
        lenient_double("longitude").alias("longitude"),
        parse_currency("per_capita_income").alias("per_capita_income"),
        parse_currency("yearly_income").alias("yearly_income"),
        parse_currency("total_debt").alias("total_debt"),
        _int(raw, "credit_score").alias("credit_score"),
        _int(raw, "num_credit_cards").alias("num_credit_cards"),
        *keep,
    )
    return typed.select(
        *USER_OUTPUT[:14],
        debt_to_income(F.col("total_debt"), F.col("yearly_income")).alias("debt_to_income_ratio"),
        age_group(F.col("current_age")).alias("age_group"),
        credit_score_band(F.col("credit_score")).alias("credit_score_band"),
        *keep,
    )


def mcc_entries(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per ``code: description`` entry of every code document.

    The code is the integer part of the trimmed key, so ``05999`` and ``5999`` meet
    and a non-numeric key gives the NULL code; descriptions stay as delivered.
    """
    entries = docs.select(*keep, F.explode(parse_json_map(F.col("body"))).alias("code_text", "mcc_description"))
    return entries.select(lenient_int(F.col("code_text")).alias("mcc"), "mcc_description", *keep)


LABEL_FIELD = "target"


def label_entries(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per ``transaction id: label`` entry of every label document.

    Bodies that are not JSON or lack the target object give nothing; keys that are
    not integers are dropped; labels other than yes or no give a NULL flag.
    """
    entries = docs.select(*keep, F.explode(parse_json_field_map(F.col("body"), LABEL_FIELD)).alias("key", "label"))
    return (entries
            .select(lenient_long(F.col("key")).alias("transaction_id"),
                    parse_yes_no(F.col("label")).alias("is_fraud"), *keep)
            .where(F.col("transaction_id").isNotNull()))
