"""DuckDB SQL stating what the silver queries return, over the raw tables.

Each constant is a complete query over views named like the raw feeds
(``card_txns``, ``card_accounts``, ``cardholders``, ``mcc_docs``, ``fraud_docs``).
The tests run them in DuckDB and compare with the Spark plans; they share no code
with those plans, only the written rules.
"""

from __future__ import annotations

from cardlake.session import REPLAY_RUN_ID

# Landing instants as naive UTC timestamps, so results do not depend on the DuckDB session zone.
UTC_LANDED = "CAST(landed_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS landed_at"

# Lineage columns of an ad-hoc run.
LINEAGE = f"'{REPLAY_RUN_ID}' AS pipeline_run_id, TIMESTAMP '1970-01-01 00:00:00' AS ingestion_timestamp"


def integer_part(expr: str, to: str = "INTEGER") -> str:
    """SQL for the integer part of trimmed integer-like text, else NULL."""
    return f"TRY_CAST(regexp_extract(trim(CAST({expr} AS VARCHAR), ' '), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS {to})"


def money(expr: str) -> str:
    return f"TRY_CAST(replace(replace(trim({expr}, ' '), '$', ''), ',', '') AS DECIMAL(18,2))"


def yes_no(expr: str) -> str:
    return f"CASE upper(trim({expr}, ' ')) WHEN 'YES' THEN true WHEN 'NO' THEN false END"


def month_year(expr: str) -> str:
    return (f"CASE WHEN regexp_full_match({expr}, '(0[1-9]|1[0-2])/[0-9]{{4}}') "
            f"THEN CAST(try_strptime('01/' || {expr}, '%d/%m/%Y') AS DATE) END")


TX_TIMESTAMP = ("CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?') "
                "THEN try_strptime(CASE WHEN length(date) = 10 THEN date || ' 00:00:00' ELSE replace(date, 'T', ' ') END, "
                "'%Y-%m-%d %H:%M:%S') END")

CONFORMED_TX = f"""
conformed_tx AS (
  SELECT *, CAST(transaction_timestamp AS DATE) AS transaction_date,
         CAST(year(transaction_timestamp) AS INTEGER) AS transaction_year,
         CAST(month(transaction_timestamp) AS INTEGER) AS transaction_month,
         coalesce(trim(raw_errors, ' ') <> '', false) AS has_transaction_error,
         transaction_method IN ('Swipe Transaction', 'Chip Transaction') AS is_card_present
  FROM (
    SELECT CAST(id AS BIGINT) AS transaction_id, {TX_TIMESTAMP} AS transaction_timestamp,
           CAST(client_id AS BIGINT) AS client_id, CAST(card_id AS BIGINT) AS card_id,
           {money('amount')} AS amount, trim(use_chip, ' ') AS transaction_method,
           CAST(merchant_id AS BIGINT) AS merchant_id, trim(merchant_city, ' ') AS merchant_city,
           trim(merchant_state, ' ') AS merchant_state, zip AS merchant_zip, {integer_part('mcc')} AS mcc,
           trim(errors, ' ') AS transaction_errors, errors AS raw_errors, {UTC_LANDED}, src_file
    FROM card_txns)
),
checked_tx AS (
  SELECT *, CASE
    WHEN transaction_id IS NULL THEN 'INVALID_TRANSACTION_ID'
    WHEN transaction_timestamp IS NULL THEN 'INVALID_TRANSACTION_DATE'
    WHEN client_id IS NULL THEN 'MISSING_CLIENT_ID'
    WHEN card_id IS NULL THEN 'MISSING_CARD_ID'
    WHEN amount IS NULL THEN 'INVALID_AMOUNT'
    WHEN mcc IS NULL THEN 'MISSING_MCC'
    WHEN transaction_method IS NULL THEN 'MISSING_TRANSACTION_METHOD'
    WHEN transaction_method NOT IN ('Swipe Transaction', 'Chip Transaction', 'Online Transaction')
      THEN 'INVALID_TRANSACTION_METHOD'
  END AS rejection_reason
  FROM conformed_tx
)"""

TX_COLUMNS = ("transaction_id, transaction_timestamp, client_id, card_id, amount, transaction_method, merchant_id, "
              "merchant_city, merchant_state, merchant_zip, mcc, transaction_errors, transaction_date, "
              "transaction_year, transaction_month, has_transaction_error, is_card_present")
TX_ORDER = ", ".join(f"{c.strip()} ASC NULLS LAST" for c in TX_COLUMNS.split(",")[1:])

SILVER_TX = f"""{CONFORMED_TX},
silver_tx AS (
  SELECT {TX_COLUMNS} FROM checked_tx WHERE rejection_reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY {TX_ORDER}) = 1
)"""

SILVER_TRANSACTIONS = f"WITH {SILVER_TX} SELECT *, {LINEAGE} FROM silver_tx"

TRANSACTION_QUARANTINE = (f"WITH {CONFORMED_TX} SELECT {TX_COLUMNS}, rejection_reason, {LINEAGE} "
                          f"FROM checked_tx WHERE rejection_reason IS NOT NULL")

CARD_COLUMNS = ("card_id, client_id, card_brand, card_type, card_number_hash, card_last_four, expiry_date, has_chip, "
                "num_cards_issued, credit_limit, account_open_date, year_pin_last_changed, card_on_dark_web")
CARD_ORDER = ", ".join(f"{c.strip()} ASC NULLS LAST" for c in CARD_COLUMNS.split(",")[1:])

CONFORMED_CARDS = f"""
conformed_cards AS (
  SELECT CAST(id AS BIGINT) AS card_id, CAST(client_id AS BIGINT) AS client_id,
         trim(card_brand, ' ') AS card_brand, trim(card_type, ' ') AS card_type,
         sha256(card_number) AS card_number_hash, right(card_number, 4) AS card_last_four,
         {month_year('expires')} AS expiry_date, {yes_no('has_chip')} AS has_chip,
         {integer_part('num_cards_issued')} AS num_cards_issued, {money('credit_limit')} AS credit_limit,
         {month_year('acct_open_date')} AS account_open_date,
         {integer_part('year_pin_last_changed')} AS year_pin_last_changed,
         {yes_no('card_on_dark_web')} AS card_on_dark_web, {UTC_LANDED}
  FROM card_accounts
)"""

SILVER_CARDS_CTE = f"""{CONFORMED_CARDS},
silver_cards AS (
  SELECT {CARD_COLUMNS} FROM conformed_cards
  QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY {CARD_ORDER}) = 1
)"""

SILVER_CARDS = f"WITH {SILVER_CARDS_CTE} SELECT *, {LINEAGE} FROM silver_cards"

USER_COLUMNS = ("client_id, current_age, retirement_age, birth_year, birth_month, gender, address_hash, latitude, "
                "longitude, per_capita_income, yearly_income, total_debt, credit_score, num_credit_cards, "
                "debt_to_income_ratio, age_group, credit_score_band")
USER_ORDER = ", ".join(f"{c.strip()} ASC NULLS LAST" for c in USER_COLUMNS.split(",")[1:])


def decimal_text(expr: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({expr}, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
            f"THEN TRY_CAST(trim({expr}, ' ') AS DOUBLE) END")


CONFORMED_USERS = f"""
typed_users AS (
  SELECT CAST(id AS BIGINT) AS client_id, {integer_part('current_age')} AS current_age,
         {integer_part('retirement_age')} AS retirement_age, {integer_part('birth_year')} AS birth_year,
         {integer_part('birth_month')} AS birth_month, trim(gender, ' ') AS gender,
         sha256(address) AS address_hash, {decimal_text('latitude')} AS latitude,
         {decimal_text('longitude')} AS longitude, {money('per_capita_income')} AS per_capita_income,
         {money('yearly_income')} AS yearly_income, {money('total_debt')} AS total_debt,
         {integer_part('credit_score')} AS credit_score, {integer_part('num_credit_cards')} AS num_credit_cards,
         {UTC_LANDED}
  FROM cardholders
),
conformed_users AS (
  SELECT * EXCLUDE (landed_at),
    CASE WHEN yearly_income > 0 THEN CAST(round(CAST(total_debt AS DECIMAL(38,10)) / yearly_income, 4) AS DECIMAL(23,4)) END
      AS debt_to_income_ratio,
    CASE WHEN current_age IS NULL THEN 'UNKNOWN' WHEN current_age < 25 THEN 'UNDER_25'
         WHEN current_age < 40 THEN '25_TO_39' WHEN current_age < 60 THEN '40_TO_59' ELSE '60_PLUS' END AS age_group,
    CASE WHEN credit_score IS NULL THEN 'UNKNOWN' WHEN credit_score < 580 THEN 'POOR'
         WHEN credit_score < 670 THEN 'FAIR' WHEN credit_score < 740 THEN 'GOOD'
         WHEN credit_score < 800 THEN 'VERY_GOOD' ELSE 'EXCELLENT' END AS credit_score_band,
    landed_at
  FROM typed_users
)"""

SILVER_USERS_CTE = f"""{CONFORMED_USERS},
silver_users AS (
  SELECT {USER_COLUMNS} FROM conformed_users
  QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY {USER_ORDER}) = 1
)"""

SILVER_USERS = f"WITH {SILVER_USERS_CTE} SELECT *, {LINEAGE} FROM silver_users"

MCC_ENTRIES = f"""
mcc_map AS (
  SELECT doc_id, unnest(map_entries(json_transform(body, '"MAP(VARCHAR, VARCHAR)"'))) AS e
  FROM mcc_docs WHERE json_valid(body)
),
mcc_entries AS (
  SELECT doc_id, {integer_part('e.key')} AS mcc, e.value AS mcc_description FROM mcc_map
)"""

SILVER_MCC_CTE = f"""{MCC_ENTRIES},
silver_mcc AS (SELECT mcc, min(mcc_description) AS mcc_description FROM mcc_entries GROUP BY mcc)"""

SILVER_MCC = f"WITH {SILVER_MCC_CTE} SELECT *, {LINEAGE} FROM silver_mcc"

LABEL_ENTRIES = f"""
label_map AS (
  SELECT doc_id, {UTC_LANDED}, unnest(map_entries(json_transform(json_extract(body, '$.target'), '"MAP(VARCHAR, VARCHAR)"'))) AS e
  FROM fraud_docs WHERE json_valid(body)
),
label_entries AS (
  SELECT doc_id, landed_at, {integer_part('e.key', 'BIGINT')} AS transaction_id, {yes_no('e.value')} AS is_fraud
  FROM label_map WHERE {integer_part('e.key', 'BIGINT')} IS NOT NULL
)"""

SILVER_LABELS_CTE = f"""{LABEL_ENTRIES},
silver_labels AS (
  SELECT transaction_id, CASE WHEN bool_or(is_fraud = false) THEN false WHEN bool_or(is_fraud) THEN true END AS is_fraud
  FROM label_entries GROUP BY transaction_id
)"""

SILVER_FRAUD_LABELS = f"WITH {SILVER_LABELS_CTE} SELECT *, {LINEAGE} FROM silver_labels"

GOLD_CTE = f"""{SILVER_TX}, {SILVER_CARDS_CTE}, {SILVER_USERS_CTE}, {SILVER_MCC_CTE}, {SILVER_LABELS_CTE},
gold AS (
  SELECT t.*, l.is_fraud, m.mcc_description, c.card_brand, c.card_type, c.card_number_hash, c.card_last_four,
         c.expiry_date, c.has_chip, c.num_cards_issued, c.credit_limit, c.account_open_date,
         c.year_pin_last_changed, c.card_on_dark_web, u.age_group, u.credit_score_band, u.debt_to_income_ratio
  FROM silver_tx t
  LEFT JOIN silver_labels l ON l.transaction_id = t.transaction_id
  LEFT JOIN silver_mcc m ON m.mcc = t.mcc
  LEFT JOIN silver_cards c ON c.card_id = t.card_id
  LEFT JOIN silver_users u ON u.client_id = t.client_id
)"""

GOLD_FRAUD_ANALYTICS = f"WITH {GOLD_CTE} SELECT *, {LINEAGE} FROM gold"
