"""DuckDB SQL stating what the gold reports return, over the raw tables."""

from __future__ import annotations

from cardlake.plans.silver_sql import GOLD_CTE

FRAUD = "count(CASE WHEN is_fraud THEN 1 END)"
LABELLED = "count(is_fraud)"
RATE = f"CASE WHEN {LABELLED} > 0 THEN CAST({FRAUD} AS DOUBLE) / {LABELLED} END"


def total(expr: str) -> str:
    return f"CAST(coalesce(sum({expr}), 0) AS DECIMAL(28,2))"


FRAUD_MEASURES = (f"count(*) AS transactions, {LABELLED} AS labelled, {FRAUD} AS fraud, {RATE} AS fraud_rate, "
                  f"{total('CASE WHEN is_fraud THEN abs(amount) END')} AS fraud_amount")

CUSTOMER_CARD_ANALYSIS = f"""WITH {GOLD_CTE}
SELECT card_brand, card_type, count(*) AS transaction_count,
       CAST(round(sum(abs(amount)), 2) AS DECIMAL(28,2)) AS total_transaction_value,
       CAST(CAST((2 * CAST(sum(abs(amount)) * 100 AS HUGEINT) + count(amount)) // (2 * count(amount)) AS DECIMAL(28,2))
            * 0.01 AS DECIMAL(28,2)) AS average_transaction_value,
       count(CASE WHEN transaction_method = 'Online Transaction' THEN 1 END) AS online_transaction_count,
       {FRAUD} AS fraud_transaction_count
FROM gold GROUP BY card_brand, card_type"""

FRAUD_DISTRIBUTION = f"WITH {GOLD_CTE} SELECT is_fraud, count(*) AS transaction_count FROM gold GROUP BY is_fraud"

FRAUD_RATE_BY_MCC = f"""WITH {GOLD_CTE}
SELECT mcc, any_value(mcc_description) AS mcc_description, {FRAUD_MEASURES} FROM gold GROUP BY mcc"""

FRAUD_RATE_BY_STATE = f"WITH {GOLD_CTE} SELECT merchant_state, {FRAUD_MEASURES} FROM gold GROUP BY merchant_state"

MONTHLY_FRAUD_TREND = f"""WITH {GOLD_CTE}
SELECT transaction_year, transaction_month, {FRAUD_MEASURES},
       count(CASE WHEN is_fraud AND transaction_method = 'Online Transaction' THEN 1 END) AS online_fraud
FROM gold GROUP BY transaction_year, transaction_month"""

FRAUD_BY_AGE_AND_CREDIT_BAND = f"""WITH {GOLD_CTE}
SELECT age_group, credit_score_band, count(*) AS transactions, {total('abs(amount)')} AS total_amount,
       {LABELLED} AS labelled, {FRAUD} AS fraud, {RATE} AS fraud_rate
FROM gold GROUP BY age_group, credit_score_band"""

DARK_WEB_CARD_FRAUD = f"""WITH {GOLD_CTE}
SELECT card_on_dark_web, count(DISTINCT card_id) AS cards, count(*) AS transactions,
       {LABELLED} AS labelled, {FRAUD} AS fraud, {RATE} AS fraud_rate
FROM gold GROUP BY card_on_dark_web"""

ERROR_TYPE_BREAKDOWN = f"""WITH {GOLD_CTE},
names AS (
  SELECT DISTINCT transaction_id, trim(part, ' ') AS error_name, is_fraud
  FROM gold, unnest(string_split(transaction_errors, ',')) AS s(part)
  WHERE transaction_errors IS NOT NULL AND trim(part, ' ') <> ''
)
SELECT error_name, count(*) AS transactions, {LABELLED} AS labelled, {FRAUD} AS fraud, {RATE} AS fraud_rate
FROM names GROUP BY error_name"""

FRAUD_CUBE_BRAND_TYPE_METHOD = f"""WITH {GOLD_CTE}
SELECT card_brand, card_type, transaction_method,
       CAST(grouping(card_brand, card_type, transaction_method) AS INTEGER) AS grouping_id,
       count(*) AS transactions, {total('abs(amount)')} AS total_amount, {FRAUD} AS fraud
FROM gold GROUP BY CUBE (card_brand, card_type, transaction_method)"""

CHIP_CARD_SWIPED = f"""WITH {GOLD_CTE}
SELECT card_id,
       count(CASE WHEN transaction_method = 'Swipe Transaction' THEN 1 END) AS swipe_count,
       count(CASE WHEN transaction_method = 'Chip Transaction' THEN 1 END) AS chip_count,
       count(CASE WHEN transaction_method = 'Swipe Transaction' AND is_fraud THEN 1 END) AS fraud_swipes,
       max(CASE WHEN transaction_method = 'Swipe Transaction' THEN transaction_timestamp END) AS last_swipe_at
FROM gold WHERE has_chip GROUP BY card_id
HAVING count(CASE WHEN transaction_method = 'Swipe Transaction' THEN 1 END) > 0"""

EXPIRED_CARD_USE = f"""WITH {GOLD_CTE}
SELECT transaction_id, card_id, expiry_date, transaction_date, amount, is_fraud FROM gold
WHERE expiry_date IS NOT NULL AND transaction_date > last_day(expiry_date)"""

USE_BEFORE_ACCOUNT_OPEN = f"""WITH {GOLD_CTE}
SELECT transaction_id, card_id, account_open_date, transaction_date, amount, is_fraud FROM gold
WHERE account_open_date IS NOT NULL AND transaction_date < account_open_date"""
