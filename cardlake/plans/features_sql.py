"""DuckDB SQL stating what the feature and merchant queries return."""

from __future__ import annotations

from cardlake.plans.silver_sql import CARD_ORDER, CONFORMED_CARDS, CONFORMED_USERS, SILVER_LABELS_CTE, SILVER_MCC_CTE, SILVER_TX, USER_ORDER


def _last(order: str) -> str:
    """The reverse of an ascending order with NULLs last."""
    return order.replace("ASC NULLS LAST", "DESC NULLS FIRST")


CONTEXT_CTE = f"""{CONFORMED_CARDS}, {CONFORMED_USERS},
card_at AS (SELECT * FROM conformed_cards QUALIFY row_number() OVER (PARTITION BY card_id, landed_at ORDER BY {_last(CARD_ORDER)}) = 1),
holder_at AS (SELECT * FROM conformed_users QUALIFY row_number() OVER (PARTITION BY client_id, landed_at ORDER BY {_last(USER_ORDER)}) = 1),
context AS (
  SELECT t.transaction_id, t.card_id, t.client_id, t.transaction_timestamp, c.credit_limit, c.card_on_dark_web, c.landed_at AS card_landed_at,
         h.credit_score, h.total_debt, h.debt_to_income_ratio, h.landed_at AS holder_landed_at
  FROM silver_tx t
  ASOF LEFT JOIN card_at c ON t.card_id = c.card_id AND t.transaction_timestamp >= c.landed_at
  ASOF LEFT JOIN holder_at h ON t.client_id = h.client_id AND t.transaction_timestamp >= h.landed_at
)"""

TRANSACTION_CONTEXT_AS_OF = f"WITH {SILVER_TX}, {CONTEXT_CTE} SELECT * FROM context"

MERCHANT_DIMENSION = f"""WITH {SILVER_TX}, {SILVER_MCC_CTE},
usual AS (
  SELECT merchant_id, merchant_city, merchant_state, mcc FROM silver_tx WHERE merchant_id IS NOT NULL GROUP BY merchant_id, merchant_city, merchant_state, mcc
  QUALIFY row_number() OVER (PARTITION BY merchant_id ORDER BY count(*) DESC, merchant_city ASC NULLS LAST,
                             merchant_state ASC NULLS LAST, mcc ASC NULLS LAST) = 1
),
activity AS (
  SELECT merchant_id, count(DISTINCT (merchant_city, merchant_state)) AS place_count, count(*) AS transactions,
         min(transaction_timestamp) AS first_seen_at, max(transaction_timestamp) AS last_seen_at
  FROM silver_tx GROUP BY merchant_id
)
SELECT u.*, m.mcc_description, a.place_count, a.transactions, a.first_seen_at, a.last_seen_at
FROM usual u JOIN activity a USING (merchant_id) LEFT JOIN silver_mcc m ON m.mcc = u.mcc"""

VELOCITY_CTE = """
velocity AS (
  SELECT transaction_id, card_id, transaction_timestamp,
         count(*) OVER h AS count_1h, CAST(coalesce(sum(amount) OVER h, 0) AS DECIMAL(28,2)) AS amount_1h,
         count(*) OVER d AS count_24h, CAST(coalesce(sum(amount) OVER d, 0) AS DECIMAL(28,2)) AS amount_24h
  FROM silver_tx
  WINDOW h AS (PARTITION BY card_id ORDER BY epoch_us(transaction_timestamp) RANGE BETWEEN 3600000000 PRECEDING AND 1 PRECEDING),
         d AS (PARTITION BY card_id ORDER BY epoch_us(transaction_timestamp) RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING)
)"""

CARD_VELOCITY_FEATURES = f"WITH {SILVER_TX}, {VELOCITY_CTE} SELECT * FROM velocity"

FRAUD_TRAINING_SET = f"""WITH {SILVER_TX}, {CONTEXT_CTE}, {VELOCITY_CTE}, {SILVER_LABELS_CTE},
known AS (
  SELECT t.transaction_id, e.transaction_id AS earlier_id,
         CASE WHEN bool_or(l.is_fraud = false) THEN false WHEN bool_or(l.is_fraud) THEN true END AS is_fraud
  FROM silver_tx t JOIN silver_tx e ON e.merchant_id = t.merchant_id AND e.transaction_timestamp < t.transaction_timestamp
  JOIN label_entries l ON l.transaction_id = e.transaction_id AND l.landed_at < t.transaction_timestamp
  GROUP BY ALL
),
history AS (SELECT transaction_id, count(is_fraud) AS labels, count(*) FILTER (is_fraud) AS fraud FROM known GROUP BY transaction_id)
SELECT t.transaction_id, t.transaction_timestamp, t.amount, t.transaction_method, t.mcc, v.count_1h, v.amount_1h, v.count_24h, v.amount_24h,
       c.credit_limit, c.card_on_dark_web, c.credit_score, c.debt_to_income_ratio,
       coalesce(h.labels, 0) AS merchant_known_labels, coalesce(h.fraud, 0) AS merchant_known_fraud, l.is_fraud,
       CASE WHEN t.transaction_timestamp >= TIMESTAMP '2019-01-01' THEN 'test' ELSE 'train' END AS split
FROM silver_tx t JOIN silver_labels l USING (transaction_id) JOIN velocity v USING (transaction_id) JOIN context c USING (transaction_id)
LEFT JOIN history h USING (transaction_id) WHERE l.is_fraud IS NOT NULL"""
