"""DuckDB SQL stating what the lake-writing jobs and incremental merges return."""

from __future__ import annotations

from cardlake.plans.silver_sql import (
    CARD_COLUMNS,
    CONFORMED_CARDS,
    CONFORMED_TX,
    CONFORMED_USERS,
    GOLD_CTE,
    LABEL_ENTRIES,
    SILVER_TX,
    TX_COLUMNS,
    TX_ORDER,
    USER_COLUMNS,
)

_SILVER_COUNTS = """
SELECT 'silver_transactions' AS table_name, count(*) AS row_count FROM silver_tx
UNION ALL SELECT 'quarantine_transactions', count(*) FROM checked_tx WHERE rejection_reason IS NOT NULL
UNION ALL SELECT 'silver_cards', count(*) FROM silver_cards
UNION ALL SELECT 'silver_users', count(*) FROM silver_users
UNION ALL SELECT 'silver_mcc', count(*) FROM silver_mcc"""

RAW_TO_SILVER = f"WITH {GOLD_CTE} {_SILVER_COUNTS}"

FRAUD_LABELS_TO_SILVER = (f"WITH {GOLD_CTE} SELECT 'silver_fraud_labels' AS table_name, count(*) AS row_count "
                          f"FROM silver_labels")

END_TO_END_REFRESH = f"""WITH {GOLD_CTE} {_SILVER_COUNTS}
UNION ALL SELECT 'silver_fraud_labels', count(*) FROM silver_labels
UNION ALL SELECT 'gold_fraud_analytics', count(*) FROM gold"""

CATALOG_REGISTER = f"""WITH {GOLD_CTE}
SELECT 'bronze_transactions' AS table_name, 'bronze' AS layer, 0 AS partition_count, count(*) AS row_count
  FROM card_txns
UNION ALL SELECT 'bronze_cards', 'bronze', 0, count(*) FROM card_accounts
UNION ALL SELECT 'bronze_users', 'bronze', 0, count(*) FROM cardholders
UNION ALL SELECT 'silver_transactions', 'silver',
  CAST((SELECT count(*) FROM (SELECT DISTINCT transaction_year, transaction_month FROM silver_tx)) AS INTEGER), count(*)
  FROM silver_tx
UNION ALL SELECT 'silver_cards', 'silver', 0, count(*) FROM silver_cards
UNION ALL SELECT 'silver_users', 'silver', 0, count(*) FROM silver_users
UNION ALL SELECT 'silver_mcc', 'silver', 0, count(*) FROM silver_mcc
UNION ALL SELECT 'silver_fraud_labels', 'silver', 0, count(*) FROM silver_labels
UNION ALL SELECT 'gold_fraud_analytics', 'gold',
  CAST((SELECT count(*) FROM (SELECT DISTINCT transaction_year, transaction_month FROM gold)) AS INTEGER), count(*)
  FROM gold"""

REPROCESS_MONTH = f"""WITH {SILVER_TX}
SELECT {TX_COLUMNS} FROM silver_tx
WHERE (transaction_year, transaction_month) =
      (SELECT max((transaction_year, transaction_month)) FROM silver_tx)"""

INCREMENTAL_TRANSACTIONS_MERGE = f"WITH {SILVER_TX} SELECT {TX_COLUMNS} FROM silver_tx"

GOLD_INCREMENTAL_REFRESH = f"WITH {GOLD_CTE} SELECT * FROM gold"

_CARD_REST = [c.strip() for c in CARD_COLUMNS.split(",")[1:]]
_USER_REST = [c.strip() for c in USER_COLUMNS.split(",")[1:]]

CARD_UPSERT_LATEST = f"""WITH {CONFORMED_CARDS}
SELECT {CARD_COLUMNS}, landed_at FROM conformed_cards WHERE card_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY landed_at DESC,
  {", ".join(c + " ASC NULLS LAST" for c in _CARD_REST)}) = 1"""

CARDHOLDER_UPSERT_LATEST = f"""WITH {CONFORMED_USERS}
SELECT {USER_COLUMNS}, landed_at FROM conformed_users WHERE client_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY landed_at DESC,
  {", ".join(c + " ASC NULLS LAST" for c in _USER_REST)}) = 1"""

CARD_HISTORY_SCD2 = f"""WITH {CONFORMED_CARDS},
ordered AS (
  SELECT *, lag(landed_at) OVER w AS prev_landed,
         {", ".join(f"lag({c}) OVER w AS prev_{c}" for c in _CARD_REST)}
  FROM conformed_cards WHERE card_id IS NOT NULL
  WINDOW w AS (PARTITION BY card_id ORDER BY landed_at ASC NULLS LAST,
               {", ".join(c + " ASC NULLS LAST" for c in _CARD_REST)})
),
starts AS (
  SELECT {CARD_COLUMNS}, landed_at AS valid_from FROM ordered
  WHERE prev_landed IS NULL OR {" OR ".join(f"{c} IS DISTINCT FROM prev_{c}" for c in _CARD_REST)}
)
SELECT {CARD_COLUMNS}, valid_from,
       lead(valid_from) OVER v AS valid_to, lead(valid_from) OVER v IS NULL AS is_current
FROM starts
WINDOW v AS (PARTITION BY card_id ORDER BY valid_from ASC NULLS LAST,
             {", ".join(c + " ASC NULLS LAST" for c in _CARD_REST)})"""

STREAMING_SILVER_TRANSACTIONS = INCREMENTAL_TRANSACTIONS_MERGE

STREAMING_FRAUD_LABELS = f"WITH {GOLD_CTE} SELECT transaction_id, is_fraud FROM silver_labels"

STREAMING_HOURLY_MCC_SPEND = f"""WITH {SILVER_TX}
SELECT time_bucket(INTERVAL 1 HOUR, transaction_timestamp) AS window_start, mcc, count(*) AS transactions,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount, count(CASE WHEN amount < 0 THEN 1 END) AS refund_count
FROM silver_tx GROUP BY 1, 2"""

STREAMING_CARD_VELOCITY_ALERTS = f"""WITH {SILVER_TX},
first_landing AS (
  SELECT transaction_id, min(landed_at) AS first_landed_at FROM checked_tx WHERE rejection_reason IS NULL
  GROUP BY transaction_id
)
SELECT card_id, time_bucket(INTERVAL 1 HOUR, transaction_timestamp) AS window_start, count(*) AS transaction_count,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount,
       count(CASE WHEN transaction_method = 'Online Transaction' THEN 1 END) AS online_count
FROM silver_tx JOIN first_landing USING (transaction_id)
WHERE first_landed_at <= transaction_timestamp + INTERVAL 24 HOUR
GROUP BY 1, 2 HAVING count(*) >= 4"""

STREAMING_DARK_WEB_ALERTS = f"""WITH {GOLD_CTE}
SELECT t.transaction_id, t.card_id, t.client_id, t.transaction_timestamp, t.amount, t.transaction_method,
       t.merchant_id
FROM silver_tx t JOIN silver_cards c ON c.card_id = t.card_id WHERE c.card_on_dark_web"""


STREAMING_LABEL_JOIN = f"""WITH {CONFORMED_TX}, {LABEL_ENTRIES},
matches AS (
  SELECT t.*, l.is_fraud, l.landed_at AS label_landed_at FROM checked_tx t JOIN label_entries l USING (transaction_id)
  WHERE t.rejection_reason IS NULL AND l.landed_at BETWEEN t.landed_at - INTERVAL 120 DAYS AND t.landed_at + INTERVAL 120 DAYS
),
lines AS (SELECT * FROM matches QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY {TX_ORDER}) = 1),
labels AS (
  SELECT transaction_id, is_fraud, label_landed_at AS labelled_at FROM matches
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY is_fraud ASC NULLS LAST, label_landed_at) = 1
)
SELECT transaction_id, transaction_timestamp, client_id, card_id, merchant_id, amount, b.is_fraud, labelled_at
FROM lines a JOIN labels b USING (transaction_id)"""
