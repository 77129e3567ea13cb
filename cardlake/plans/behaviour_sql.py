"""DuckDB SQL stating what the card-behaviour queries return, by brute force."""

from __future__ import annotations

from cardlake.plans.silver_sql import GOLD_CTE, SILVER_CARDS_CTE, SILVER_TX, SILVER_USERS_CTE

ROLLING_30DAY_CARD_SPEND = f"""WITH {SILVER_TX}
SELECT transaction_id, card_id, transaction_timestamp,
       count(*) OVER w AS count_30d, CAST(sum(amount) OVER w AS DECIMAL(28,2)) AS spend_30d
FROM silver_tx
WINDOW w AS (PARTITION BY card_id ORDER BY epoch_us(transaction_timestamp)
             RANGE BETWEEN 2591999999999 PRECEDING AND CURRENT ROW)"""

TIME_SINCE_PREVIOUS_TRANSACTION = f"""WITH {SILVER_TX}
SELECT transaction_id, card_id, lag(transaction_id) OVER w AS previous_transaction_id,
       CAST((epoch_us(transaction_timestamp) - epoch_us(lag(transaction_timestamp) OVER w)) // 1000000 AS BIGINT)
         AS seconds_since_previous
FROM silver_tx WINDOW w AS (PARTITION BY card_id ORDER BY transaction_timestamp, transaction_id)"""

CARD_SESSIONS = f"""WITH {SILVER_TX},
g AS (SELECT *, epoch_us(transaction_timestamp) - epoch_us(lag(transaction_timestamp) OVER w) AS gap
      FROM silver_tx WINDOW w AS (PARTITION BY card_id ORDER BY transaction_timestamp, transaction_id)),
s AS (SELECT *, sum(CASE WHEN gap IS NULL OR gap > 1800000000 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY card_id ORDER BY transaction_timestamp, transaction_id
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no FROM g)
SELECT card_id, min(transaction_timestamp) AS session_start, max(transaction_timestamp) AS session_end,
       count(*) AS transactions, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount,
       count(DISTINCT merchant_id) AS merchants
FROM s GROUP BY card_id, session_no"""

IMPOSSIBLE_TRAVEL = f"""WITH {SILVER_TX},
p AS (SELECT * FROM silver_tx WHERE is_card_present AND merchant_state IS NOT NULL)
SELECT a.card_id, a.transaction_id AS first_transaction_id, b.transaction_id AS second_transaction_id,
       a.merchant_state AS first_state, b.merchant_state AS second_state,
       CAST(epoch(b.transaction_timestamp) - epoch(a.transaction_timestamp) AS BIGINT) AS seconds_apart
FROM p a JOIN p b ON a.card_id = b.card_id
 AND (a.transaction_timestamp < b.transaction_timestamp
      OR (a.transaction_timestamp = b.transaction_timestamp AND a.transaction_id < b.transaction_id))
 AND b.transaction_timestamp - a.transaction_timestamp <= INTERVAL 1 HOUR
 AND a.merchant_state <> b.merchant_state"""

DUPLICATE_CHARGE_DETECTION = f"""WITH {SILVER_TX},
p AS (SELECT * FROM silver_tx WHERE merchant_id IS NOT NULL AND amount > 0)
SELECT a.card_id, a.merchant_id, a.amount, a.transaction_id AS first_transaction_id,
       b.transaction_id AS second_transaction_id,
       CAST(epoch(b.transaction_timestamp) - epoch(a.transaction_timestamp) AS BIGINT) AS seconds_apart
FROM p a JOIN p b ON a.card_id = b.card_id AND a.merchant_id = b.merchant_id AND a.amount = b.amount
 AND (a.transaction_timestamp < b.transaction_timestamp
      OR (a.transaction_timestamp = b.transaction_timestamp AND a.transaction_id < b.transaction_id))
 AND b.transaction_timestamp - a.transaction_timestamp <= INTERVAL 10 MINUTE"""

COMPROMISE_POINT_CANDIDATES = f"""WITH {GOLD_CTE},
ff AS (SELECT card_id, min(transaction_timestamp) AS first_fraud FROM gold WHERE is_fraud GROUP BY card_id),
c AS (SELECT g.merchant_id, count(DISTINCT g.card_id) AS compromised_cards FROM gold g JOIN ff USING (card_id)
      WHERE g.merchant_id IS NOT NULL AND NOT coalesce(g.is_fraud, false)
        AND g.transaction_timestamp < ff.first_fraud
        AND g.transaction_timestamp >= ff.first_fraud - INTERVAL 30 DAY
      GROUP BY g.merchant_id),
v AS (SELECT merchant_id, count(DISTINCT card_id) AS visiting_cards FROM gold WHERE merchant_id IS NOT NULL
      GROUP BY merchant_id)
SELECT merchant_id, compromised_cards, visiting_cards,
       CAST(compromised_cards AS DOUBLE) / visiting_cards AS compromise_rate
FROM c JOIN v USING (merchant_id)"""

IDENTITY_CLUSTERS = f"""WITH RECURSIVE {SILVER_USERS_CTE}, {SILVER_CARDS_CTE},
holders AS (SELECT client_id, address_hash FROM silver_users WHERE client_id IS NOT NULL),
links AS (
  SELECT a.client_id AS u, b.client_id AS v FROM holders a JOIN holders b
    ON a.address_hash = b.address_hash AND a.client_id <> b.client_id
  UNION
  SELECT a.client_id, b.client_id FROM silver_cards a JOIN silver_cards b
    ON a.card_number_hash = b.card_number_hash AND a.client_id <> b.client_id
  WHERE a.card_id IS NOT NULL AND b.card_id IS NOT NULL
    AND a.client_id IN (SELECT client_id FROM holders) AND b.client_id IN (SELECT client_id FROM holders)
),
reach(u, v) AS (SELECT u, v FROM links UNION SELECT r.u, l.v FROM reach r JOIN links l ON l.u = r.v),
comp AS (SELECT u AS client_id, least(u, min(v)) AS cluster_id FROM reach GROUP BY u)
SELECT client_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM comp"""
