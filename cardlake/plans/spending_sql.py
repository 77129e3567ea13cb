"""DuckDB SQL stating what the spending queries over silver transactions return."""

from __future__ import annotations

from cardlake.plans.silver_sql import SILVER_CARDS_CTE, SILVER_TX

T = "CAST(coalesce(sum({}), 0) AS DECIMAL(28,2))"

CLIENT_MONTHLY_STATEMENT = f"""WITH {SILVER_TX}
SELECT client_id, transaction_year, transaction_month,
       count(CASE WHEN amount > 0 THEN 1 END) AS purchases,
       {T.format('CASE WHEN amount > 0 THEN amount END')} AS purchase_total,
       count(CASE WHEN amount < 0 THEN 1 END) AS refunds,
       {T.format('CASE WHEN amount < 0 THEN -amount END')} AS refund_total,
       {T.format('amount')} AS net_amount, count(DISTINCT card_id) AS cards, count(DISTINCT merchant_id) AS merchants
FROM silver_tx GROUP BY client_id, transaction_year, transaction_month"""

CREDIT_LIMIT_BREACH = f"""WITH {SILVER_TX}, {SILVER_CARDS_CTE},
spend AS (
  SELECT card_id, transaction_year, transaction_month, CAST(sum(amount) AS DECIMAL(28,2)) AS spend
  FROM silver_tx WHERE amount > 0 GROUP BY card_id, transaction_year, transaction_month
)
SELECT s.card_id, s.transaction_year, s.transaction_month, s.spend, c.credit_limit,
       CAST(s.spend AS DOUBLE) / CAST(c.credit_limit AS DOUBLE) AS utilisation
FROM spend s JOIN silver_cards c ON c.card_id = s.card_id
WHERE c.credit_limit > 0 AND s.spend > c.credit_limit"""

REFUND_SUMMARY_BY_MERCHANT = f"""WITH {SILVER_TX},
m AS (
  SELECT merchant_id, count(CASE WHEN amount < 0 THEN 1 END) AS refund_count,
         {T.format('CASE WHEN amount < 0 THEN -amount END')} AS refund_total,
         {T.format('CASE WHEN amount > 0 THEN amount END')} AS purchase_total
  FROM silver_tx GROUP BY merchant_id
)
SELECT *, CASE WHEN purchase_total <> 0 THEN CAST(refund_total AS DOUBLE) / CAST(purchase_total AS DOUBLE) END
          AS refund_ratio FROM m"""

METHOD_SPEND_PIVOT = f"""WITH {SILVER_TX}
SELECT client_id,
       {T.format("CASE WHEN transaction_method = 'Swipe Transaction' THEN amount END")} AS swipe_amount,
       {T.format("CASE WHEN transaction_method = 'Chip Transaction' THEN amount END")} AS chip_amount,
       {T.format("CASE WHEN transaction_method = 'Online Transaction' THEN amount END")} AS online_amount,
       {T.format('amount')} AS total_amount
FROM silver_tx GROUP BY client_id"""

SPEND_ROLLUP_STATE_CITY = f"""WITH {SILVER_TX}
SELECT merchant_state, merchant_city,
       CAST(CASE grouping(merchant_state, merchant_city) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       count(*) AS transactions, {T.format('amount')} AS total_amount
FROM silver_tx GROUP BY ROLLUP (merchant_state, merchant_city)"""

TOP_MERCHANTS_BY_SPEND = f"""WITH {SILVER_TX},
m AS (SELECT merchant_id, {T.format('amount')} AS total_amount, count(*) AS transactions
      FROM silver_tx WHERE merchant_id IS NOT NULL GROUP BY merchant_id)
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, merchant_id) AS INTEGER) AS rank, merchant_id,
       total_amount, transactions
FROM m QUALIFY rank <= 100"""

TOP_CLIENTS_PER_STATE = f"""WITH {SILVER_TX},
s AS (SELECT merchant_state, client_id, CAST(sum(amount) AS DECIMAL(28,2)) AS spend FROM silver_tx
      WHERE merchant_state IS NOT NULL AND amount > 0 GROUP BY merchant_state, client_id)
SELECT merchant_state,
       CAST(row_number() OVER (PARTITION BY merchant_state ORDER BY spend DESC, client_id) AS INTEGER) AS rank,
       client_id, spend
FROM s QUALIFY rank <= 10"""

LATEST_TRANSACTION_PER_CARD = f"""WITH {SILVER_TX}
SELECT card_id, transaction_id, transaction_timestamp, amount, merchant_id, transaction_method FROM silver_tx
QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY transaction_timestamp DESC, transaction_id DESC) = 1"""

CARD_ACTIVITY_SPAN = f"""WITH {SILVER_TX}
SELECT card_id, min(transaction_timestamp) AS first_at, max(transaction_timestamp) AS last_at,
       count(*) AS transactions, count(DISTINCT transaction_date) AS active_days,
       CAST(max(transaction_date) - min(transaction_date) AS INTEGER) AS span_days
FROM silver_tx GROUP BY card_id"""

EXACT_AMOUNT_MEDIAN_BY_MCC = f"""WITH {SILVER_TX}
SELECT mcc, count(*) AS transactions,
       quantile_cont(CAST(amount AS DOUBLE), 0.5) AS median_amount,
       quantile_cont(CAST(amount AS DOUBLE), 0.9) AS p90_amount
FROM silver_tx GROUP BY mcc"""

AMOUNT_OUTLIERS_PER_CLIENT = f"""WITH {SILVER_TX},
s AS (SELECT client_id, CAST(sum(amount) AS DOUBLE) / count(*) AS client_mean,
             stddev_pop(CAST(amount AS DOUBLE)) AS client_std FROM silver_tx GROUP BY client_id)
SELECT t.transaction_id, t.client_id, t.amount, s.client_mean, s.client_std,
       (CAST(t.amount AS DOUBLE) - s.client_mean) / s.client_std AS z
FROM silver_tx t JOIN s USING (client_id)
WHERE s.client_std > 0 AND abs(CAST(t.amount AS DOUBLE) - s.client_mean) > 3 * s.client_std"""

MERCHANT_CATEGORY_SPEND_TREND = f"""WITH {SILVER_TX},
m AS (SELECT mcc, transaction_year, transaction_month, count(*) AS transactions, {T.format('amount')} AS net_amount
      FROM silver_tx GROUP BY mcc, transaction_year, transaction_month)
SELECT mcc, transaction_year, transaction_month, transactions, net_amount,
       lag(net_amount) OVER w AS previous_net_amount,
       CAST(net_amount - lag(net_amount) OVER w AS DECIMAL(28,2)) AS change,
       CASE WHEN lag(net_amount) OVER w <> 0
            THEN CAST(net_amount - lag(net_amount) OVER w AS DOUBLE) / CAST(abs(lag(net_amount) OVER w) AS DOUBLE)
       END AS relative_change
FROM m WINDOW w AS (PARTITION BY mcc ORDER BY transaction_year, transaction_month)"""

CARD_FIRST_USE_AFTER_OPEN = f"""WITH {SILVER_TX}, {SILVER_CARDS_CTE},
f AS (SELECT card_id, min(transaction_date) AS first_use_date FROM silver_tx GROUP BY card_id)
SELECT f.card_id, c.account_open_date, f.first_use_date,
       CAST(f.first_use_date - c.account_open_date AS INTEGER) AS days_to_first_use
FROM f JOIN silver_cards c ON c.card_id = f.card_id"""
