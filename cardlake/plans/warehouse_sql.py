"""DuckDB SQL stating what the star schema and the anonymous extract return."""

from __future__ import annotations

from cardlake.plans.jobs_sql import CARD_HISTORY_SCD2
from cardlake.plans.silver_sql import GOLD_CTE

WAREHOUSE_STAR_SCHEMA = f"""WITH {GOLD_CTE}, versions AS (SELECT * FROM ({CARD_HISTORY_SCD2}) h),
clients AS (SELECT client_id FROM silver_users WHERE client_id IS NOT NULL)
SELECT 'dim_card' AS table_name, (SELECT count(*) + 1 FROM versions) AS row_count,
       (SELECT count(*) FROM silver_tx t WHERE NOT EXISTS (
          SELECT 1 FROM versions v WHERE v.card_id = t.card_id AND v.valid_from <= t.transaction_timestamp)) AS unknown_facts
UNION ALL SELECT 'dim_client', (SELECT count(*) + 1 FROM clients), (SELECT count(*) FROM silver_tx t WHERE NOT EXISTS (SELECT 1 FROM clients c WHERE c.client_id = t.client_id))
UNION ALL SELECT 'dim_merchant', count(DISTINCT merchant_id) + 1, count(*) FILTER (merchant_id IS NULL) FROM silver_tx
UNION ALL SELECT 'dim_date', coalesce(date_diff('day', min(transaction_date), max(transaction_date)) + 1, 0) + 1, 0 FROM silver_tx
UNION ALL SELECT 'fact_transaction', count(*), 0 FROM silver_tx"""


def _level(number: int, traits: str, source: str) -> str:
    """The people of ``source`` with the size of their group at one level."""
    return f"level_{number} AS (SELECT * EXCLUDE (size), count(*) OVER (PARTITION BY {traits}) AS size FROM {source})"


ANONYMOUS_HOLDER_EXTRACT = f"""WITH {GOLD_CTE},
activity AS (SELECT client_id, count(*) AS transactions, count(*) FILTER (is_fraud) AS fraud_transactions FROM gold GROUP BY client_id),
people AS (
  SELECT birth_year, age_group, lower(gender) AS gender, CASE WHEN abs(latitude) <= 90 THEN CAST(floor(latitude) AS INTEGER) END AS area_lat,
         CASE WHEN abs(longitude) <= 180 THEN CAST(floor(longitude) AS INTEGER) END AS area_lon, credit_score_band,
         coalesce(transactions, 0) AS transactions, coalesce(fraud_transactions, 0) AS fraud_transactions, 0 AS size
  FROM silver_users LEFT JOIN activity USING (client_id) WHERE client_id IS NOT NULL
),
{_level(1, 'birth_year, gender, area_lat, area_lon', 'people')},
{_level(2, 'age_group, gender, area_lat, area_lon', '(SELECT * FROM level_1 WHERE size < 10)')},
{_level(3, 'age_group, gender', '(SELECT * FROM level_2 WHERE size < 10)')},
{_level(4, 'age_group', '(SELECT * FROM level_3 WHERE size < 10)')}
SELECT 1 AS level, birth_year, NULL AS age_group, gender, area_lat, area_lon, credit_score_band, transactions, fraud_transactions FROM level_1 WHERE size >= 10
UNION ALL SELECT 2, NULL, age_group, gender, area_lat, area_lon, credit_score_band, transactions, fraud_transactions FROM level_2 WHERE size >= 10
UNION ALL SELECT 3, NULL, age_group, gender, NULL, NULL, credit_score_band, transactions, fraud_transactions FROM level_3 WHERE size >= 10
UNION ALL SELECT 4, NULL, age_group, NULL, NULL, NULL, credit_score_band, transactions, fraud_transactions FROM level_4 WHERE size >= 10"""
