"""DuckDB SQL stating what the monitoring queries return."""

from __future__ import annotations

from cardlake.plans import audits_sql, behaviour_sql, jobs_sql, reports_sql, spending_sql
from cardlake.plans.silver_sql import CONFORMED_TX, GOLD_CTE, TX_TIMESTAMP, decimal_text, integer_part, money, month_year, yes_no

DELIVERY_DRIFT = f"""WITH {CONFORMED_TX},
lines AS (SELECT *, CAST(date_trunc('month', landed_at) AS DATE) AS landed_month FROM conformed_tx),
v AS (
  SELECT landed_month, 'transaction_method' AS column_name, transaction_method AS value FROM lines
  UNION ALL SELECT landed_month, 'merchant_state', merchant_state FROM lines
  UNION ALL SELECT landed_month, 'mcc', CAST(mcc AS VARCHAR) FROM lines
  UNION ALL SELECT landed_month, 'transaction_errors', transaction_errors FROM lines
  UNION ALL SELECT landed_month, 'amount', CAST(amount AS VARCHAR) FROM lines
),
sizes AS (SELECT landed_month, count(*) AS lines FROM lines GROUP BY landed_month),
months AS (SELECT *, lag(landed_month) OVER w AS previous, lag(lines) OVER w AS previous_lines FROM sizes WINDOW w AS (ORDER BY landed_month)),
both_counts AS (
  SELECT m.landed_month, m.lines, m.previous_lines, v.column_name, v.value,
         count(CASE WHEN v.landed_month = m.landed_month THEN 1 END) AS n, count(CASE WHEN v.landed_month = m.previous THEN 1 END) AS previous_n
  FROM months m JOIN v ON v.landed_month = m.landed_month OR v.landed_month = m.previous
  WHERE m.previous IS NOT NULL GROUP BY m.landed_month, m.lines, m.previous_lines, v.column_name, v.value
),
both_shares AS (SELECT *, n / lines - previous_n / previous_lines AS share FROM both_counts),
distances AS (
  SELECT landed_month, column_name, lines, previous_lines, sum(abs(share)) / 2 AS distance, count(*) AS n
  FROM both_shares WHERE column_name <> 'amount' GROUP BY landed_month, column_name, lines, previous_lines
  UNION ALL
  SELECT landed_month, column_name, lines, previous_lines, max(abs(up_to)), 4
  FROM (SELECT *, sum(share) OVER (PARTITION BY landed_month ORDER BY CAST(value AS DECIMAL(18,2)) NULLS FIRST) AS up_to
        FROM both_shares WHERE column_name = 'amount') GROUP BY landed_month, column_name, lines, previous_lines
)
SELECT landed_month, column_name, lines, previous_lines, distance, sqrt(n * (1 / lines + 1 / previous_lines)) / 2 AS chance,
       distance - sqrt(n * (1 / lines + 1 / previous_lines)) / 2 > 0.1 AS drifted
FROM distances"""

_CHECKS = {
    "impossible_travel": ("second_transaction_id", behaviour_sql.IMPOSSIBLE_TRAVEL),
    "duplicate_charge_detection": ("second_transaction_id", behaviour_sql.DUPLICATE_CHARGE_DETECTION),
    "amount_outliers_per_client": ("transaction_id", spending_sql.AMOUNT_OUTLIERS_PER_CLIENT),
    "client_card_mismatch": ("transaction_id", audits_sql.CLIENT_CARD_MISMATCH),
    "expired_card_use": ("transaction_id", reports_sql.EXPIRED_CARD_USE),
    "use_before_account_open": ("transaction_id", reports_sql.USE_BEFORE_ACCOUNT_OPEN),
    "streaming_dark_web_alerts": ("transaction_id", jobs_sql.STREAMING_DARK_WEB_ALERTS),
}

FRAUD_CHECK_BACKTEST = f"""WITH {GOLD_CTE},
flags AS ({" UNION ALL ".join(f"SELECT '{name}' AS check_name, {column} AS transaction_id FROM ({sql})" for name, (column, sql) in _CHECKS.items())}),
hits AS (SELECT DISTINCT * FROM flags UNION SELECT 'any', transaction_id FROM flags),
names AS (SELECT unnest([{", ".join(f"'{name}'" for name in [*_CHECKS, 'any'])}]) AS check_name)
SELECT n.check_name, count(h.transaction_id) AS flagged, count(g.is_fraud) AS labelled, count(CASE WHEN g.is_fraud THEN 1 END) AS fraud,
       count(CASE WHEN g.is_fraud THEN 1 END) / nullif(count(g.is_fraud), 0) AS precision,
       count(CASE WHEN g.is_fraud THEN 1 END) / nullif((SELECT count(*) FROM gold WHERE is_fraud), 0) AS recall
FROM names n LEFT JOIN hits h ON h.check_name = n.check_name LEFT JOIN gold g ON g.transaction_id = h.transaction_id
GROUP BY n.check_name"""


MONTH = "CAST(date_trunc('month', landed_at AT TIME ZONE 'UTC') AS DATE)"


def _lost(values: dict[str, str]) -> str:
    """Whether some delivered text has no value once typed."""
    return " OR ".join(f"(trim({c}, ' ') <> '' AND ({typed}) IS NULL)" for c, typed in values.items())


LOST = {
    "card_txns": _lost({"date": TX_TIMESTAMP, "amount": money("amount"), "mcc": integer_part("mcc")}),
    "card_accounts": _lost({**{c: month_year(c) for c in ("expires", "acct_open_date")}, **{c: yes_no(c) for c in ("has_chip", "card_on_dark_web")},
                            **{c: integer_part(c) for c in ("num_cards_issued", "year_pin_last_changed")}, "credit_limit": money("credit_limit")}),
    "cardholders": _lost({**{c: integer_part(c) for c in ("current_age", "retirement_age", "birth_year", "birth_month", "credit_score", "num_credit_cards")},
                          **{c: decimal_text(c) for c in ("latitude", "longitude")}, **{c: money(c) for c in ("per_capita_income", "yearly_income", "total_debt")}}),
}


def _row_checks(feed: str) -> str:
    rows = f"SELECT {MONTH} AS landed_month, count(*) AS rows_checked"
    incomplete = (f"SELECT '{feed}' AS feed, CAST(date_trunc('month', landed_at) AS DATE) AS landed_month, 'mandatory_fields' AS check_name, count(*) AS rows_checked, "
                  "count(rejection_reason) AS rows_failed FROM checked_tx GROUP BY ALL" if feed == "card_txns" else
                  f"SELECT '{feed}' AS feed, landed_month, 'mandatory_fields' AS check_name, rows_checked, n AS rows_failed FROM ({rows}, count(*) FILTER (id IS NULL) AS n FROM {feed} GROUP BY ALL)")
    return f"""{incomplete}
UNION ALL SELECT '{feed}', *  FROM (SELECT {MONTH}, 'data_types', count(*), count(*) FILTER ({LOST[feed]}) FROM {feed} GROUP BY ALL)
UNION ALL SELECT '{feed}', landed_month, 'duplicates', rows_checked, ids - coalesce(n, 0) FROM ({rows}, count(id) AS ids FROM {feed} GROUP BY ALL)
  LEFT JOIN (SELECT landed_month, count(*) AS n FROM (SELECT id, min({MONTH}) AS landed_month FROM {feed} WHERE id IS NOT NULL GROUP BY id) GROUP BY ALL) USING (landed_month)"""


DATA_QUALITY_DASHBOARD = f"""WITH {CONFORMED_TX},
files AS (
  SELECT {MONTH} AS landed_month, CASE WHEN json_valid(body) AND json_type(body, '$.target') = 'OBJECT'
         THEN map_entries(json_transform(json_extract(body, '$.target'), '"MAP(VARCHAR, VARCHAR)"')) END AS entries FROM fraud_docs
),
file_checks AS (
  SELECT landed_month, count(*) AS rows_checked, count(*) FILTER (entries IS NULL) AS bad_schema,
         count(*) FILTER (len(list_filter(entries, lambda e: ({integer_part('e.key', 'BIGINT')}) IS NULL OR ({yes_no('e.value')}) IS NULL)) > 0) AS bad_labels
  FROM files GROUP BY landed_month
)
{" UNION ALL ".join(map(_row_checks, LOST))}
UNION ALL SELECT 'fraud_docs', landed_month, 'file_schema', rows_checked, bad_schema FROM file_checks
UNION ALL SELECT 'fraud_docs', landed_month, 'fraud_labels', rows_checked, bad_labels FROM file_checks"""
