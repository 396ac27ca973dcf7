"""Plain SQL statements of what some jobs compute, over the stored tables as views.

They restate the result in a second engine's dialect (DuckDB) so tests can
compare the Spark jobs with an independent formulation.
"""

TABLE_ROW_COUNTS_SQL = """
SELECT t.table_name, t.row_count, l.live_estimate
FROM (
  SELECT 'bank_customer' AS table_name, count(*) AS row_count FROM bank_customer
  UNION ALL SELECT 'bank_account', count(*) FROM bank_account
  UNION ALL SELECT 'stmt_entry', count(*) FROM stmt_entry
) t
LEFT JOIN (
  SELECT table_name, max(n_live_tup) AS live_estimate FROM live_counts
  WHERE table_schema = 'core_ledger' GROUP BY table_name
) l USING (table_name)
"""

BOOLEAN_SHARE_SQL = """
SELECT table_name, column_name,
       CASE WHEN n > 0 THEN round(t::DECIMAL(38,0) / n::DECIMAL(38,0), 4)::DOUBLE END AS true_share
FROM (
  SELECT 'bank_customer' AS table_name, 'is_pep' AS column_name,
         count(*) FILTER (WHERE is_pep) AS t, count(is_pep) AS n FROM bank_customer
  UNION ALL
  SELECT 'bank_account', 'is_joint', count(*) FILTER (WHERE is_joint), count(is_joint) FROM bank_account
)
"""

DATE_RANGE_PROFILE_SQL = """
SELECT table_name, column_name, min(d) AS earliest_day, max(d) AS latest_day FROM (
  SELECT 'bank_customer' AS table_name, 'birth_date' AS column_name, birth_date::DATE AS d FROM bank_customer
  UNION ALL SELECT 'bank_customer', 'opened_at', opened_at::DATE FROM bank_customer
  UNION ALL SELECT 'bank_account', 'open_date', open_date::DATE FROM bank_account
  UNION ALL SELECT 'bank_account', 'closed_date', closed_date::DATE FROM bank_account
  UNION ALL SELECT 'bank_account', 'last_activity_ts', last_activity_ts::DATE FROM bank_account
  UNION ALL SELECT 'stmt_entry', 'value_date', value_date::DATE FROM stmt_entry
  UNION ALL SELECT 'stmt_entry', 'booking_ts', booking_ts::DATE FROM stmt_entry
  UNION ALL SELECT 'stmt_entry', 'loaded_at', loaded_at::DATE FROM stmt_entry
) GROUP BY table_name, column_name
"""

_NUMERIC_VALUES = """
  SELECT 'bank_customer' AS table_name, 'annual_income' AS column_name, annual_income::DOUBLE AS v FROM bank_customer
  UNION ALL SELECT 'bank_account', 'account_id', account_id::DOUBLE FROM bank_account
  UNION ALL SELECT 'bank_account', 'balance', balance::DOUBLE FROM bank_account
  UNION ALL SELECT 'bank_account', 'overdraft_limit', overdraft_limit::DOUBLE FROM bank_account
  UNION ALL SELECT 'bank_account', 'branch_id', branch_id::DOUBLE FROM bank_account
  UNION ALL SELECT 'bank_account', 'interest_rate', interest_rate::DOUBLE FROM bank_account
  UNION ALL SELECT 'stmt_entry', 'entry_id', entry_id::DOUBLE FROM stmt_entry
  UNION ALL SELECT 'stmt_entry', 'account_id', account_id::DOUBLE FROM stmt_entry
  UNION ALL SELECT 'stmt_entry', 'amount', amount::DOUBLE FROM stmt_entry
"""

NUMERIC_QUARTILES_SQL = f"""
WITH v AS ({_NUMERIC_VALUES}),
r AS (
  SELECT table_name, column_name, v,
         row_number() OVER (PARTITION BY table_name, column_name ORDER BY v) - 1 AS pos,
         count(v) OVER (PARTITION BY table_name, column_name) AS n
  FROM v WHERE v IS NOT NULL
),
cols AS (SELECT DISTINCT table_name, column_name FROM v)
SELECT c.table_name, c.column_name,
       max(CASE WHEN r.pos = r.n // 4 THEN r.v END) AS p25,
       max(CASE WHEN r.pos = (3 * r.n) // 4 THEN r.v END) AS p75
FROM cols c LEFT JOIN r USING (table_name, column_name)
GROUP BY c.table_name, c.column_name
"""

CHECK_FOREIGN_KEYS_SQL = """
SELECT 'bank_account' AS table_name, 'fk_bank_account_customer_id' AS constraint_name,
       a.customer_id AS fk_value, count(*) AS rows
FROM bank_account a WHERE a.customer_id IS NOT NULL
  AND a.customer_id NOT IN (SELECT customer_id FROM bank_customer WHERE customer_id IS NOT NULL)
GROUP BY a.customer_id
UNION ALL
SELECT 'bank_customer', 'fk_bank_customer_referrer_id', c.referrer_id, count(*)
FROM bank_customer c WHERE c.referrer_id IS NOT NULL
  AND c.referrer_id NOT IN (SELECT customer_id FROM bank_customer WHERE customer_id IS NOT NULL)
GROUP BY c.referrer_id
UNION ALL
SELECT 'stmt_entry', 'fk_stmt_entry_account_id', s.account_id::VARCHAR, count(*)
FROM stmt_entry s WHERE s.account_id IS NOT NULL
  AND s.account_id NOT IN (SELECT account_id FROM bank_account WHERE account_id IS NOT NULL)
GROUP BY s.account_id
"""

SCENARIO_DATE_WINDOW_SQL = """
SELECT scenario,
       (window_end - days)::DATE AS window_start, window_end, days
FROM (
  SELECT scenario,
         first(CASE WHEN reference_date = 'today' THEN DATE '2026-12-31' ELSE reference_date::DATE END) AS window_end,
         first(CASE WHEN coalesce(date_range_years, 5.0) = 0 THEN 30
                    ELSE floor(coalesce(date_range_years, 5.0) * 365) END)::INTEGER AS days
  FROM scenario_rules WHERE kind = 'dates' GROUP BY scenario
)
"""

ORACLES = {
    "table_row_counts": TABLE_ROW_COUNTS_SQL,
    "boolean_share": BOOLEAN_SHARE_SQL,
    "date_range_profile": DATE_RANGE_PROFILE_SQL,
    "numeric_quartiles": NUMERIC_QUARTILES_SQL,
    "check_foreign_keys": CHECK_FOREIGN_KEYS_SQL,
    "scenario_date_window": SCENARIO_DATE_WINDOW_SQL,
}
