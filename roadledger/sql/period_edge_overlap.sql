-- chain
-- Ledger rows dated after the period end.
final AS (SELECT 1)
SELECT employee_id, ledger_date, kind, max_distance, credit, band FROM ledger WHERE day > $end_day
