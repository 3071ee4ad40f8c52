-- chain
-- Credited employee-days of the period (render with corrected=true for the fixed ledger).
final AS (SELECT 1)
SELECT employee_id, ledger_date, kind, max_distance, begin_min, end_max, cost_code_max,
       itinerary, credit, band
FROM ledger
