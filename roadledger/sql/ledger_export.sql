-- chain corrected
-- The corrected ledger of the period with its Jalali month.
final AS (SELECT 1)
SELECT employee_id, ledger_date, substr(ledger_date, 1, 7) AS jalali_month, kind, max_distance, begin_min,
       end_max, cost_code_max, itinerary, credit, band
FROM ledger
