-- chain
-- One credited row per employee and travel day.
final AS (SELECT 1)
SELECT employee_id, work_date, max_distance, min_distance, begin_min, end_max, cost_code_max,
       itinerary, credit, band
FROM days
