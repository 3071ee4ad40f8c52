-- chain every_day
-- The refreshed day table ends equal to the daily rollup over every valid date.
final AS (SELECT 1)
SELECT employee_id, work_date, max_distance, min_distance, begin_min, end_max, cost_code_max,
       itinerary, credit, band
FROM days
