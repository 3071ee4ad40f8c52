-- chain
-- Departure and return credits of one employee-day combined.
final AS (SELECT 1)
SELECT m.employee_id, c.jtext AS bonus_date, m.max_distance, m.begin_min, m.end_max,
       m.cost_code_max, m.itinerary, m.credit,
       CASE WHEN m.max_distance >= 300 THEN 4 WHEN m.max_distance >= 140 THEN 2 ELSE 1 END AS band
FROM merged m JOIN cal c ON c.day = m.bonus_day
