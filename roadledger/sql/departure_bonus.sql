-- chain
-- Half-day credits on the trip-free day before an early long trip.
final AS (SELECT 1)
SELECT r.employee_id, c.jtext AS bonus_date, r.source_date, r.max_distance, r.begin_min, r.end_max,
       r.cost_code_max, r.itinerary, r.credit,
       CASE WHEN r.max_distance >= 300 THEN 4 WHEN r.max_distance >= 140 THEN 2 ELSE 1 END AS band
FROM departures r JOIN cal c ON c.day = r.bonus_day
