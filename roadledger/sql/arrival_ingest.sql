-- chain
-- Arrivals with ids and a valid date, with the Gregorian day.
final AS (SELECT 1)
SELECT a.arrival_id, a.employee_id, a.arrived_date, c.day AS arrival_day, a.recorded_at
FROM arrivals a JOIN cal c ON c.jtext = a.arrived_date
WHERE a.arrival_id IS NOT NULL AND a.employee_id IS NOT NULL
