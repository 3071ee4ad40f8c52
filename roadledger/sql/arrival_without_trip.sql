-- chain every_day
-- Valid arrivals with no trip day of 140 or more the day before.
final AS (SELECT 1)
SELECT a.arrival_id, a.employee_id, a.arrived_date
FROM arrivals a JOIN cal c ON c.jtext = a.arrived_date
WHERE a.arrival_id IS NOT NULL AND a.employee_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM days d WHERE d.employee_id = a.employee_id AND d.day = c.day - 1 AND d.max_distance >= 140)
