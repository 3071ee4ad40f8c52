-- chain corrected
-- Long work days with no work and no valid arrival the next day.
final AS (SELECT 1)
SELECT l.employee_id, l.ledger_date, l.max_distance
FROM ledger l
WHERE l.kind = 'work' AND l.max_distance >= 140
  AND NOT EXISTS (SELECT 1 FROM ledger n WHERE n.kind = 'work' AND n.employee_id = l.employee_id AND n.day = l.day + 1)
  AND NOT EXISTS (SELECT 1 FROM arrivals a JOIN cal c ON c.jtext = a.arrived_date
                  WHERE a.arrival_id IS NOT NULL AND a.employee_id = l.employee_id AND c.day = l.day + 1)
