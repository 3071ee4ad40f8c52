-- chain every_day
-- Streamed return credits end equal to the return bonus over every valid date.
final AS (SELECT 1)
SELECT r.employee_id, c.jtext AS bonus_date, r.source_date, r.max_distance, r.credit,
       CASE WHEN r.max_distance >= 300 THEN 4 WHEN r.max_distance >= 140 THEN 2 ELSE 1 END AS band
FROM returns r JOIN cal c ON c.day = r.bonus_day
