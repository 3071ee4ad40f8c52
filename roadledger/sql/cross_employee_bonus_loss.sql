-- chain
-- Single bonuses removed only because another employee merged bonuses on that date.
final AS (SELECT 1)
SELECT s.employee_id, c.jtext AS bonus_date, s.kind, s.credit
FROM singles s JOIN cal c ON c.day = s.bonus_day
WHERE EXISTS (SELECT 1 FROM merged m WHERE m.bonus_day = s.bonus_day)
  AND NOT EXISTS (SELECT 1 FROM merged m WHERE m.bonus_day = s.bonus_day AND m.employee_id = s.employee_id)
  AND s.bonus_day >= $start_day
