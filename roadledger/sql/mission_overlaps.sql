-- chain
-- Pairs of one employee's valid missions whose date ranges share days.
d AS (SELECT DISTINCT * FROM missions),
v AS (
    SELECT DISTINCT d.mission_id, d.employee_id, cs.day AS s, ce.day AS e
    FROM d JOIN cal cs ON cs.jtext = d.start_date JOIN cal ce ON ce.jtext = d.end_date
    WHERE d.mission_id IS NOT NULL AND d.employee_id IS NOT NULL AND ce.day >= cs.day
)
SELECT a.employee_id, a.mission_id AS mission_id_a, b.mission_id AS mission_id_b,
       CAST(sum(date_diff('day', greatest(a.s, b.s), least(a.e, b.e)) + 1) AS INTEGER) AS overlap_days
FROM v a JOIN v b ON a.employee_id = b.employee_id AND a.mission_id < b.mission_id
  AND a.s <= b.e AND b.s <= a.e
GROUP BY a.employee_id, a.mission_id, b.mission_id
