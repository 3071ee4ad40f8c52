-- chain
-- Approved valid missions per employee and pay month.
d AS (SELECT DISTINCT * FROM missions),
v AS (
    SELECT d.* FROM d JOIN cal cs ON cs.jtext = d.start_date JOIN cal ce ON ce.jtext = d.end_date
    WHERE d.mission_id IS NOT NULL AND d.employee_id IS NOT NULL AND ce.day >= cs.day
)
SELECT employee_id, pay_year, pay_month, count(*) AS n_missions,
       CAST(sum(mtime) AS DECIMAL(20, 1)) AS mtime, CAST(sum(cost_price) AS BIGINT) AS cost
FROM v WHERE approve = 1 AND pay_year IS NOT NULL AND pay_month IS NOT NULL
GROUP BY employee_id, pay_year, pay_month
