-- chain corrected
-- Credited employee-days also covered by a valid hand-entered mission.
d AS (SELECT DISTINCT * FROM missions),
v AS (
    SELECT DISTINCT d.mission_id, d.employee_id, cs.day AS s, ce.day AS e, d.mtime, d.approve
    FROM d JOIN cal cs ON cs.jtext = d.start_date JOIN cal ce ON ce.jtext = d.end_date
    WHERE d.mission_id IS NOT NULL AND d.employee_id IS NOT NULL AND ce.day >= cs.day
),
ld AS (SELECT employee_id, day, ledger_date, CAST(sum(credit) AS DECIMAL(20, 1)) AS ledger_credit FROM ledger GROUP BY ALL)
SELECT ld.employee_id, ld.ledger_date, v.mission_id, ld.ledger_credit, v.mtime, v.approve
FROM ld JOIN v ON v.employee_id = ld.employee_id AND ld.day BETWEEN v.s AND v.e
