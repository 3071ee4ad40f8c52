-- Form ids with more than one row.
WITH g AS (
    SELECT form_id, count(*) AS n_rows, min(recorded_at) AS first_recorded, max(recorded_at) AS last_recorded,
           arg_max(employee_id, (recorded_at, employee_id)) AS employee_id
    FROM work_forms WHERE form_id IS NOT NULL GROUP BY form_id HAVING count(*) > 1
),
v AS (SELECT form_id, count(*) AS n_versions FROM (SELECT DISTINCT * FROM work_forms WHERE form_id IS NOT NULL) GROUP BY form_id)
SELECT g.form_id, g.employee_id, g.n_rows, v.n_versions, g.first_recorded, g.last_recorded
FROM g JOIN v ON v.form_id = g.form_id
