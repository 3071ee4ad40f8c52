-- Rows whose employee is absent from employees, per source table.
SELECT 'work_forms' AS source, employee_id, count(*) AS n_rows FROM work_forms
WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM employees) GROUP BY employee_id
UNION ALL
SELECT 'arrivals', employee_id, count(*) FROM arrivals
WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM employees) GROUP BY employee_id
UNION ALL
SELECT 'missions', employee_id, count(*) FROM missions
WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM employees) GROUP BY employee_id
