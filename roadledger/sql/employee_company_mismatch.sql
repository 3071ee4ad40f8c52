-- Employee and profile company ids that differ (NULL differs from a value).
SELECT DISTINCT e.employee_id, e.company_id AS employee_company_id, p.company_id AS profile_company_id
FROM employees e JOIN profiles p ON p.employee_id = e.employee_id
WHERE e.company_id IS DISTINCT FROM p.company_id
