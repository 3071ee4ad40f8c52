-- One enriched row per employee.
WITH u AS (SELECT employee_id, min(user_id) AS user_id FROM user_accounts GROUP BY employee_id),
p AS (
    SELECT employee_id, count(*) AS n,
           CASE WHEN count(*) = 1 THEN max(unit_id) END AS unit_id,
           CASE WHEN count(*) = 1 THEN max(company_id) END AS company_id,
           CASE WHEN count(*) = 1 THEN max(rate1) END AS rate1,
           CASE WHEN count(*) = 1 THEN max(rate2) END AS rate2,
           CASE WHEN count(*) = 1 THEN max(rate3) END AS rate3,
           CASE WHEN count(*) = 1 THEN max(rate4) END AS rate4
    FROM profiles GROUP BY employee_id
)
SELECT e.employee_id, e.first_name, e.family_name, u.user_id, coalesce(p.n, 0) AS n_profiles,
       p.unit_id, un.title AS unit_title, p.company_id AS profile_company_id, c.name AS company_name,
       p.rate1, p.rate2, p.rate3, p.rate4
FROM employees e
LEFT JOIN u ON u.employee_id = e.employee_id
LEFT JOIN p ON p.employee_id = e.employee_id
LEFT JOIN units un ON un.unit_id = p.unit_id
LEFT JOIN companies c ON c.company_id = p.company_id
