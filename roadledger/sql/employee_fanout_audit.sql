-- Row multiplication of each employee through duplicate accounts and profiles.
WITH e AS (SELECT DISTINCT employee_id FROM employees),
c AS (
    SELECT e.employee_id,
           (SELECT count(*) FROM profiles p WHERE p.employee_id = e.employee_id) AS n_profiles,
           (SELECT count(*) FROM user_accounts u WHERE u.employee_id = e.employee_id) AS n_users
    FROM e
)
SELECT employee_id, n_profiles, n_users,
       greatest(n_users, 1) * greatest(n_profiles, 1) * greatest(n_profiles, 1) AS derived_factor,
       greatest(n_profiles, 1) AS manual_factor
FROM c
WHERE greatest(n_users, 1) * greatest(n_profiles, 1) * greatest(n_profiles, 1) > 1 OR n_profiles > 1
