-- chain every_day
-- Travel summary per employee over all valid dates.
final AS (SELECT 1)
SELECT employee_id, count(DISTINCT work_date) AS travel_days, count(*) AS n_legs, CAST(sum(distance) AS BIGINT) AS total_km,
       max(distance) AS max_km, count(DISTINCT (from_post, to_post)) AS n_routes,
       min(work_date) AS first_date, max(work_date) AS last_date
FROM legs GROUP BY employee_id
