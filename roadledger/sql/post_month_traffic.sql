-- chain every_day
-- Qualifying legs into and out of each post per month.
e AS (
    SELECT from_post AS post_id, substr(work_date, 1, 7) AS jalali_month, employee_id, 1 AS o, 0 AS i FROM legs
    UNION ALL
    SELECT to_post, substr(work_date, 1, 7), employee_id, 0, 1 FROM legs
)
SELECT e.post_id, p.name, e.jalali_month, CAST(sum(o) AS BIGINT) AS legs_out, CAST(sum(i) AS BIGINT) AS legs_in,
       count(DISTINCT employee_id) AS n_employees
FROM e LEFT JOIN posts p ON p.post_id = e.post_id
GROUP BY e.post_id, p.name, e.jalali_month
