-- chain every_day
-- The twenty most travelled qualifying routes.
r AS (
    SELECT from_post, to_post, min(distance) AS distance, count(*) AS n_legs, count(DISTINCT employee_id) AS n_employees
    FROM legs GROUP BY from_post, to_post
),
k AS (SELECT *, row_number() OVER (ORDER BY n_legs DESC, from_post, to_post) AS rank FROM r)
SELECT CAST(rank AS INTEGER) AS rank, from_post, to_post, distance, n_legs, n_employees FROM k WHERE rank <= 20
