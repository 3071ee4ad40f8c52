-- chain every_day
-- Legs per route and day, as shares of the day's legs and of all legs.
done AS (SELECT 1)
SELECT from_post, to_post, work_date, count(*) AS n_legs,
       count(*) / sum(count(*)) OVER (PARTITION BY work_date) AS day_share,
       sum(count(*)) OVER (PARTITION BY from_post, to_post) / sum(count(*)) OVER () AS usual_share
FROM legs GROUP BY from_post, to_post, work_date
