-- Directed pairs stored more than once or with a missing distance.
SELECT from_post, to_post, count(*) AS n_rows, count(DISTINCT distance) AS n_distances,
       bool_or(distance IS NULL) AS has_null
FROM routes GROUP BY from_post, to_post
HAVING count(*) > 1 OR bool_or(distance IS NULL)
