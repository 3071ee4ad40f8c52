-- Posts absent from posts, unnamed, or with no or several province rows.
WITH ids AS (SELECT post_id FROM posts UNION SELECT post_id FROM post_provinces),
cnt AS (SELECT post_id, count(*) AS n FROM post_provinces GROUP BY post_id)
SELECT i.post_id, p.name, p.post_id IS NOT NULL AS in_posts, coalesce(c.n, 0) AS n_provinces
FROM ids i LEFT JOIN posts p ON p.post_id = i.post_id LEFT JOIN cnt c ON c.post_id = i.post_id
WHERE p.post_id IS NULL OR p.name IS NULL OR coalesce(c.n, 0) <> 1
