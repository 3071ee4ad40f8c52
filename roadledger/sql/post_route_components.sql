-- Connected networks of posts over stored routes, direction ignored.
WITH RECURSIVE links AS (
    SELECT from_post AS a, to_post AS b FROM routes WHERE from_post IS NOT NULL AND to_post IS NOT NULL
    UNION SELECT to_post, from_post FROM routes WHERE from_post IS NOT NULL AND to_post IS NOT NULL
),
nodes AS (SELECT post_id AS n FROM posts WHERE post_id IS NOT NULL UNION SELECT a FROM links),
reach(n, m) AS (
    SELECT n, n FROM nodes
    UNION
    SELECT r.n, l.b FROM reach r JOIN links l ON l.a = r.m
),
comp AS (SELECT n, min(m) AS component FROM reach GROUP BY n)
SELECT n AS post_id, component, count(*) OVER (PARTITION BY component) AS size FROM comp
