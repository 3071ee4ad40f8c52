-- Post pairs stored one way only or with different distances each way.
WITH pairs AS (
    SELECT DISTINCT least(from_post, to_post) AS a, greatest(from_post, to_post) AS b
    FROM routes WHERE from_post <> to_post
),
s AS (
    SELECT a, b,
           EXISTS (SELECT 1 FROM routes r WHERE r.from_post = a AND r.to_post = b) AS has_f,
           EXISTS (SELECT 1 FROM routes r WHERE r.from_post = b AND r.to_post = a) AS has_b,
           (SELECT min(distance) FROM routes r WHERE r.from_post = a AND r.to_post = b) AS forward,
           (SELECT min(distance) FROM routes r WHERE r.from_post = b AND r.to_post = a) AS backward
    FROM pairs
)
SELECT a AS post_a, b AS post_b, forward, backward FROM s
WHERE (has_f <> has_b) OR (forward IS NOT NULL AND backward IS NOT NULL AND forward <> backward)
