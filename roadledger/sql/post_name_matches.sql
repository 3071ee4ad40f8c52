-- Post pairs whose names are equal ignoring trailing spaces and case.
SELECT DISTINCT a.post_id AS post_id_a, b.post_id AS post_id_b
FROM posts a JOIN posts b ON lower(rtrim(a.name)) = lower(rtrim(b.name)) AND a.post_id < b.post_id
