-- Distinct work forms with no route for their direction, with the reason.
WITH d AS (SELECT DISTINCT * FROM work_forms WHERE from_post IS NOT NULL AND to_post IS NOT NULL)
SELECT form_id, employee_id, form_date, from_post, to_post,
       CASE WHEN from_post = to_post THEN 'same_post'
            WHEN EXISTS (SELECT 1 FROM routes r WHERE r.from_post = d.to_post AND r.to_post = d.from_post) THEN 'reverse_only'
            ELSE 'no_route' END AS reason
FROM d
WHERE NOT EXISTS (SELECT 1 FROM routes r WHERE r.from_post = d.from_post AND r.to_post = d.to_post)
