-- Province days with the posts of the day's form with the highest form id.
WITH pdays AS (
    SELECT DISTINCT w.employee_id, w.form_date, pf.province_name AS from_province, pt.province_name AS to_province
    FROM work_forms w
    JOIN post_provinces pf ON pf.post_id = w.from_post
    JOIN post_provinces pt ON pt.post_id = w.to_post
    WHERE w.form_date BETWEEN $start_text_minus_1 AND $end_text_plus_1
      AND (pf.province_id IN (4, 5) OR pt.province_id IN (4, 5))
),
ranked AS (
    SELECT employee_id, form_date, from_post, to_post,
           row_number() OVER (PARTITION BY employee_id, form_date
                              ORDER BY form_id DESC, from_post DESC, to_post DESC) AS rn
    FROM work_forms
)
SELECT p.employee_id, p.form_date, p.from_province, p.to_province, r.from_post, r.to_post
FROM pdays p LEFT JOIN ranked r
  ON r.employee_id = p.employee_id AND r.form_date = p.form_date AND r.rn = 1
