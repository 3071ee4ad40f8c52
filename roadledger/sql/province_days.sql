-- Distinct employee-days touching the watched provinces (4 and 5), form dates compared as text.
SELECT DISTINCT w.employee_id, w.form_date, pf.province_name AS from_province, pt.province_name AS to_province
FROM work_forms w
JOIN post_provinces pf ON pf.post_id = w.from_post
JOIN post_provinces pt ON pt.post_id = w.to_post
WHERE w.form_date BETWEEN $start_text_minus_1 AND $end_text_plus_1
  AND (pf.province_id IN (4, 5) OR pt.province_id IN (4, 5))
