-- chain
-- Region labels of every credited employee-day: one per province pair, else the default.
pdays AS (
    SELECT DISTINCT w.employee_id, w.form_date, pf.province_name AS from_province, pt.province_name AS to_province
    FROM work_forms w
    JOIN post_provinces pf ON pf.post_id = w.from_post
    JOIN post_provinces pt ON pt.post_id = w.to_post
    WHERE w.form_date BETWEEN $start_text_minus_1 AND $end_text_plus_1
      AND (pf.province_id IN (4, 5) OR pt.province_id IN (4, 5))
),
keys AS (SELECT DISTINCT employee_id, ledger_date FROM ledger)
SELECT k.employee_id, k.ledger_date, coalesce(p.to_province, 'خراسان رضوی') AS label
FROM keys k LEFT JOIN pdays p ON p.employee_id = k.employee_id AND p.form_date = k.ledger_date
