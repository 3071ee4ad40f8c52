-- chain corrected
-- Credited days per destination-province label and month.
pdays AS (
    SELECT DISTINCT w.employee_id, w.form_date, pf.province_name AS from_province, pt.province_name AS to_province
    FROM work_forms w
    JOIN post_provinces pf ON pf.post_id = w.from_post
    JOIN post_provinces pt ON pt.post_id = w.to_post
    WHERE w.form_date BETWEEN $start_text_minus_1 AND $end_text_plus_1
      AND (pf.province_id IN (4, 5) OR pt.province_id IN (4, 5))
),
lab AS (SELECT employee_id, form_date, max(to_province) AS label FROM pdays WHERE to_province IS NOT NULL GROUP BY employee_id, form_date)
SELECT substr(l.ledger_date, 1, 7) AS jalali_month, coalesce(lab.label, 'خراسان رضوی') AS label,
       CAST(sum(l.credit) AS DECIMAL(20, 1)) AS days, count(DISTINCT l.employee_id) AS n_employees
FROM ledger l LEFT JOIN lab ON lab.employee_id = l.employee_id AND lab.form_date = l.ledger_date
GROUP BY substr(l.ledger_date, 1, 7), coalesce(lab.label, 'خراسان رضوی')
