-- Hand-entered missions starting in the period with labels, unit, company, places and rate.
SELECT m.mission_id, m.employee_id, e.tf_id, e.first_name, e.family_name, m.mtime, m.prj_code,
       m.start_date, m.end_date, m.approve, m.cost_price, m.mis_code,
       CASE WHEN m.vehicle1 = 0 THEN 'شخصي' ELSE 'شرکتي' END AS vehicle1_title,
       CASE WHEN m.vehicle2 = 0 THEN 'شخصي' ELSE 'شرکتي' END AS vehicle2_title,
       coalesce(m.pay_year, 0) AS pay_year, coalesce(m.pay_month, 0) AS pay_month,
       m.pay_year::VARCHAR || '/' || m.pay_month::VARCHAR AS app_date,
       coalesce(u.title, '') AS gp_name, e.company_id, c.name AS company_name,
       CASE WHEN m.mis_code = 3 THEN 'خارج استان خراسان بزرگ'
            WHEN m.mis_code = 4 THEN 'خراسان جنوبی و شمالی'
            ELSE 'داخل استان' END AS mis_code_title,
       CASE WHEN m.mis_code = 1 THEN p.rate1 WHEN m.mis_code = 2 THEN p.rate2
            WHEN m.mis_code = 3 THEN p.rate3 WHEN m.mis_code = 4 THEN p.rate4 END AS per_price,
       st.name || '-' || ct.name AS mis_place,
       CAST(0 AS BIGINT) AS lunch_price, 0 AS distance
FROM missions m
JOIN employees e ON e.employee_id = m.employee_id
LEFT JOIN profiles p ON p.employee_id = m.employee_id
LEFT JOIN companies c ON c.company_id = e.company_id
LEFT JOIN units u ON u.unit_id = p.unit_id
LEFT JOIN places ct ON ct.place_id = m.city_id
LEFT JOIN places st ON st.place_id = m.state_id
WHERE m.start_date BETWEEN $start_text AND $end_text
  AND ($employee = -1 OR m.employee_id = $employee)
