-- chain corrected
-- Travellers, days and allowance per company and month.
pr AS (SELECT employee_id, count(*) AS n, max(rate1) AS rate1, max(rate2) AS rate2, max(rate3) AS rate3, max(rate4) AS rate4
       FROM profiles GROUP BY employee_id),
r AS (
    SELECT l.employee_id, substr(l.ledger_date, 1, 7) AS jalali_month, l.credit, coalesce(pr.n = 1, false) AS ok,
           CASE WHEN pr.n = 1 THEN CASE l.band WHEN 1 THEN pr.rate1 WHEN 2 THEN pr.rate2 WHEN 3 THEN pr.rate3 WHEN 4 THEN pr.rate4 END END AS rate
    FROM ledger l LEFT JOIN pr ON pr.employee_id = l.employee_id
),
em AS (
    SELECT employee_id, jalali_month, sum(credit) AS days,
           CASE WHEN bool_and(ok) AND count(*) FILTER (WHERE rate IS NULL) = 0 THEN sum(credit * rate) END AS amount
    FROM r GROUP BY employee_id, jalali_month
),
co AS (SELECT employee_id, min(company_id) AS company_id FROM profiles GROUP BY employee_id),
x AS (SELECT em.*, coalesce(co.company_id, 8) AS company_id FROM em LEFT JOIN co ON co.employee_id = em.employee_id)
SELECT x.company_id, c.name AS company_name, x.jalali_month, count(DISTINCT x.employee_id) AS n_employees,
       CAST(sum(x.days) AS DECIMAL(20, 1)) AS days, CAST(sum(x.amount) AS DECIMAL(30, 1)) AS amount
FROM x LEFT JOIN companies c ON c.company_id = x.company_id
GROUP BY x.company_id, c.name, x.jalali_month
