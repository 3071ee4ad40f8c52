-- chain corrected
-- Allowance per employee and month: credit times the sole profile's rate for the band.
pr AS (SELECT employee_id, count(*) AS n, max(rate1) AS rate1, max(rate2) AS rate2, max(rate3) AS rate3, max(rate4) AS rate4
       FROM profiles GROUP BY employee_id),
r AS (
    SELECT l.employee_id, substr(l.ledger_date, 1, 7) AS jalali_month, l.credit, coalesce(pr.n = 1, false) AS ok,
           CASE WHEN pr.n = 1 THEN CASE l.band WHEN 1 THEN pr.rate1 WHEN 2 THEN pr.rate2 WHEN 3 THEN pr.rate3 WHEN 4 THEN pr.rate4 END END AS rate
    FROM ledger l LEFT JOIN pr ON pr.employee_id = l.employee_id
)
SELECT employee_id, jalali_month, CAST(sum(credit) AS DECIMAL(20, 1)) AS days,
       CAST(CASE WHEN bool_and(ok) AND count(*) FILTER (WHERE rate IS NULL) = 0 THEN sum(credit * rate) END AS DECIMAL(30, 1)) AS amount,
       bool_and(ok) AS profile_ok
FROM r GROUP BY employee_id, jalali_month
