-- Employee-days with more than one arrival row.
SELECT employee_id, arrived_date, count(*) AS n_rows, count(DISTINCT arrival_id) AS n_ids
FROM arrivals WHERE arrived_date IS NOT NULL
GROUP BY employee_id, arrived_date HAVING count(*) > 1
