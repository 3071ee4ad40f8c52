-- chain
-- Valid arrivals recorded more than 7 days after the return day, per employee and month.
l AS (
    SELECT a.employee_id, a.arrived_date,
           date_diff('day', c.day, CAST(timezone('UTC', a.recorded_at) AS DATE)) AS delay
    FROM arrivals a JOIN cal c ON c.jtext = a.arrived_date
    WHERE a.arrival_id IS NOT NULL AND a.employee_id IS NOT NULL
)
SELECT employee_id, substr(arrived_date, 1, 7) AS jalali_month, count(*) AS n_late, max(delay)::INTEGER AS max_delay_days
FROM l WHERE delay > 7 GROUP BY employee_id, substr(arrived_date, 1, 7)
