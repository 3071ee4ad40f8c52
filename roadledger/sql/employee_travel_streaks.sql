-- chain corrected
-- The longest run of credited days that each employee began in each year.
pd AS (SELECT employee_id, day, sum(credit) AS credit, max(max_distance) AS max_distance FROM ledger GROUP BY employee_id, day),
g AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY employee_id ORDER BY day) AS INTEGER) AS run FROM pd),
spans AS (
    SELECT g.employee_id, cf.jtext AS first_date, cl.jtext AS last_date, g.n_days, g.credit, g.max_distance
    FROM (SELECT employee_id, run, min(day) AS f, max(day) AS l, count(*) AS n_days,
                 CAST(sum(credit) AS DECIMAL(20, 1)) AS credit, max(max_distance) AS max_distance
          FROM g GROUP BY employee_id, run) g
    JOIN cal cf ON cf.day = g.f JOIN cal cl ON cl.day = g.l
)
SELECT employee_id, CAST(substr(first_date, 1, 4) AS INTEGER) AS jalali_year, first_date, last_date, n_days, credit
FROM spans
QUALIFY row_number() OVER (PARTITION BY employee_id, substr(first_date, 1, 4) ORDER BY n_days DESC, first_date) = 1
