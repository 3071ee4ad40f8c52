-- The ledger chain in plain SQL: calendar, legs, days, bonuses and ledger.
-- Placeholders: $start_day, $end_day (DATE literals), $employee (-1 for all),
-- $corrected (true or false), $near, $long, $far (distance limits in km). The calendar covers Jalali 1300..1498.
cal AS (
    SELECT ud, day, y, m, d,
           lpad(y::VARCHAR, 4, '0') || '/' || lpad(m::VARCHAR, 2, '0') || '/' || lpad(d::VARCHAR, 2, '0') AS jtext
    FROM (
        SELECT ud, DATE '1970-01-01' + ud::INTEGER AS day, y,
               CASE WHEN doy < 186 THEN 1 + doy // 31 ELSE 1 + (doy - 6) // 30 END AS m,
               CASE WHEN doy < 186 THEN 1 + doy % 31 ELSE 1 + (doy - 6) % 30 END AS d
        FROM (
            SELECT ud, y, ud + 492268 - (365 * (y - 1) + (8 * y + 21) // 33) AS doy
            FROM (SELECT range AS ud, 1 + (33 * (range + 492268) + 3) // 12053 AS y
                  FROM range(-18000, 55000))
        )
    )
),
clock_src AS (
    SELECT w.*, rtrim(w.begin_time) AS b_t, rtrim(w.end_time) AS e_t
    FROM work_forms w
),
clocked AS (
    SELECT *,
        CASE WHEN contains(b_t, ':') THEN
            CASE WHEN replace(regexp_replace(b_t, '^([^:]*):(?:.*:)?([^:])$$', '\1:0\2'), ':', '') = '' THEN 0
                 ELSE TRY_CAST(replace(regexp_replace(b_t, '^([^:]*):(?:.*:)?([^:])$$', '\1:0\2'), ':', '') AS INTEGER) END
        END AS begin_hhmm,
        CASE WHEN contains(e_t, ':') THEN
            CASE WHEN replace(regexp_replace(e_t, '^([^:]*):(?:.*:)?([^:])$$', '\1:0\2'), ':', '') = '' THEN 0
                 ELSE TRY_CAST(replace(regexp_replace(e_t, '^([^:]*):(?:.*:)?([^:])$$', '\1:0\2'), ':', '') AS INTEGER) END
        END AS end_hhmm
    FROM clock_src
),
legs AS (
    SELECT w.form_id, w.employee_id, w.form_date AS work_date, c.day,
           w.begin_hhmm, w.end_hhmm, w.from_post, w.to_post, r.distance, w.cost_code,
           CASE WHEN $corrected THEN pf.name ELSE pt.name END AS from_name,
           CASE WHEN $corrected THEN pt.name ELSE pf.name END AS to_name,
           CASE WHEN r.distance >= $far THEN 4 WHEN r.distance >= $long THEN 2 ELSE 1 END AS band
    FROM clocked w
    JOIN cal c ON c.jtext = w.form_date
    JOIN routes r ON r.from_post = w.from_post AND r.to_post = w.to_post
    JOIN posts pf ON pf.post_id = w.from_post
    JOIN posts pt ON pt.post_id = w.to_post
    WHERE r.distance >= $near
      AND c.day BETWEEN $start_day - 1 AND $end_day + 1
      AND ($employee = -1 OR w.employee_id = $employee)
      AND (w.begin_time IS NULL OR contains(w.b_t, ':'))
      AND (w.end_time IS NULL OR contains(w.e_t, ':'))
),
days AS (
    SELECT employee_id, day, min(work_date) AS work_date,
           max(distance) AS max_distance, min(distance) AS min_distance,
           min(begin_hhmm) AS begin_min, max(end_hhmm) AS end_max,
           max(cost_code::VARCHAR) AS cost_code_max,
           string_agg(lbl, ' --- ' ORDER BY form_id, lbl) AS itinerary,
           CAST(1.0 AS DECIMAL(9, 1)) AS credit,
           CASE WHEN max(distance) >= $far THEN 4 WHEN max(distance) >= $long THEN 2 ELSE 1 END AS band
    FROM (SELECT *, 'از : ' || from_name || ', به : ' || coalesce(to_name, 'N/A')
                    || ', مسافت: ' || coalesce(distance, 0)::VARCHAR AS lbl
          FROM legs)
    GROUP BY employee_id, day
),
arr AS (
    SELECT a.employee_id, c.day AS arrival_day
    FROM arrivals a JOIN cal c ON c.jtext = a.arrived_date
    WHERE NOT $corrected AND a.employee_id IS NOT NULL
    UNION ALL
    SELECT DISTINCT a.employee_id, c.day AS arrival_day
    FROM arrivals a JOIN cal c ON c.jtext = a.arrived_date
    WHERE $corrected AND a.employee_id IS NOT NULL
),
returns AS (
    SELECT d.employee_id, d.day + 1 AS bonus_day, d.work_date AS source_date,
           d.max_distance, d.begin_min, d.end_max, d.cost_code_max, d.itinerary,
           CAST(CASE WHEN d.max_distance >= $far THEN 1.0 ELSE 0.5 END AS DECIMAL(9, 1)) AS credit
    FROM days d JOIN arr a ON a.employee_id = d.employee_id AND a.arrival_day = d.day + 1
    WHERE d.max_distance >= $long AND d.day + 1 <> $end_day + 1
),
departures AS (
    SELECT d.employee_id, d.day - 1 AS bonus_day, d.work_date AS source_date,
           d.max_distance, d.begin_min, d.end_max, d.cost_code_max, d.itinerary,
           CAST(0.5 AS DECIMAL(9, 1)) AS credit
    FROM days d
    WHERE d.max_distance >= $long AND d.begin_min <= 800 AND d.day > $start_day
      AND NOT EXISTS (SELECT 1 FROM days p WHERE p.employee_id = d.employee_id AND p.day = d.day - 1)
),
merged AS (
    SELECT y.employee_id, y.bonus_day,
           CASE WHEN y.max_distance > t.max_distance THEN y.max_distance ELSE t.max_distance END AS max_distance,
           CASE WHEN y.max_distance > t.max_distance THEN y.begin_min ELSE t.begin_min END AS begin_min,
           CASE WHEN y.max_distance > t.max_distance THEN y.end_max ELSE t.end_max END AS end_max,
           CASE WHEN y.max_distance > t.max_distance THEN y.cost_code_max ELSE t.cost_code_max END AS cost_code_max,
           CASE WHEN y.max_distance > t.max_distance THEN y.itinerary ELSE t.itinerary END AS itinerary,
           CAST(least(y.credit + t.credit, 1.0) AS DECIMAL(9, 1)) AS credit
    FROM departures y JOIN returns t ON t.employee_id = y.employee_id AND t.bonus_day = y.bonus_day
),
singles AS (
    SELECT employee_id, bonus_day, 'departure' AS kind, max_distance, begin_min, end_max, cost_code_max, itinerary, credit
    FROM departures
    UNION ALL
    SELECT employee_id, bonus_day, 'return' AS kind, max_distance, begin_min, end_max, cost_code_max, itinerary, credit
    FROM returns
),
ledger_days AS (
    SELECT employee_id, day, 'work' AS kind, max_distance, begin_min, end_max, cost_code_max, itinerary, credit FROM days
    UNION ALL
    SELECT employee_id, bonus_day, 'merged', max_distance, begin_min, end_max, cost_code_max, itinerary, credit FROM merged
    UNION ALL
    SELECT employee_id, bonus_day, kind, max_distance, begin_min, end_max, cost_code_max, itinerary, credit
    FROM singles s
    WHERE NOT EXISTS (SELECT 1 FROM merged m
                      WHERE m.bonus_day = s.bonus_day AND (NOT $corrected OR m.employee_id = s.employee_id))
),
ledger AS (
    SELECT l.employee_id, c.jtext AS ledger_date, l.kind, l.max_distance, l.begin_min, l.end_max,
           l.cost_code_max, l.itinerary, l.credit,
           CASE WHEN l.max_distance >= $far THEN 4 WHEN l.max_distance >= $long THEN 2 ELSE 1 END AS band,
           l.day
    FROM ledger_days l JOIN cal c ON c.day = l.day
    WHERE l.day >= $start_day AND (NOT $corrected OR l.day <= $end_day)
),
rate_spans AS (
    SELECT r.*, c.day AS first_day, lead(c.day) OVER (PARTITION BY r.employee_id ORDER BY c.day) - 1 AS last_day
    FROM (SELECT * FROM rates
          QUALIFY row_number() OVER (PARTITION BY employee_id, valid_from ORDER BY rate_id DESC) = 1) r
    JOIN cal c ON c.jtext = r.valid_from
)
