-- Raw and normalised names of employees, posts and units.
WITH raw AS (
    SELECT 'employees' AS source, employee_id AS id, 'first_name' AS field, first_name AS raw FROM employees
    UNION ALL SELECT 'employees', employee_id, 'family_name', family_name FROM employees
    UNION ALL SELECT 'posts', post_id, 'name', name FROM posts
    UNION ALL SELECT 'units', unit_id, 'title', title FROM units
)
SELECT source, id, field, raw,
       regexp_replace(translate(raw, 'يك', 'یک'), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$$', '', 'g') AS normalised
FROM raw
