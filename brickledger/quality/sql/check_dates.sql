-- uses: source_cells, source_columns, valid_days
WITH counts AS (
    SELECT table_name, column_name, count(cell) AS checked_rows,
           count(cell) FILTER (CASE data_type
               WHEN 'VARCHAR' THEN day IS NULL
               WHEN 'INTEGER' THEN NOT regexp_full_match(cell, '[0-9]{4}') END) AS failures
    FROM source_columns
    LEFT JOIN source_cells USING (table_name, column_name)
    LEFT JOIN valid_days ON written = cell
    WHERE regexp_matches(column_name, '_date$|_start$|year|^month$')
    GROUP BY table_name, column_name
)
SELECT table_name AS area, 'date parse: ' || column_name AS check_name,
       if(failures = 0, 'PASS', 'FAIL') AS status, failures, checked_rows
FROM counts
