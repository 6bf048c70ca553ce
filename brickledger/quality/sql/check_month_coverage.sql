-- uses: source_cells, source_columns
WITH found AS (
    SELECT table_name AS area, count(source_cells.table_name) - count(cell) AS null_month_rows,
           list_sort(list_distinct(list(DISTINCT left(cell, 7)))) AS months
    FROM source_columns LEFT JOIN source_cells USING (table_name, column_name)
    WHERE column_name = 'month'
    GROUP BY table_name
), gaps AS (
    SELECT *, [m FOR m IN [format('2025-{:02d}', n) FOR n IN range(1, 13)]
               IF NOT list_contains(months, m)] AS missing,
           [m FOR m IN months IF m NOT LIKE '2025-%'] AS extra,
           len(missing) + len(extra) + sign(null_month_rows) AS failures
    FROM found
)
SELECT area, '2025 month coverage' AS check_name, if(failures = 0, 'PASS', 'FAIL') AS status,
       failures, nullif(array_to_string(missing, ','), '') AS missing_months,
       nullif(array_to_string(extra, ','), '') AS extra_months, null_month_rows
FROM gaps
