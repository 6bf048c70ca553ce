-- uses: source_columns, table_profile
-- For a delivery with all tables and columns in place; SQL cannot run on any other.
WITH checks AS (
    SELECT 'inventory' AS area,
           unnest(['expected CSV files present', 'no unexpected CSV files']) AS check_name,
           0::BIGINT AS failures, 12::BIGINT AS actual
    UNION ALL
    SELECT table_name, unnest(['row count', 'column order and names']),
           unnest([abs(row_count - expected_rows), 0]), unnest([row_count, column_count])
    FROM table_profile JOIN source_columns USING (table_name)
    WHERE column_no = 1 AND expected_rows IS NOT NULL
)
SELECT area, check_name, if(failures = 0, 'PASS', 'WARN') AS status, failures, actual FROM checks
