-- uses: source_cells, source_columns, table_profile
-- Without the details, whose wording is free.
WITH per_column AS (
    SELECT table_name, column_name, column_no, count(source_cells.table_name) AS cells,
           cells - count(cell) AS nulls, count(DISTINCT cell) + sign(nulls) AS different,
           (table_name || '.' || column_name) IN (
               'vendor_invoices.gl_code', 'vendor_invoices.paid_date', 'work_orders.tenant_id',
               'work_orders.closed_date', 'work_orders.days_to_close') AS allowed
    FROM source_columns LEFT JOIN source_cells USING (table_name, column_name)
    GROUP BY table_name, column_name, column_no
), checks AS (
    SELECT table_name, 'duplicate full rows' AS check_name, duplicate_rows AS failures
    FROM table_profile
    UNION ALL BY NAME
    SELECT table_name, sum(nulls)::BIGINT AS failures,
           if(allowed, 'documented nullable fields', 'unexpected null values') AS check_name
    FROM per_column GROUP BY table_name, allowed HAVING failures > 0 OR NOT allowed
    UNION ALL BY NAME
    SELECT table_name, 'primary key ' || column_name AS check_name,
           cells - different AS duplicate_keys, nulls AS missing_keys,
           duplicate_keys + missing_keys AS failures
    FROM per_column WHERE column_no = 1 AND table_name <> 'monthly_control_totals'
)
SELECT table_name AS area, check_name,
       if(failures = 0, 'PASS', if(check_name LIKE 'documented%', 'WARN', 'FAIL')) AS status,
       failures, duplicate_keys, missing_keys
FROM checks
WHERE table_name <> 'comparable_rental_lines'
