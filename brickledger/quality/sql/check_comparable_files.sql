-- uses: accepted_comparable_lines, load_comparable_rentals, malformed_csv_lines
WITH lines AS (
    SELECT cells, report_year, 3 - list_count([cells[6], cells[9], cells[11]]) AS allowed,
           12 - list_count(cells) - allowed AS forbidden
    FROM accepted_comparable_lines JOIN load_comparable_rentals USING (file_name, line_no)
), checks(check_name, severity, failures) AS (
    SELECT 'column order and names', 'FAIL', count(*) FROM malformed_csv_lines
    WHERE reason LIKE '%header'
    UNION ALL SELECT 'malformed lines', 'FAIL', count(*) FROM malformed_csv_lines
    WHERE reason NOT LIKE '%header'
    UNION ALL SELECT 'row count', 'WARN', abs(count(*) - 22073) FROM lines
    UNION ALL SELECT 'duplicate full rows', 'WARN', count(*) - count(DISTINCT cells) FROM lines
    UNION ALL SELECT 'unexpected null values', 'FAIL', coalesce(sum(forbidden), 0) FROM lines
    UNION ALL SELECT 'documented nullable fields', 'WARN', sum(allowed) FROM lines
    HAVING sum(allowed) > 0
    UNION ALL SELECT 'date parse: Report Year', 'FAIL', count(cells[12]) FROM lines
    WHERE coalesce(report_year, 0) NOT BETWEEN 1000 AND 9999
)
SELECT 'comparable_rentals' AS area, check_name, if(failures = 0, 'PASS', severity) AS status,
       failures::BIGINT AS failures
FROM checks
