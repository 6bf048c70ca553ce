-- uses: validate_sources
-- Without the details, whose wording is free.
SELECT (row_number() OVER (ORDER BY status, area, check_name))::INT AS place, *
FROM validate_sources
WHERE status <> 'PASS'
