-- uses: validate_sources
SELECT area, count(*) FILTER (status = 'FAIL') AS fail_count,
       count(*) FILTER (status = 'WARN') AS warn_count,
       count(*) FILTER (status = 'PASS') AS pass_count
FROM validate_sources
GROUP BY area
