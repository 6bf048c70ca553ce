-- uses: source_columns, reconciliation_differences
SELECT column_name AS metric, count(month) AS months_compared, max(abs_diff) AS max_abs_diff,
       CASE column_name WHEN 'avg_occupancy' THEN 0.005 WHEN 'avg_estimated_cost' THEN 0.01
                        ELSE 0.25 END AS allowed_diff,
       count(*) FILTER (failed) AS failures, if(failures = 0, 'PASS', 'FAIL') AS status
FROM source_columns LEFT JOIN reconciliation_differences ON metric = column_name
WHERE table_name = 'monthly_control_totals' AND data_type NOT IN ('DATE', 'VARCHAR')
GROUP BY column_name
