-- uses: check_table_structure, check_duplicates_nulls_keys, check_foreign_keys, check_dates
-- uses: check_month_coverage, rule_checks, check_comparable_files, reconcile_control_totals
-- Without the details, whose wording is free.
SELECT area, check_name, status, failures
FROM (FROM check_table_structure
      UNION ALL BY NAME FROM check_duplicates_nulls_keys
      UNION ALL BY NAME FROM check_foreign_keys
      UNION ALL BY NAME FROM check_dates
      UNION ALL BY NAME FROM check_month_coverage
      UNION ALL BY NAME FROM rule_checks
      UNION ALL BY NAME FROM check_comparable_files)
UNION ALL
SELECT 'monthly_control_totals', 'reconcile ' || metric, status, failures
FROM reconcile_control_totals
