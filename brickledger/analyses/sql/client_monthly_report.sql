-- uses: scoped_monthly_report
SELECT * EXCLUDE (whole_portfolio) FROM scoped_monthly_report WHERE NOT whole_portfolio
