-- uses: scoped_monthly_report
SELECT * EXCLUDE (whole_portfolio, client_account_id) FROM scoped_monthly_report
WHERE whole_portfolio
