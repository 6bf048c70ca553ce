-- uses: budget_variance
SELECT * EXCLUDE (latest_income_variance, latest_income_variance_pct, latest_expense_variance,
                  latest_expense_variance_pct, latest_noi, prior_month_noi, latest_ebitda,
                  prior_month_ebitda)
         RENAME (property_manager_name AS property_manager)
FROM budget_variance
