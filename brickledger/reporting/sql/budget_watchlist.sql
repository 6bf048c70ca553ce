-- uses: budget_variance
WITH listed AS (
    SELECT property_id, property_address, borough, property_manager_name, total_income_variance,
           income_budget_status, total_expense_variance, expense_budget_status, latest_noi_change,
           noi_trend_status, latest_ebitda_change, ebitda_trend_status, budget_variance_priority
    FROM budget_variance
)
SELECT (row_number() OVER (ORDER BY budget_variance_priority DESC, total_expense_variance DESC,
                                    total_income_variance, listed))::INT AS place, *
FROM listed
QUALIFY place <= 10
