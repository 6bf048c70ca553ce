-- uses: financials_in_sequence, managed_properties
-- Means are cut to extra places by whole-number division first, which keeps halves exact.
SELECT p.*,
       count(DISTINCT month) OVER own AS months_reported,
       sum(budget_income) OVER own AS total_budget_income,
       sum(actual_income) OVER own AS total_actual_income,
       sum(income_variance) OVER own AS total_income_variance,
       CASE WHEN total_income_variance > 0 THEN 'Over income budget'
            WHEN total_income_variance < 0 THEN 'Under income budget'
            ELSE 'On income budget' END AS income_budget_status,
       sum(budget_expenses) OVER own AS total_budget_expenses,
       sum(actual_expenses) OVER own AS total_actual_expenses,
       sum(expense_variance) OVER own AS total_expense_variance,
       CASE WHEN total_expense_variance > 0 THEN 'Over expense budget'
            WHEN total_expense_variance < 0 THEN 'Under expense budget'
            ELSE 'On expense budget' END AS expense_budget_status,
       sum(net_operating_income) OVER own AS total_noi,
       sum(ebitda) OVER own AS total_ebitda,
       round(((sum(occupancy_rate) OVER own * 1000000)::HUGEINT
              // count(occupancy_rate) OVER own)::DECIMAL(30, 0) * 0.000001, 4)
           AS average_occupancy_rate,
       month AS latest_month,
       income_variance AS latest_income_variance,
       round(income_variance_pct::DECIMAL(18, 6), 4) AS latest_income_variance_pct,
       expense_variance AS latest_expense_variance,
       round(expense_variance_pct::DECIMAL(18, 6), 4) AS latest_expense_variance_pct,
       net_operating_income AS latest_noi, prior_noi AS prior_month_noi,
       noi_change AS latest_noi_change, noi_trend_status,
       ebitda AS latest_ebitda, prior_ebitda AS prior_month_ebitda,
       ebitda_change AS latest_ebitda_change, ebitda_trend_status,
       CASE WHEN total_income_variance < 0 OR total_expense_variance > 0
                 OR noi_change < 0 OR ebitda_change < 0 THEN 'Management review recommended'
            ELSE 'Performing within expected range' END AS budget_variance_priority
FROM managed_properties AS p JOIN financials_in_sequence USING (property_id)
WINDOW own AS (PARTITION BY property_id)
QUALIFY month = (SELECT max(month) FROM monthly_financials)
