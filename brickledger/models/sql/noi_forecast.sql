-- The properties to be forecast, without their forecasts.
SELECT property_id, month, count(DISTINCT month) OVER own - 1 AS history_months,
       budget_income - budget_expenses AS budget_noi, net_operating_income AS actual_noi
FROM monthly_financials SEMI JOIN base_properties USING (property_id)
WINDOW own AS (PARTITION BY property_id)
QUALIFY month = (SELECT max(month) FROM monthly_financials)
    AND row_number() OVER (own ORDER BY month DESC, financial_id DESC) = 1
