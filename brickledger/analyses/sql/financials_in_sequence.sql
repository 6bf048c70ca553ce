SELECT *, lag(month) OVER history AS prior_month,
       lag(net_operating_income) OVER history AS prior_noi,
       lag(ebitda) OVER history AS prior_ebitda,
       net_operating_income - prior_noi AS noi_change,
       ebitda - prior_ebitda AS ebitda_change,
       ['Declining', 'Flat', 'Improving'][2 + sign(coalesce(noi_change, 0))] || ' NOI'
           AS noi_trend_status,
       ['Declining', 'Flat', 'Improving'][2 + sign(coalesce(ebitda_change, 0))] || ' EBITDA'
           AS ebitda_trend_status
FROM monthly_financials SEMI JOIN base_properties USING (property_id)
WINDOW history AS (PARTITION BY property_id ORDER BY month NULLS FIRST, financial_id)
