-- uses: financials_in_sequence
SELECT financial_id, property_id, month, prior_month, net_operating_income AS noi, prior_noi,
       noi_change, noi_trend_status, ebitda, prior_ebitda, ebitda_change, ebitda_trend_status
FROM financials_in_sequence
