-- uses: monthly_management_report, monthly_figures
SELECT month, metric, amount AS metric_value, prior AS prior_value, change AS value_change,
       direction,
       coalesce('elevated due to ' || CASE
           WHEN open_high_severity_finding_count > 0 THEN 'open high-severity compliance findings'
           WHEN critical_ar_count > 0 THEN 'critical AR exposure'
           WHEN overdue_work_order_count >= 50 THEN 'work order SLA pressure'
           WHEN invoice_exception_count >= 200 THEN 'vendor invoice exception volume'
       END, 'within routine monitoring thresholds') AS risk_level
FROM monthly_figures JOIN monthly_management_report USING (month)
WHERE metric IN ('portfolio_noi', 'portfolio_ebitda', 'ar_outstanding_balance',
                 'invoice_exception_count', 'overdue_work_order_count',
                 'open_compliance_finding_count')
