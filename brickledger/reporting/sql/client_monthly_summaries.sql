-- uses: client_monthly_report
-- Without the documents, whose wording is free. Six notes need a month to compare with.
SELECT client_account_id, month, strftime(month, '%B %Y') AS month_label, primary_management_focus,
       coalesce('elevated due to ' || CASE
           WHEN open_high_severity_finding_count > 0 THEN 'open high-severity compliance findings'
           WHEN critical_ar_count > 0 THEN 'critical AR exposure'
           WHEN overdue_work_order_count >= 50 THEN 'work order SLA pressure'
           WHEN invoice_exception_count >= 200 THEN 'vendor invoice exception volume'
       END, 'within routine monitoring thresholds') AS risk_level,
       if(count(month) OVER client > 1, 26, 20) AS bullet_count
FROM client_monthly_report
WINDOW client AS (PARTITION BY client_account_id)
QUALIFY month = max(month) OVER client
