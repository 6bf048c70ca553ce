-- uses: budget_variance, ar_aging, invoice_exceptions, work_order_backlog, open_findings
-- uses: monthly_management_report
WITH outputs(output_name, row_count, column_count, control_total) AS (
    SELECT 'budget_variance', count(*), 32, sum(total_noi) FROM budget_variance
    UNION ALL SELECT 'ar_aging', count(*), 20, sum(total_outstanding_balance) FROM ar_aging
    UNION ALL SELECT 'invoice_exceptions', count(*), 17, sum(total_invoice_amount)
    FROM invoice_exceptions
    UNION ALL SELECT 'work_order_backlog', count(*), 22, sum(estimated_work_order_cost)
    FROM work_order_backlog
    UNION ALL SELECT 'compliance_reviews', count(*), 21, sum(length(finding_description))::BIGINT
    FROM open_findings
    UNION ALL SELECT 'monthly_management_report', count(*), 39, sum(portfolio_noi)
    FROM monthly_management_report
)
SELECT output_name || '_results' AS output_name, row_count, column_count,
       coalesce(control_total, 0) AS control_total
FROM outputs
