-- uses: budget_variance, ar_aging, invoice_exceptions, work_order_backlog, open_findings
-- uses: monthly_management_report, property_manager_workload
WITH outputs(output_name, row_count, column_count, control_total) AS (
    SELECT 'executive_monthly_kpis', count(*), 31, sum(portfolio_noi) FROM monthly_management_report
    UNION ALL SELECT 'property_budget_variance', count(*), 24, sum(total_noi) FROM budget_variance
    UNION ALL SELECT 'ar_risk_by_tenant', count(*), 18, sum(latest_outstanding_balance)
    FROM ar_aging
    UNION ALL SELECT 'invoice_exception_summary', count(*), 17, sum(exception_invoice_count)::BIGINT
    FROM invoice_exceptions
    UNION ALL SELECT 'work_order_backlog_summary', count(*), 22, sum(active_backlog_count)::BIGINT
    FROM work_order_backlog
    UNION ALL
    SELECT 'compliance_findings_summary', count(*), 16, sum(length(finding_description))::BIGINT
    FROM open_findings
    UNION ALL
    -- An empty name is saved as an empty cell, which reads back as no manager.
    SELECT 'property_manager_workload', count(*), 21, sum(exception_workload_score)::BIGINT
    FROM property_manager_workload WHERE property_manager <> ''
)
SELECT * REPLACE (coalesce(control_total, 0) AS control_total) FROM outputs
