-- uses: monthly_management_report
SELECT strftime(month, '%Y-%m') AS month_label, portfolio_noi, portfolio_ebitda,
       average_occupancy_rate, ar_outstanding_balance, critical_ar_count, high_ar_count,
       invoice_exception_count, late_invoice_count, potential_duplicate_review_count,
       overdue_work_order_count, open_compliance_finding_count, weighted_monthly_rent,
       primary_management_focus
FROM monthly_management_report
