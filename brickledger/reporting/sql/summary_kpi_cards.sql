-- uses: monthly_display_text
SELECT 'headline' AS card, unnest(range(1, 13))::INT AS place,
       unnest(['Reporting Month', 'Portfolio NOI', 'Portfolio EBITDA', 'Average Occupancy',
               'Income Variance', 'Expense Variance', 'AR Outstanding', 'Critical / High AR Count',
               'Invoice Exceptions', 'Overdue Work Orders', 'Open Compliance Findings',
               'Primary Management Focus']) AS kpi,
       unnest([strftime(month, '%B %Y'), shown['portfolio_noi'], shown['portfolio_ebitda'],
               shown['average_occupancy_rate'], shown['portfolio_income_variance'],
               shown['portfolio_expense_variance'], shown['ar_outstanding_balance'],
               shown['critical_ar_count'] || ' / ' || shown['high_ar_count'],
               shown['invoice_exception_count'], shown['overdue_work_order_count'],
               shown['open_compliance_finding_count'], primary_management_focus]) AS kpi_value
FROM monthly_display_text
WHERE is_latest
UNION ALL
SELECT 'snapshot', unnest(range(1, 11))::INT,
       unnest(['Portfolio budget income', 'Portfolio actual income', 'Income variance',
               'Portfolio budget expenses', 'Portfolio actual expenses', 'Expense variance',
               'AR outstanding', 'Invoice exceptions', 'Overdue work orders',
               'Open compliance findings']),
       shown[unnest(['portfolio_budget_income', 'portfolio_actual_income',
                     'portfolio_income_variance', 'portfolio_budget_expenses',
                     'portfolio_actual_expenses', 'portfolio_expense_variance',
                     'ar_outstanding_balance', 'invoice_exception_count',
                     'overdue_work_order_count', 'open_compliance_finding_count'])]
FROM monthly_display_text
WHERE is_latest
