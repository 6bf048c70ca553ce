-- uses: monthly_display_text
SELECT unnest(range(1, 11))::INT AS place,
       unnest(['Latest reporting month', 'Portfolio NOI', 'Portfolio EBITDA', 'Average occupancy',
               'AR outstanding', 'Critical AR count', 'Invoice exception count',
               'Overdue work order count', 'Open compliance findings', 'Primary management focus'])
           AS kpi,
       replace(unnest([strftime(month, '%b %Y'), shown['portfolio_noi'], shown['portfolio_ebitda'],
                       shown['average_occupancy_rate'], shown['ar_outstanding_balance'],
                       shown['critical_ar_count'], shown['invoice_exception_count'],
                       shown['overdue_work_order_count'], shown['open_compliance_finding_count'],
                       primary_management_focus]), '-$', '$-') AS kpi_value
FROM monthly_display_text
WHERE is_latest
