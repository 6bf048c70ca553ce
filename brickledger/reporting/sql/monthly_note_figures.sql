-- uses: monthly_display_text
WITH topics AS (
    SELECT month, has_prior, unnest(range(19)) AS position, unnest([
        ['financial', 'income', ['ahead', 'behind'][1 + (portfolio_income_variance < 0)::INT],
         ltrim(shown['portfolio_income_variance'], '-')],
        ['financial', 'expenses', ['under', 'over'][1 + (portfolio_expense_variance > 0)::INT],
         ltrim(shown['portfolio_expense_variance'], '-')],
        ['financial', 'noi_change', went['portfolio_noi'], moved['portfolio_noi']],
        ['financial', 'ebitda_change', went['portfolio_ebitda'], moved['portfolio_ebitda']],
        ['financial', 'occupancy', NULL, shown['average_occupancy_rate']],
        ['ar', 'balance', NULL, shown['ar_outstanding_balance']],
        ['ar', 'priority', NULL, shown['critical_ar_count'], shown['high_ar_count']],
        ['ar', 'tenants', NULL, shown['tenants_with_ar_balance']],
        ['ar', 'balance_change', went['ar_outstanding_balance'], moved['ar_outstanding_balance']],
        ['vendor', 'volume', NULL, shown['invoice_count'], shown['invoice_amount']],
        ['vendor', 'exceptions', NULL, shown['invoice_exception_count'],
         coalesce((round_even(1000 * invoice_exception_count / invoice_count, 0)::INT * 0.1) || '%',
                  'n/a')],
        ['vendor', 'flags', NULL, shown['late_invoice_count'],
         shown['potential_duplicate_review_count'], shown['missing_gl_code_count']],
        ['vendor', 'approvals', NULL, shown['pending_invoice_count'],
         shown['rejected_invoice_count']],
        ['vendor', 'exceptions_change', went['invoice_exception_count'],
         moved['invoice_exception_count']],
        ['operations', 'work', NULL, shown['work_order_count'], shown['active_work_order_count'],
         shown['overdue_work_order_count']],
        ['operations', 'critical', NULL, shown['critical_work_order_count'],
         shown['average_estimated_work_order_cost']],
        ['operations', 'reviews', NULL, shown['compliance_review_count'],
         shown['open_compliance_finding_count'], shown['open_high_severity_finding_count']],
        ['operations', 'overdue_change', went['overdue_work_order_count'],
         moved['overdue_work_order_count']],
        ['operations', 'findings_change', went['open_compliance_finding_count'],
         moved['open_compliance_finding_count']]]) AS entry
    FROM monthly_display_text
)
SELECT month, entry[1] AS section,
       (row_number() OVER (PARTITION BY month, entry[1] ORDER BY position))::INT AS place,
       entry[2] AS topic, entry[3] AS direction, array_to_string(entry[4:], '; ') AS figures
FROM topics
WHERE has_prior OR entry[2] NOT LIKE '%change'
