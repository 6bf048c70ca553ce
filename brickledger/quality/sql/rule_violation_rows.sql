-- uses: rule_names, typed_invoices, typed_work_orders, valid_days
WITH identities AS (
    SELECT unnest([1, 2, 3, 4]) AS rule_no, financial_id AS record_id,
           unnest([income_variance, expense_variance, net_operating_income, ebitda]) AS stored,
           unnest([actual_income, actual_expenses, actual_income, net_operating_income])
               ::DECIMAL(30, 8)
           - unnest([budget_income, budget_expenses, actual_expenses, management_fee]) AS derived
    FROM monthly_financials
    UNION ALL
    SELECT 5, ar_id, outstanding_balance, billed_rent::DECIMAL(30, 8) - amount_paid
    FROM accounts_receivable
    UNION ALL
    SELECT 6, opportunity_id, weighted_monthly_rent,
           expected_monthly_rent::DECIMAL(20, 2) * probability
    FROM leasing_opportunities
), verdicts AS (
    SELECT rule_no, record_id,
           abs(stored - derived) > 0.02 OR (stored IS NULL) <> (derived IS NULL) AS violated
    FROM identities
    UNION ALL SELECT 7, financial_id, occupancy_rate NOT BETWEEN 0 AND 1 FROM monthly_financials
    UNION ALL SELECT 8, opportunity_id, probability NOT BETWEEN 0 AND 1 FROM leasing_opportunities
    UNION ALL
    SELECT 9, tenant_id, ends.day < starts.day
    FROM tenants JOIN valid_days AS starts ON starts.written = lease_start_date
                 JOIN valid_days AS ends ON ends.written = lease_end_date
    UNION ALL SELECT 10, invoice_id, is_missing_gl_code <> (gl_code IS NULL) FROM typed_invoices
    UNION ALL
    SELECT 11, invoice_id, is_late_payment <> ((paid_day > due_day) IS TRUE)
    FROM typed_invoices WHERE paid_date IS NOT NULL
    UNION ALL
    SELECT 12, invoice_id, is_potential_duplicate
               <> (count(*) OVER (PARTITION BY vendor_id, invoice_number, invoice_amount) > 1)
    FROM typed_invoices
    UNION ALL
    SELECT 13, work_order_id, ((status = 'Closed') IS TRUE) = (closed_date IS NULL) FROM work_orders
    UNION ALL
    SELECT 14, work_order_id, is_overdue <> ((days_to_close > sla_days) IS TRUE)
    FROM typed_work_orders WHERE status = 'Closed'
)
SELECT area, check_name, record_id, if(rule_no = 12, 'WARN', 'FAIL') AS status,
       count(*) AS violating_rows
FROM verdicts JOIN rule_names USING (rule_no)
WHERE violated
GROUP BY ALL
