-- uses: typed_invoices, typed_work_orders, valid_days
-- The monthly report for each scope: the whole portfolio, and each client.
WITH facts AS (
    SELECT 'financial' AS fact, * FROM monthly_financials
    UNION ALL BY NAME SELECT 'bill' AS fact, * FROM accounts_receivable
    UNION ALL BY NAME SELECT 'invoice' AS fact, * FROM typed_invoices
    UNION ALL BY NAME SELECT 'work' AS fact, * FROM typed_work_orders
    UNION ALL BY NAME SELECT 'review' AS fact, * FROM compliance_reviews
    UNION ALL BY NAME
    SELECT 'lease' AS fact, * FROM leasing_opportunities
    JOIN valid_days ON written = expected_lease_start
), scoped AS (
    SELECT true AS whole_portfolio, NULL AS client_account_id, * FROM facts
    UNION ALL
    SELECT false, client_account_id, facts.* FROM facts JOIN base_properties USING (property_id)
    WHERE client_account_id IS NOT NULL
), spine AS (
    SELECT DISTINCT whole_portfolio, client_account_id, month FROM scoped WHERE fact = 'financial'
), totals AS (
    SELECT spine.*,
           sum(budget_income) AS portfolio_budget_income,
           sum(actual_income) AS portfolio_actual_income,
           sum(income_variance) AS portfolio_income_variance,
           sum(budget_expenses) AS portfolio_budget_expenses,
           sum(actual_expenses) AS portfolio_actual_expenses,
           sum(expense_variance) AS portfolio_expense_variance,
           sum(net_operating_income) AS portfolio_noi, sum(ebitda) AS portfolio_ebitda,
           round(((sum(occupancy_rate) * 1000000)::HUGEINT // count(occupancy_rate))::DECIMAL(30, 0)
                 * 0.000001, 4) AS average_occupancy_rate,
           sum(management_fee) AS portfolio_management_fee,
           sum(billed_rent) AS billed_rent, sum(amount_paid) AS amount_paid,
           sum(outstanding_balance) AS ar_outstanding_balance,
           -- Each of these zeros is null when its source has no rows in the month.
           min(if(fact = 'bill', 0, NULL)) AS bill_zero,
           min(if(fact = 'invoice', 0, NULL)) AS invoice_zero,
           min(if(fact = 'work', 0, NULL)) AS work_zero,
           min(if(fact = 'review', 0, NULL)) AS review_zero,
           bill_zero + count(*) FILTER (collection_priority = 'Critical') AS critical_ar_count,
           bill_zero + count(*) FILTER (collection_priority = 'High') AS high_ar_count,
           bill_zero + count(DISTINCT tenant_id) FILTER (outstanding_balance > 0)
               AS tenants_with_ar_balance,
           invoice_zero + count(*) FILTER (fact = 'invoice') AS invoice_count,
           sum(invoice_amount) AS invoice_amount,
           sum(is_compliance_exception::INT)::BIGINT AS invoice_exception_count,
           sum(is_late_payment::INT)::BIGINT AS late_invoice_count,
           sum(is_potential_duplicate::INT)::BIGINT AS potential_duplicate_review_count,
           sum(is_missing_gl_code::INT)::BIGINT AS missing_gl_code_count,
           sum(is_pending::INT)::BIGINT AS pending_invoice_count,
           sum(is_rejected::INT)::BIGINT AS rejected_invoice_count,
           work_zero + count(*) FILTER (fact = 'work') AS work_order_count,
           sum(is_active::INT)::BIGINT AS active_work_order_count,
           sum(is_overdue::INT)::BIGINT AS overdue_work_order_count,
           work_zero + count(*) FILTER (priority = 'Critical') AS critical_work_order_count,
           round(((sum(estimated_cost) * 1000)::HUGEINT // count(estimated_cost))::DECIMAL(30, 0)
                 * 0.001, 2) AS average_estimated_work_order_cost,
           review_zero + count(*) FILTER (fact = 'review') AS compliance_review_count,
           review_zero + count(*) FILTER (fact = 'review' AND status <> 'Resolved')
               AS open_compliance_finding_count,
           review_zero + count(*) FILTER (severity = 'High' AND status <> 'Resolved')
               AS open_high_severity_finding_count,
           count(*) FILTER (fact = 'lease') AS leasing_opportunity_count,
           coalesce(sum(expected_monthly_rent), 0) AS expected_monthly_rent,
           coalesce(sum(weighted_monthly_rent), 0) AS weighted_monthly_rent,
           count(*) FILTER (stage = 'Closed Won') AS closed_won_count,
           count(*) FILTER (stage = 'Closed Lost') AS closed_lost_count
    FROM spine
    LEFT JOIN scoped ON scoped.month = spine.month
                    AND scoped.client_account_id IS NOT DISTINCT FROM spine.client_account_id
    GROUP BY spine.whole_portfolio, spine.client_account_id, spine.month
)
SELECT * EXCLUDE (bill_zero, invoice_zero, work_zero, review_zero),
       coalesce(if(open_high_severity_finding_count > 0, 'Compliance and control follow-up', NULL),
                if(critical_ar_count > 0, 'Collections and AR risk', NULL),
                if(invoice_exception_count >= 200, 'Vendor invoice exception review', NULL),
                if(overdue_work_order_count >= 50, 'Work order SLA backlog', NULL),
                if(least(portfolio_income_variance, -portfolio_expense_variance) < 0,
                   'Budget variance review', 'Routine monthly monitoring'))
           AS primary_management_focus
FROM totals
