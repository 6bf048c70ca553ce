SELECT * FROM (VALUES
    (1, 'monthly_financials', 'income_variance = actual_income - budget_income'),
    (2, 'monthly_financials', 'expense_variance = actual_expenses - budget_expenses'),
    (3, 'monthly_financials', 'net_operating_income = actual_income - actual_expenses'),
    (4, 'monthly_financials', 'ebitda = net_operating_income - management_fee'),
    (5, 'accounts_receivable', 'outstanding_balance = billed_rent - amount_paid'),
    (6, 'leasing_opportunities', 'weighted_monthly_rent = expected_monthly_rent * probability'),
    (7, 'monthly_financials', 'occupancy_rate between 0 and 1'),
    (8, 'leasing_opportunities', 'probability between 0 and 1'),
    (9, 'tenants', 'lease_end_date on or after lease_start_date'),
    (10, 'vendor_invoices', 'missing_gl_code_flag matches null gl_code'),
    (11, 'vendor_invoices', 'late_payment_flag matches paid_date > due_date'),
    (12, 'vendor_invoices', 'potential_duplicate_invoice_flag vs exact duplicate invoice triplets'),
    (13, 'work_orders', 'closed_date aligns to work order status'),
    (14, 'work_orders', 'overdue_flag matches days_to_close > sla_days')
) AS rules(rule_no, area, check_name)
