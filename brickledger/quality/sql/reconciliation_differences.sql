-- uses: typed_invoices, typed_work_orders
WITH facts AS (
    SELECT * FROM (
        SELECT month, sum(budget_income) AS portfolio_budget_income,
               sum(actual_income) AS portfolio_actual_income,
               sum(budget_expenses) AS portfolio_budget_expenses,
               sum(actual_expenses) AS portfolio_actual_expenses,
               sum(net_operating_income) AS portfolio_noi, sum(ebitda) AS portfolio_ebitda,
               ((sum(occupancy_rate) * 1000000)::HUGEINT * 1000000000000
                // count(occupancy_rate))::DECIMAL(38, 0) * 0.000000000000000001 AS avg_occupancy,
               sum(income_variance) AS income_variance, sum(expense_variance) AS expense_variance
        FROM monthly_financials GROUP BY month)
    JOIN (
        SELECT month, sum(outstanding_balance) AS total_ar_outstanding,
               count(*) FILTER (collection_priority = 'Critical') AS critical_ar_count,
               count(*) FILTER (collection_priority = 'High') AS high_ar_count
        FROM accounts_receivable GROUP BY month) USING (month)
    JOIN (
        SELECT month, count(*) AS invoice_count, sum(invoice_amount) AS invoice_amount,
               count(*) FILTER (is_compliance_exception) AS invoice_exception_count,
               count(*) FILTER (is_late_payment) AS late_invoice_count
        FROM typed_invoices GROUP BY month) USING (month)
    JOIN (
        SELECT month, count(*) AS work_order_count,
               count(*) FILTER (is_overdue) AS overdue_work_order_count,
               ((sum(estimated_cost) * 100)::HUGEINT * 10000000000000000
                // count(estimated_cost))::DECIMAL(38, 0) * 0.000000000000000001
                   AS avg_estimated_cost
        FROM typed_work_orders GROUP BY month) USING (month)
), computed AS (
    SELECT month, metric, if(metric LIKE 'avg%', amount, coalesce(amount, 0)) AS computed_value
    FROM (SELECT month, (COLUMNS(* EXCLUDE (month)))::DECIMAL(38, 18) FROM facts)
    UNPIVOT INCLUDE NULLS (amount FOR metric IN (COLUMNS(* EXCLUDE (month))))
), stored AS (
    SELECT *
    FROM (SELECT month, (COLUMNS(* EXCLUDE (month, ai_prompt_ready_note)))::DECIMAL(38, 18)
          FROM monthly_control_totals)
    UNPIVOT INCLUDE NULLS (stored_value FOR metric IN (COLUMNS(* EXCLUDE (month))))
)
SELECT month, metric, stored_value, computed_value, abs(stored_value - computed_value) AS abs_diff,
       CASE metric WHEN 'avg_occupancy' THEN 0.005 WHEN 'avg_estimated_cost' THEN 0.01 ELSE 0.25 END
           AS allowed_diff,
       (abs_diff > allowed_diff) IS TRUE AS failed
FROM stored JOIN computed USING (month, metric)
