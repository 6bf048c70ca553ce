-- uses: typed_invoices, typed_work_orders
WITH facts AS (
    SELECT * FROM monthly_financials
    UNION ALL BY NAME SELECT * FROM accounts_receivable
    UNION ALL BY NAME SELECT * FROM typed_work_orders
    UNION ALL BY NAME SELECT * FROM compliance_reviews
    UNION ALL BY NAME
    SELECT *, sum(coalesce(invoice_amount, 0))
                  OVER (PARTITION BY property_id, month, invoice_category) AS category_amount
    FROM typed_invoices
)
SELECT property_id, month, coalesce(sum(expense_variance), 0) AS expense_variance,
       round(((sum(occupancy_rate) * 1000000)::HUGEINT // count(occupancy_rate))::DECIMAL(30, 0)
             * 0.000001, 4) AS occupancy_rate,
       coalesce(sum(outstanding_balance), 0) AS ar_outstanding_balance,
       count(invoice_id) AS invoice_count, coalesce(sum(invoice_amount), 0) AS invoice_amount,
       any_value(invoice_category ORDER BY category_amount DESC, invoice_category)
           AS top_invoice_category,
       count(work_order_id) AS work_order_count,
       count(*) FILTER (is_overdue) AS overdue_work_order_count,
       count(review_id) FILTER (status <> 'Resolved') AS open_finding_count
FROM facts SEMI JOIN base_properties USING (property_id)
WHERE month IS NOT NULL
GROUP BY property_id, month
HAVING count(financial_id) > 0
