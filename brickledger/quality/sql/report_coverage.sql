-- uses: typed_invoices, typed_work_orders, valid_days
WITH facts(table_name, property_id, month, amount) AS (
    SELECT 'monthly_financials', property_id, month, net_operating_income FROM monthly_financials
    UNION ALL SELECT 'accounts_receivable', property_id, month, outstanding_balance
    FROM accounts_receivable
    UNION ALL SELECT 'vendor_invoices', property_id, month, invoice_amount FROM typed_invoices
    UNION ALL SELECT 'work_orders', property_id, month, estimated_cost FROM typed_work_orders
    UNION ALL SELECT 'compliance_reviews', property_id, month, NULL FROM compliance_reviews
    UNION ALL SELECT 'leasing_opportunities', property_id, month, weighted_monthly_rent
    FROM leasing_opportunities LEFT JOIN valid_days ON written = expected_lease_start
)
SELECT table_name,
       CASE WHEN month IS NULL THEN 'in no report: no valid date'
            WHEN NOT EXISTS (FROM monthly_financials WHERE month = facts.month)
                THEN 'in no report: month without financials'
            WHEN base_properties.property_id IS NULL THEN 'portfolio report only: unknown property'
            WHEN client_account_id IS NULL THEN 'portfolio report only: no client'
            WHEN NOT EXISTS (FROM monthly_financials JOIN base_properties AS own USING (property_id)
                             WHERE month = facts.month
                               AND own.client_account_id = base_properties.client_account_id)
                THEN 'portfolio report only: client has no financials that month'
            ELSE 'in both reports' END AS outcome,
       count(*) AS row_count, sum(amount) AS amount
FROM facts LEFT JOIN base_properties USING (property_id)
GROUP BY 1, 2
