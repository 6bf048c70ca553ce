-- Each day text in the sources that is exactly a real date written yyyy-MM-dd.
WITH written AS (
    SELECT unnest([invoice_date, due_date, paid_date]) AS written FROM vendor_invoices
    UNION SELECT unnest([opened_date, closed_date]) FROM work_orders
    UNION SELECT unnest([lease_start_date, lease_end_date]) FROM tenants
    UNION SELECT expected_lease_start FROM leasing_opportunities
    UNION SELECT assignment_start_date FROM property_managers
)
SELECT written, try_cast(written AS DATE) AS day,
       date_trunc('month', try_cast(written AS DATE))::DATE AS month
FROM written
WHERE length(written) = 10 AND try_cast(written AS DATE)::VARCHAR = written
