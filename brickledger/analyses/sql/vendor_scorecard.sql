-- uses: typed_invoices, typed_work_orders
WITH dealings AS (
    SELECT *, paid_day - invoice_day AS days_to_pay FROM typed_invoices
    UNION ALL BY NAME SELECT * FROM typed_work_orders
)
SELECT vendor_id, any_value(vendor_master.vendor_name) AS vendor_name,
       count(invoice_id) AS invoice_count, coalesce(sum(invoice_amount), 0) AS invoice_amount,
       count(*) FILTER (reason_count > 0) AS exception_invoice_count,
       median(days_to_pay) AS median_days_to_pay,
       count(work_order_id) AS work_order_count,
       count(*) FILTER (is_overdue) AS overdue_work_order_count,
       round((100 * sum(days_taken) // count(days_taken))::BIGINT * 0.01, 1)
           AS average_days_to_close,
       count(DISTINCT property_id) AS properties_served
FROM dealings LEFT JOIN vendor_master USING (vendor_id)
WHERE vendor_id IS NOT NULL
GROUP BY vendor_id
