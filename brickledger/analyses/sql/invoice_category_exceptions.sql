-- uses: typed_invoices
WITH spread AS (
    SELECT *, unnest(['category_month', 'category', 'month', 'total']) AS grain FROM typed_invoices
)
SELECT grain, if(grain LIKE 'category%', invoice_category, NULL) AS invoice_category,
       if(grain LIKE '%month', month, NULL) AS month,
       count(*) AS invoice_count, count(*) FILTER (reason_count > 0) AS exception_invoice_count,
       round((10000 * exception_invoice_count // invoice_count) * 0.01, 1) AS exception_rate_pct,
       coalesce(sum(invoice_amount) FILTER (reason_count > 0), 0) AS exception_amount,
       count(DISTINCT vendor_id) FILTER (reason_count > 0) AS vendors_with_exceptions
FROM spread
GROUP BY 1, 2, 3
