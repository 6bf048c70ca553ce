-- uses: typed_invoices
SELECT month, count(*) AS invoice_count, sum(invoice_amount) AS invoice_amount,
       count(*) FILTER (is_compliance_exception) AS invoice_exception_count,
       count(*) FILTER (is_late_payment) AS late_invoice_count,
       count(*) FILTER (is_potential_duplicate) AS potential_duplicate_review_count,
       count(*) FILTER (is_missing_gl_code) AS missing_gl_code_count,
       count(*) FILTER (is_pending) AS pending_invoice_count,
       count(*) FILTER (is_rejected) AS rejected_invoice_count
FROM (SELECT DISTINCT * FROM typed_invoices)
GROUP BY month
