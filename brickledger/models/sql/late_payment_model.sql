-- uses: typed_invoices
-- The invoices to be scored, without their probabilities.
SELECT DISTINCT invoice_id, vendor_id, invoice_day AS invoice_date, paid_day > due_day AS paid_late
FROM typed_invoices
WHERE invoice_day >= DATE '2025-10-01'
