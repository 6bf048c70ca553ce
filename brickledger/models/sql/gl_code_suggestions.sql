-- uses: typed_invoices
-- The invoices that get a suggestion, without it.
SELECT DISTINCT invoice_id, if(gl_code IS NULL, 'uncoded', 'holdout') AS row_kind, gl_code
FROM typed_invoices
WHERE gl_code IS NULL OR invoice_day >= DATE '2025-10-01'
