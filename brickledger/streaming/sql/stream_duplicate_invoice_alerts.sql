-- uses: typed_invoices
SELECT DISTINCT a.invoice_id AS first_invoice_id, b.invoice_id AS second_invoice_id, vendor_id,
       property_id, invoice_amount, (b.invoice_day - a.invoice_day)::INT AS days_apart,
       (a.invoice_number = b.invoice_number) IS TRUE AS same_number
FROM typed_invoices AS a JOIN typed_invoices AS b USING (vendor_id, property_id, invoice_amount)
WHERE invoice_amount > 0 AND days_apart BETWEEN 0 AND 7
  AND (days_apart > 0 OR a.invoice_id < b.invoice_id)
