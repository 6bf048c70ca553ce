-- uses: typed_invoices, managed_properties
SELECT invoice_id, property_id, property_manager_name, vendor_id, i.vendor_name,
       default_invoice_category, invoice_day AS invoice_date, invoice_amount,
       is_compliance_exception, is_late_payment, is_potential_duplicate, is_missing_gl_code,
       is_pending, is_rejected, reason_count
FROM typed_invoices AS i
LEFT JOIN vendor_master USING (vendor_id)
LEFT JOIN managed_properties USING (property_id)
WHERE reason_count > 0
