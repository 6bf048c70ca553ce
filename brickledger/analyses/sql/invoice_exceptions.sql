-- uses: typed_invoices
SELECT i.vendor_id, i.vendor_name, any_value(default_invoice_category) AS default_invoice_category,
       count(*) AS invoice_count,
       count(DISTINCT property_id) AS properties_impacted,
       sum(invoice_amount) AS total_invoice_amount,
       count(*) FILTER (reason_count > 0) AS exception_invoice_count,
       round((10000 * exception_invoice_count // invoice_count) * 0.01, 1) AS exception_rate_pct,
       count(*) FILTER (is_compliance_exception) AS compliance_exception_count,
       count(*) FILTER (is_late_payment) AS late_payment_count,
       count(*) FILTER (is_potential_duplicate) AS potential_duplicate_review_count,
       count(*) FILTER (is_missing_gl_code) AS missing_gl_code_count,
       count(*) FILTER (is_pending) AS pending_approval_count,
       count(*) FILTER (is_rejected) AS rejected_invoice_count,
       min(invoice_day) AS first_invoice_date, max(invoice_day) AS latest_invoice_date,
       if(exception_invoice_count >= least(100, 0.3 * invoice_count), 'High',
          if(exception_invoice_count >= 25, 'Moderate', 'Low')) || ' vendor exception workload'
           AS vendor_exception_status
FROM typed_invoices AS i LEFT JOIN vendor_master USING (vendor_id)
GROUP BY i.vendor_id, i.vendor_name
