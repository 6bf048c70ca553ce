-- uses: valid_days
SELECT i.*, dated.day AS invoice_day, dated.month, due.day AS due_day, paid.day AS paid_day,
       (lower(compliance_flag) IN ('true', '1', 'yes')) IS TRUE AS is_compliance_exception,
       (lower(late_payment_flag) IN ('true', '1', 'yes')) IS TRUE AS is_late_payment,
       (lower(potential_duplicate_invoice_flag) IN ('true', '1', 'yes')) IS TRUE
           AS is_potential_duplicate,
       (lower(missing_gl_code_flag) IN ('true', '1', 'yes')) IS TRUE AS is_missing_gl_code,
       (approval_status = 'Pending') IS TRUE AS is_pending,
       (approval_status = 'Rejected') IS TRUE AS is_rejected,
       is_compliance_exception::INT + is_late_payment::INT + is_potential_duplicate::INT
           + is_missing_gl_code::INT + is_pending::INT + is_rejected::INT AS reason_count
FROM vendor_invoices AS i
LEFT JOIN valid_days AS dated ON dated.written = invoice_date
LEFT JOIN valid_days AS due ON due.written = due_date
LEFT JOIN valid_days AS paid ON paid.written = paid_date
