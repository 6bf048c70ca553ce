-- uses: invoice_exceptions
SELECT (row_number() OVER (ORDER BY exception_invoice_count DESC, exception_rate_pct DESC,
                                    total_invoice_amount DESC, vendor_id, vendor_name))::INT
           AS place,
       * EXCLUDE (properties_impacted, compliance_exception_count, first_invoice_date,
                  latest_invoice_date)
FROM invoice_exceptions
QUALIFY place <= 10
