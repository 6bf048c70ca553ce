-- uses: invoice_exceptions
SELECT * FROM invoice_exceptions
