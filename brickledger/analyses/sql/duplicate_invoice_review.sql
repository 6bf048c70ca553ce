-- uses: typed_invoices
SELECT invoice_id, property_id, vendor_id, invoice_number, invoice_amount,
       is_potential_duplicate AS flagged, count(*) OVER same_bill AS group_size,
       count(DISTINCT invoice_id) OVER same_bill AS distinct_invoice_ids,
       if(group_size = 1, 'flagged only', if(flagged, 'flagged and repeated', 'repeated only'))
           AS verdict
FROM typed_invoices
WINDOW same_bill AS (PARTITION BY vendor_id, invoice_number, invoice_amount)
QUALIFY flagged OR group_size > 1
