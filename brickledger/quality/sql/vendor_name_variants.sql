SELECT vendor_id, used.vendor_name, count(invoice_id) AS invoice_count,
       count(work_order_id) AS work_order_count, master.vendor_name AS master_name,
       (lower(regexp_replace(used.vendor_name, '[^\pL\pN]', '', 'g'))
        = lower(regexp_replace(master.vendor_name, '[^\pL\pN]', '', 'g'))) IS TRUE AS is_cosmetic
FROM (FROM vendor_invoices UNION ALL BY NAME FROM work_orders) AS used
JOIN vendor_master AS master USING (vendor_id)
WHERE used.vendor_name IS DISTINCT FROM master.vendor_name
GROUP BY vendor_id, used.vendor_name, master.vendor_name
