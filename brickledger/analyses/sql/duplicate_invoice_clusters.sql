-- uses: typed_invoices
WITH RECURSIVE invoices AS (
    SELECT DISTINCT invoice_id, vendor_id, property_id, invoice_amount, invoice_day,
           upper(regexp_replace(invoice_number, '[^A-Za-z0-9]', '', 'g')) AS number
    FROM typed_invoices
), links AS (
    SELECT a.invoice_id AS here, b.invoice_id AS there
    FROM invoices AS a JOIN invoices AS b USING (vendor_id, number)
    WHERE regexp_matches(number, '[0-9]') AND here <> there
    UNION
    SELECT a.invoice_id AS here, b.invoice_id AS there
    FROM invoices AS a JOIN invoices AS b USING (vendor_id, property_id, invoice_amount)
    WHERE invoice_amount > 0 AND abs(a.invoice_day - b.invoice_day) <= 7 AND here <> there
), reachable AS (
    SELECT here, there FROM links
    UNION
    SELECT reachable.here, links.there FROM reachable JOIN links ON links.here = reachable.there
)
SELECT here AS invoice_id, vendor_id, min(there) AS case_id, count(*) AS case_size,
       sum(invoice_amount) AS case_amount
FROM reachable JOIN invoices ON invoice_id = there
GROUP BY here, vendor_id
