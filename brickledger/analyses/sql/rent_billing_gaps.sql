-- uses: valid_days
WITH due AS (
    SELECT tenant_id, property_id, monthly_rent, starts.day AS first_day, ends.day AS last_day,
           unnest([make_date(2025, m, 1) FOR m IN range(1, 13)]) AS month
    FROM tenants JOIN valid_days AS starts ON starts.written = lease_start_date
                 JOIN valid_days AS ends ON ends.written = lease_end_date
), compared AS (
    SELECT due.tenant_id, due.property_id, due.month, monthly_rent, count(ar_id) AS bill_count,
           coalesce(sum(billed_rent), 0) AS billed_rent
    FROM due
    LEFT JOIN (SELECT DISTINCT * FROM accounts_receivable) AS bill
           ON bill.tenant_id = due.tenant_id AND date_trunc('month', bill.month) = due.month
    WHERE first_day <= due.month AND due.month + INTERVAL 1 MONTH <= last_day + 1
      AND due.month <= (SELECT max(month) FROM accounts_receivable)
    GROUP BY ALL
)
SELECT *, monthly_rent - billed_rent AS shortfall,
       CASE bill_count WHEN 0 THEN 'not billed' WHEN 1 THEN 'billed another amount'
                       ELSE 'billed more than once' END AS finding
FROM compared
WHERE bill_count <> 1 OR monthly_rent <> billed_rent
