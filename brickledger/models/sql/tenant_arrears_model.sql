-- The tenants to be scored, without their probabilities.
WITH bills AS (SELECT *, max(month) OVER () AS target FROM accounts_receivable)
SELECT tenant_id, target AS month, count(DISTINCT bills.month) - 1 AS history_months,
       count(*) FILTER (bills.month = target AND outstanding_balance > 0) > 0 AS owed
FROM bills SEMI JOIN tenants USING (tenant_id)
GROUP BY tenant_id, target
HAVING max(bills.month) = target
