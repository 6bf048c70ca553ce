-- uses: ar_aging
WITH bills AS (
    SELECT property_id, tenant_id, coalesce(latest_aging_bucket, '') AS bucket,
           coalesce(latest_outstanding_balance, 0) AS balance,
           sum(latest_outstanding_balance) OVER (PARTITION BY property_id, tenant_id) AS owed
    FROM ar_aging
)
SELECT property_id, sum(if(bucket = 'Current', balance, 0)) AS balance_current,
       sum(if(bucket = '1-30', balance, 0)) AS balance_1_30,
       sum(if(bucket = '31-60', balance, 0)) AS balance_31_60,
       sum(if(bucket = '61-90', balance, 0)) AS balance_61_90,
       sum(if(bucket = '90+', balance, 0)) AS balance_90_plus,
       sum(if(bucket IN ('Current', '1-30', '31-60', '61-90', '90+'), 0, balance)) AS balance_other,
       sum(balance) AS total_balance,
       count(DISTINCT tenant_id) FILTER (owed > 0) AS tenants_owing,
       first(tenant_id ORDER BY owed DESC, tenant_id) FILTER (owed > 0) AS top_tenant_id,
       max(owed) FILTER (owed > 0) AS top_tenant_balance
FROM bills
GROUP BY property_id
