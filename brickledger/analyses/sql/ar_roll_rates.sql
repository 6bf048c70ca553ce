-- uses: tenant_aging_states
SELECT now.month, now.bucket AS from_bucket, coalesce(later.bucket, 'Not billed') AS to_bucket,
       count(*) AS tenant_count,
       count(*) / sum(count(*)) OVER (PARTITION BY now.month, now.bucket) AS roll_rate
FROM tenant_aging_states AS now
LEFT JOIN tenant_aging_states AS later
       ON later.tenant_id = now.tenant_id AND later.month = now.month + INTERVAL 1 MONTH
WHERE now.month < (SELECT max(month) FROM tenant_aging_states)
GROUP BY now.month, now.bucket, later.bucket
