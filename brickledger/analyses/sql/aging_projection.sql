-- uses: tenant_aging_states, ar_roll_rates
WITH RECURSIVE chances AS (
    SELECT from_bucket, to_bucket,
           sum(tenant_count) / sum(sum(tenant_count)) OVER (PARTITION BY from_bucket) AS chance
    FROM ar_roll_rates
    GROUP BY from_bucket, to_bucket
), projected AS (
    SELECT property_id, 0 AS months_ahead, bucket, count(*)::DOUBLE AS expected
    FROM tenant_aging_states JOIN tenants USING (tenant_id)
    SEMI JOIN base_properties USING (property_id)
    WHERE month = (SELECT max(month) FROM tenant_aging_states)
    GROUP BY property_id, bucket
    UNION ALL
    SELECT property_id, months_ahead + 1, coalesce(to_bucket, bucket),
           sum(expected * coalesce(chance, 1))
    FROM projected LEFT JOIN chances ON from_bucket = bucket
    WHERE months_ahead < 6
    GROUP BY 1, 2, 3
)
SELECT property_id, months_ahead,
       sum(if(bucket = 'Current', expected, 0)) AS tenants_current,
       sum(if(bucket = '1-30', expected, 0)) AS tenants_1_30,
       sum(if(bucket = '31-60', expected, 0)) AS tenants_31_60,
       sum(if(bucket = '61-90', expected, 0)) AS tenants_61_90,
       sum(if(bucket = '90+', expected, 0)) AS tenants_90_plus,
       sum(if(bucket = 'Not billed', expected, 0)) AS tenants_not_billed
FROM projected
WHERE months_ahead > 0
GROUP BY property_id, months_ahead
