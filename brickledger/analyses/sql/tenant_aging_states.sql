-- uses: ranked_bills
SELECT tenant_id, date_trunc('month', month)::DATE AS month,
       arg_max(aging_bucket, bucket_rank) AS bucket
FROM ranked_bills
WHERE tenant_id IS NOT NULL AND month IS NOT NULL AND bucket_rank > 0
GROUP BY 1, 2
