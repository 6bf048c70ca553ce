-- uses: ranked_bills
SELECT property_id, tenant_id, max(bucket_rank) AS worst_aging_bucket_rank,
       max(priority_rank) AS worst_collection_priority_rank,
       sum(outstanding_balance) AS total_outstanding_balance, max(month) AS last_billed_month,
       (max(month) = (SELECT max(month) FROM accounts_receivable)) IS TRUE AS still_billed
FROM ranked_bills SEMI JOIN tenants USING (tenant_id) SEMI JOIN base_properties USING (property_id)
GROUP BY property_id, tenant_id
