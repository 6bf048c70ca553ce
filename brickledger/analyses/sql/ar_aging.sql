-- uses: managed_properties
SELECT p.* EXCLUDE (asset_type), tenant_id, tenant_name, tenant_category, tenant_status,
       monthly_rent, month AS latest_ar_month, outstanding_balance AS latest_outstanding_balance,
       aging_bucket AS latest_aging_bucket, collection_priority AS latest_collection_priority,
       sum(billed_rent) OVER account AS total_billed_rent,
       sum(amount_paid) OVER account AS total_amount_paid,
       sum(outstanding_balance) OVER account AS total_outstanding_balance,
       count(DISTINCT if(outstanding_balance > 0, month, NULL)) OVER account AS months_with_balance,
       count(*) FILTER (collection_priority IN ('High', 'Critical')) OVER account
           AS high_or_critical_months,
       CASE WHEN collection_priority = 'Critical' OR aging_bucket = '90+'
                 OR high_or_critical_months >= 3 THEN 'Critical AR risk'
            WHEN collection_priority = 'High' OR months_with_balance >= 3 THEN 'High AR risk'
            WHEN outstanding_balance > 0 THEN 'Monitor'
            ELSE 'Current' END AS ar_risk_status
FROM accounts_receivable AS bill
JOIN managed_properties AS p ON p.property_id = bill.property_id
JOIN tenants USING (tenant_id)
WINDOW account AS (PARTITION BY bill.property_id, tenant_id)
QUALIFY month = (SELECT max(month) FROM accounts_receivable)
