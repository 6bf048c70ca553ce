SELECT property_id, tenant_id, month AS latest_ar_month,
       outstanding_balance AS latest_outstanding_balance, aging_bucket AS latest_aging_bucket,
       collection_priority AS latest_collection_priority,
       sum(outstanding_balance) OVER account AS total_outstanding_balance,
       count(DISTINCT if(outstanding_balance > 0, month, NULL)) OVER account AS months_with_balance,
       count(*) FILTER (collection_priority IN ('High', 'Critical')) OVER account
           AS high_or_critical_months,
       ['Current', 'Monitor', 'High AR risk', 'Critical AR risk'][greatest(
           1,
           2 * (outstanding_balance > 0)::INT,
           3 * (collection_priority = 'High' OR months_with_balance >= 3)::INT,
           4 * (collection_priority = 'Critical' OR aging_bucket = '90+'
                OR high_or_critical_months >= 3)::INT)] AS ar_risk_status
FROM (SELECT DISTINCT * FROM accounts_receivable WHERE month IS NOT NULL)
SEMI JOIN tenants USING (tenant_id)
SEMI JOIN base_properties USING (property_id)
WINDOW account AS (PARTITION BY property_id, tenant_id)
QUALIFY row_number() OVER (account ORDER BY month DESC, ar_id DESC) = 1
