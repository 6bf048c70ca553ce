-- uses: ar_aging
WITH listed AS (
    SELECT property_id, property_address, property_manager_name, tenant_id, tenant_name,
           tenant_category, tenant_status, latest_outstanding_balance, latest_aging_bucket,
           latest_collection_priority, months_with_balance, high_or_critical_months, ar_risk_status,
           total_outstanding_balance
    FROM ar_aging
)
SELECT (row_number() OVER (ORDER BY latest_outstanding_balance DESC, high_or_critical_months DESC,
                                    total_outstanding_balance DESC, listed))::INT AS place,
       * EXCLUDE (total_outstanding_balance)
FROM listed
QUALIFY place <= 12
