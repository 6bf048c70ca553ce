-- uses: ar_aging, valid_days
WITH events AS (
    SELECT property_id, lease_end_date AS written, tenant_id, monthly_rent,
           tenant_id IN (SELECT tenant_id FROM ar_aging WHERE ar_risk_status LIKE '% AR risk')
               AS at_risk
    FROM tenants
    UNION ALL BY NAME
    SELECT property_id, expected_lease_start AS written, weighted_monthly_rent AS new_rent
    FROM leasing_opportunities
)
SELECT property_id, month, count(tenant_id) AS expiring_leases,
       coalesce(sum(monthly_rent), 0) AS expiring_rent,
       coalesce(sum(monthly_rent) FILTER (at_risk), 0) AS at_risk_rent,
       count(*) - expiring_leases AS opportunity_count,
       coalesce(sum(new_rent), 0) AS weighted_monthly_rent,
       expiring_rent - weighted_monthly_rent AS uncovered_rent
FROM events JOIN valid_days USING (written) SEMI JOIN base_properties USING (property_id)
WHERE year(day) = 2026
GROUP BY property_id, month
