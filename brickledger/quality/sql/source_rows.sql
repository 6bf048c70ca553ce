-- Every row of every source table as JSON.
SELECT 'base_properties' AS table_name, to_json(t) AS content FROM base_properties AS t
UNION ALL SELECT 'property_managers', to_json(t) FROM property_managers AS t
UNION ALL SELECT 'tenants', to_json(t) FROM tenants AS t
UNION ALL SELECT 'vendor_master', to_json(t) FROM vendor_master AS t
UNION ALL SELECT 'monthly_financials', to_json(t) FROM monthly_financials AS t
UNION ALL SELECT 'accounts_receivable', to_json(t) FROM accounts_receivable AS t
UNION ALL SELECT 'vendor_invoices', to_json(t) FROM vendor_invoices AS t
UNION ALL SELECT 'work_orders', to_json(t) FROM work_orders AS t
UNION ALL SELECT 'compliance_reviews', to_json(t) FROM compliance_reviews AS t
UNION ALL SELECT 'leasing_opportunities', to_json(t) FROM leasing_opportunities AS t
UNION ALL SELECT 'monthly_control_totals', to_json(t) FROM monthly_control_totals AS t
UNION ALL SELECT 'comparable_rental_lines', to_json(t) FROM comparable_rental_lines AS t
