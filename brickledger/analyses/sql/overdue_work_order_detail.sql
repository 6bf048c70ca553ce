-- uses: typed_work_orders, managed_properties
SELECT work_order_id, w.property_id, property_address, property_manager_name, tenant_id,
       tenant_name, tenant_id IS NOT NULL AS tenant_impacting, vendor_id, vendor_name,
       work_order_category, priority,
       coalesce(list_position(['Low', 'Medium', 'High', 'Critical'], priority), 0) AS priority_rank,
       status, opened_day AS opened_date, estimated_cost
FROM typed_work_orders AS w
JOIN managed_properties USING (property_id)
LEFT JOIN tenants USING (tenant_id)
WHERE is_active AND is_overdue
