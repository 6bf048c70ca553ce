-- uses: typed_work_orders
SELECT work_order_id, status, closed_day AS closed_date, opened_day AS opened_date, property_id,
       tenant_id, vendor_id, work_order_category, priority, days_to_close, estimated_cost
FROM typed_work_orders
QUALIFY row_number() OVER (
    PARTITION BY work_order_id
    ORDER BY list_position(['Open', 'In Progress', 'Closed'], status) DESC, status DESC,
             closed_day DESC, opened_day DESC, property_id DESC, tenant_id DESC, vendor_id DESC,
             work_order_category DESC, priority DESC, days_to_close DESC, estimated_cost DESC) = 1
