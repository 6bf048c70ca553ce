-- uses: work_order_backlog
SELECT (row_number() OVER (ORDER BY overdue_active_backlog_count DESC, active_backlog_count DESC,
                                    critical_priority_count DESC, property_id))::INT AS place,
       * EXCLUDE (neighborhood, asset_type, total_work_orders, closed_work_orders,
                  largest_active_backlog_count, vendors_assigned, average_days_to_close,
                  latest_opened_date)
FROM work_order_backlog
QUALIFY place <= 12
