-- uses: typed_work_orders, managed_properties
WITH sized AS (
    SELECT *, count(*) FILTER (is_active) OVER (PARTITION BY property_id, work_order_category)
                  AS category_size
    FROM typed_work_orders
), totals AS (
    SELECT property_id, count(*) AS total_work_orders,
           count(*) FILTER (is_active) AS active_backlog_count,
           count(*) FILTER (status = 'Open') AS open_work_orders,
           count(*) FILTER (status = 'In Progress') AS in_progress_work_orders,
           count(*) FILTER (status = 'Closed') AS closed_work_orders,
           count(*) FILTER (is_overdue) AS overdue_work_orders,
           count(*) FILTER (is_overdue AND is_active) AS overdue_active_backlog_count,
           count(*) FILTER (priority = 'Critical') AS critical_priority_count,
           count(*) FILTER (priority = 'High') AS high_priority_count,
           first(work_order_category ORDER BY category_size DESC, work_order_category NULLS FIRST)
               FILTER (is_active) AS largest_active_backlog_category,
           nullif(max(category_size), 0) AS largest_active_backlog_count,
           count(DISTINCT vendor_id) AS vendors_assigned,
           sum(estimated_cost) AS estimated_work_order_cost,
           round((100 * sum(days_taken) // count(days_taken))::BIGINT * 0.01, 1)
               AS average_days_to_close,
           max(opened_day) AS latest_opened_date
    FROM sized
    GROUP BY property_id
)
SELECT *,
       if(overdue_active_backlog_count + critical_priority_count > 0, 'Immediate backlog review',
          if(active_backlog_count >= 10 OR high_priority_count >= 5, 'Elevated backlog monitoring',
             if(active_backlog_count > 0, 'Routine backlog monitoring', 'No active backlog')))
           AS backlog_status
FROM managed_properties JOIN totals USING (property_id)
