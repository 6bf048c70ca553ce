-- uses: work_order_backlog
SELECT (row_number() OVER (ORDER BY active_backlog_count DESC, property_id))::INT AS place,
       property_id,
       if(length(property_address) > 42, left(property_address, 39) || '...', property_address)
           AS bar_label,
       active_backlog_count, overdue_active_backlog_count
FROM work_order_backlog
QUALIFY place <= 10
