-- uses: work_order_backlog
SELECT * RENAME (property_manager_name AS property_manager) FROM work_order_backlog
