-- uses: managed_properties
SELECT property_manager_name, priority, count(*) AS closed_count,
       count(*) FILTER (days_to_close > sla_days) AS late_count,
       round((100000 * (closed_count - late_count) // closed_count) * 0.00001, 4) AS on_time_rate,
       round((100 * sum(greatest(days_to_close::BIGINT - sla_days, 0))
              // nullif(late_count, 0))::BIGINT * 0.01, 1) AS average_days_late
FROM work_orders JOIN managed_properties USING (property_id)
WHERE status = 'Closed' AND days_to_close IS NOT NULL AND sla_days IS NOT NULL
GROUP BY property_manager_name, priority
