-- uses: typed_work_orders
WITH orders AS (
    SELECT property_id, min(opened_day) AS opened, max(closed_day) AS closed, max(sla_days) AS sla,
           unnest([last_day(make_date(2025, m, 1)) FOR m IN range(1, 13)]) AS month_end
    FROM typed_work_orders SEMI JOIN base_properties USING (property_id)
    GROUP BY work_order_id, property_id
)
SELECT property_id, month_end, count(*) AS open_count,
       count(*) FILTER (month_end - opened > sla) AS past_sla_count,
       max(month_end - opened)::INT AS oldest_age_days
FROM orders
WHERE opened <= month_end AND (closed IS NULL OR closed > month_end)
GROUP BY property_id, month_end
