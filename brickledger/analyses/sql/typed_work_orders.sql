-- uses: valid_days
SELECT w.*, opened.day AS opened_day, opened.month, closed.day AS closed_day,
       (lower(overdue_flag) IN ('true', '1', 'yes')) IS TRUE AS is_overdue,
       (status <> 'Closed') IS TRUE AS is_active,
       if(status = 'Closed', days_to_close, NULL) AS days_taken
FROM work_orders AS w
LEFT JOIN valid_days AS opened ON opened.written = opened_date
LEFT JOIN valid_days AS closed ON closed.written = closed_date
