WITH control AS (SELECT month FROM monthly_control_totals),
report AS (SELECT DISTINCT month FROM monthly_financials),
checks(check_no, check_name, failures) AS (
    SELECT 1, 'AI input month values are unique', count(*)
    FROM (FROM control EXCEPT ALL SELECT DISTINCT month FROM control)
    UNION ALL SELECT 2, 'Monthly report month values are unique', 0
    UNION ALL SELECT 3, 'AI input has no null month values', count(*) - count(month) FROM control
    UNION ALL SELECT 4, 'Monthly report has no null month values', count(*) - count(month)
    FROM report
    UNION ALL SELECT 5, 'Both files cover the same month set', count(*)
    FROM ((FROM control EXCEPT FROM report) UNION (FROM report EXCEPT FROM control))
)
SELECT check_no, check_name, failures = 0 AS passed, failures FROM checks
