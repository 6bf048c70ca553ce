-- uses: monthly_management_report
-- Without the questions, whose wording is free.
SELECT month, unnest(range(1, 8))::INT AS place,
       unnest(['focus', 'variance', 'collections', 'vendors', 'duplicates', 'overdue_work',
               'escalation']) AS topic,
       primary_management_focus
FROM monthly_management_report
WHERE month IS NOT NULL
