-- uses: budget_variance, ar_aging, work_order_backlog, open_findings
WITH items AS (
    SELECT * FROM budget_variance
    UNION ALL BY NAME SELECT * FROM ar_aging
    UNION ALL BY NAME SELECT * FROM work_order_backlog
    UNION ALL BY NAME SELECT * FROM open_findings
), loads AS (
    SELECT property_manager_name AS property_manager,
           count(DISTINCT property_id) FILTER (latest_month IS NOT NULL) AS properties_managed,
           count(*) FILTER (budget_variance_priority LIKE 'Management%')
               AS budget_review_properties,
           count(*) FILTER (latest_noi_change < 0) AS declining_noi_properties,
           count(*) FILTER (latest_ebitda_change < 0) AS declining_ebitda_properties,
           sum(coalesce(total_income_variance, 0)) AS total_income_variance,
           sum(coalesce(total_expense_variance, 0)) AS total_expense_variance,
           count(*) FILTER (ar_risk_status LIKE '% AR risk') AS high_or_critical_ar_tenants,
           sum(coalesce(latest_outstanding_balance, 0)) AS latest_ar_outstanding_balance,
           sum(coalesce(active_backlog_count, 0))::BIGINT AS active_backlog_count,
           sum(coalesce(overdue_active_backlog_count, 0))::BIGINT AS overdue_active_backlog_count,
           sum(coalesce(critical_priority_count, 0))::BIGINT AS critical_work_order_count,
           sum(coalesce(high_priority_count, 0))::BIGINT AS high_priority_work_order_count,
           sum(coalesce(estimated_work_order_cost, 0)) AS estimated_work_order_cost,
           count(review_id) AS open_compliance_findings,
           count(*) FILTER (severity = 'High') AS high_severity_open_findings,
           count(*) FILTER (severity = 'High' AND status = 'Open') AS immediate_action_findings,
           count(DISTINCT property_id) FILTER (review_id IS NOT NULL)
               AS properties_with_open_findings
    FROM items
    WHERE property_manager_name IS NOT NULL
    GROUP BY property_manager_name
), scored AS (
    SELECT *, budget_review_properties + high_or_critical_ar_tenants + overdue_active_backlog_count
              + high_severity_open_findings + immediate_action_findings AS exception_workload_score
    FROM loads
)
SELECT property_manager,
       (dense_rank() OVER (ORDER BY exception_workload_score DESC))::INT AS workload_rank,
       if(workload_rank <= 3, 'High', if(workload_rank <= 7, 'Moderate', 'Standard')) || ' workload'
           AS workload_tier,
       * EXCLUDE (property_manager)
FROM scored
