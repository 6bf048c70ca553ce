-- uses: managed_properties
SELECT review_id, month, p.*,
       nullif(count(property_manager_name) OVER manager, 0) AS manager_open_finding_count,
       if(property_manager_name IS NULL, NULL, count(*) FILTER (severity = 'High') OVER manager)
           AS manager_high_severity_open_count,
       if(property_manager_name IS NULL, NULL, count(DISTINCT property_id) OVER manager)
           AS properties_with_open_findings,
       count(*) OVER building AS property_open_finding_count,
       count(*) FILTER (severity = 'High') OVER building AS property_high_severity_open_count,
       owner AS finding_owner, review_type, issue_category, severity, status, finding_description,
       recommendation,
       if(severity = 'High', if(status = 'Open', 'Immediate action', 'High priority follow-up'),
                             if(status = 'Open', 'Open item follow-up', 'Continue review'))
           AS recommended_follow_up_priority
FROM managed_properties AS p JOIN compliance_reviews USING (property_id)
WHERE status <> 'Resolved'
WINDOW manager AS (PARTITION BY property_manager_name), building AS (PARTITION BY property_id)
