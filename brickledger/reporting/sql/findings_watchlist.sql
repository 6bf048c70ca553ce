-- uses: open_findings
SELECT (row_number() OVER (ORDER BY manager_high_severity_open_count DESC,
                                    manager_open_finding_count DESC, severity, review_id))::INT
           AS place,
       review_id, month, property_id, property_address, property_manager_name, review_type,
       issue_category, severity, status, recommended_follow_up_priority
FROM open_findings
QUALIFY place <= 12
