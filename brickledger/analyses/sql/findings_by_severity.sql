-- uses: open_findings
SELECT property_manager_name, issue_category, count(*) AS open_finding_count,
       count(*) FILTER (severity = 'High') AS high_count,
       count(*) FILTER (severity = 'Medium') AS medium_count,
       count(*) FILTER (severity = 'Low') AS low_count,
       open_finding_count - high_count - medium_count - low_count AS other_count,
       count(DISTINCT property_id) AS properties_with_open_findings, min(month) AS oldest_month
FROM open_findings
GROUP BY property_manager_name, issue_category
