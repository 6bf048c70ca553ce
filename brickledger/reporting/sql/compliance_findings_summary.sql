-- uses: open_findings
SELECT * EXCLUDE (manager_open_finding_count, manager_high_severity_open_count,
                  properties_with_open_findings, property_open_finding_count,
                  property_high_severity_open_count)
         RENAME (property_manager_name AS property_manager)
FROM open_findings
