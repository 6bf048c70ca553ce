-- uses: open_findings
WITH managers AS (
    SELECT DISTINCT property_manager_name, manager_open_finding_count AS open_finding_count,
           manager_high_severity_open_count AS high_severity_open_count,
           properties_with_open_findings
    FROM open_findings
    WHERE property_manager_name IS NOT NULL
), leaders AS (
    SELECT (row_number() OVER (ORDER BY high_severity_open_count DESC, open_finding_count DESC,
                                        property_manager_name))::INT AS place, *
    FROM managers
    QUALIFY place <= 10
)
SELECT *, (row_number() OVER (ORDER BY open_finding_count, place))::INT AS chart_place FROM leaders
